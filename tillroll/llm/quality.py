"""Quality rules for texts, compiled from a table of thresholds into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "it", "as", "was", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "pour", "est", "en",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "im", "dem", "sich",
    "el", "los", "las", "y", "una", "con", "por", "para", "se", "no", "es", "su", "al", "lo",
)

# A text is dropped if a value lies outside its bounds: name, least, most.
THRESHOLDS = (
    ("n_words", 50, None),
    ("word_length", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("repeated_word_share", None, 0.5),
    ("duplicate_line_share", None, 0.3),
    ("stop_words", 2, None),
)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are told apart by 64-bit hashes. Texts whose windows all differ, most of
    them, need no sorting.
    """
    windows = F.when(F.size(words) > 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))) \
        .otherwise(F.array().cast("array<bigint>"))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = F.transform(F.array(placed), lambda p: F.flatten(F.zip_with(
            p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))
            .otherwise(F.array().cast("array<int>")))))
        return F.size(F.array_distinct(F.flatten(F.transform(F.get(twice, F.lit(0)), lambda i: F.array(i, i + 1, i + 2)))))

    # The one-element array gives the windows a name, so that they are computed once.
    return F.get(F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(count(w))), F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use to ``docs``; existing columns of those names are replaced.

    Words are runs of characters other than space and U+0009 to U+000D. A null text
    has no words. Lines without a word don't count as lines.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, WORD_SPACE), lambda word: word != "")
    measured = docs.withColumns({"_words": words, "_lines": lines})
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long"),
    }
    return measured.withColumns(counts).drop("_words", "_lines")


def ratios() -> dict[str, Column]:
    """The values that thresholds may name, from the counts of :func:`measure`."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "stop_words": F.col("stop_words"),
    }


def passes(thresholds=THRESHOLDS) -> Column:
    """One condition that holds if every value lies within its bounds, bounds included."""
    values, verdict = ratios(), F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            verdict = verdict & (values[name] >= least)
        if most is not None:
            verdict = verdict & (values[name] <= most)
    return verdict


def judge_quality(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Adds the counts of :func:`measure` and ``kept``, whether ``docs`` rows pass all thresholds."""
    return measure(docs).withColumn("kept", passes(thresholds))
