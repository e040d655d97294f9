"""Removing lines that repeat, exactly or with few edits, across and within documents.

A line may differ by one edit for every 15 characters, two at most; an edit of a digit
makes another line, since numbers carry facts. Each distinct line is cut into one segment
more than the allowed edits. Two similar lines share at least one segment, at a place that
differs by no more than the edits allow. An index of the segments, keyed by line length,
segment number, content and the line's digits, is probed with the substrings of every line
that could match. Only lines that share a key with another line are fetched and compared,
by an edit distance that stops outside the band of allowed edits.

Where very many lines share a segment, they don't yet meet: the segment is taken out of
them, what is left differs by no more edits than before, and is cut and looked up anew
within that group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import saved, with_owner

EDITS = 2
EDIT_CHARS = 15
CROWD = 100  # lines that may be compared with each other for sharing one segment
REFINEMENTS = 1  # times that a segment is taken out before lines are compared in any case


def allowed_edits(length: Column, edits: int) -> Column:
    """Edits by which a line may differ from another of that length or more."""
    return F.least(F.floor(length / EDIT_CHARS), F.lit(edits)).cast("int")


def places(edits: int) -> list[tuple[int, int, int, int]]:
    """Where a line's segments are looked up: allowed edits, segment number, difference in length, shift.

    A line looks for lines of its own length or shorter by up to the allowed edits. Only
    shifts that leave enough edits for the text on both sides are looked up.
    """
    return [(allowed, number, shorter, shift)
            for allowed in range(1, edits + 1) for number in range(allowed + 1) for shorter in range(allowed + 1)
            for shift in range(max(-number, shorter - (allowed - number)), min(number, shorter + allowed - number) + 1)]


def segment(length: Column, number: Column, allowed: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a line of that length; the last takes the rest."""
    size = F.floor(length / (allowed + 1)).cast("int")
    return size * number, F.when(number == allowed, length - size * number).otherwise(size)


def segment_keys(edits: int, fits: Callable[[int, int], Column] | None = None, indexed: bool | Column = True) -> Column:
    """Keys of ``line``, ``chars`` long, beneath the key ``within``: an array of ``(key, place)`` and NULLs.

    ``place`` counts the entries of :func:`places` from 1. It is negative for keys that only
    look for others. A line's own segments, unshifted, are ``indexed`` and look for lines of
    the same length too. ``fits`` gives the condition for a place's allowed edits and
    difference in length; without one, only places with all ``edits`` are used.
    """
    keys, length = [], F.col("chars")
    for number, (allowed, part, shorter, shift) in enumerate(places(edits), 1):
        if fits is None and allowed < edits:
            continue
        start, width = segment(length - shorter, F.lit(part), F.lit(allowed))
        text = F.substring(F.col("line"), start + shift + 1, width)
        entry = F.struct(
            F.xxhash64("within", F.lit(allowed), length - shorter, F.lit(part), text).alias("key"),
            F.when(F.lit(shorter == 0 and shift == 0) & indexed, number).otherwise(-number).alias("place"))
        keys.append(F.when(fits(allowed, shorter), entry) if fits else entry)
    return F.array(*keys)


def _keyed(looked: DataFrame, edits: int, refined: bool) -> DataFrame:
    """``line_id``, ``key`` and ``place`` of every key, and in a ``refined`` group the line as ``rest``.

    There, ``allowed``, ``shorter`` and ``indexed`` say what a line may still match.
    """
    looked = looked.withColumn("chars", F.length("line"))
    if refined:
        keys = segment_keys(edits, lambda allowed, shorter: (F.col("allowed") == allowed) & (F.col("shorter") == shorter),
                            F.col("indexed"))
        return looked.select("line_id", F.col("line").alias("rest"), F.explode(keys).alias("at")) \
            .filter("at IS NOT NULL").select("line_id", "at.*", "rest")
    # Most lines are so long that they may take all edits, whatever line they meet.
    usual = F.col("chars") >= edits * EDIT_CHARS + edits
    short = segment_keys(edits, lambda allowed, shorter: allowed_edits(F.col("chars") - shorter, edits) == allowed)
    return looked.filter(usual).select("line_id", F.explode(segment_keys(edits)).alias("at")).unionByName(
        looked.filter(~usual).select("line_id", F.explode(short).alias("at")).filter("at IS NOT NULL")).select("line_id", "at.*")


def _without_segment(shared: DataFrame, edits: int) -> DataFrame:
    """What is left of each line when the segment it shares is taken out."""
    columns = zip(*places(edits))
    allowed, part, shorter, shift = (
        F.get(F.array(*map(F.lit, column)), F.abs("place") - 1) for column in columns)
    start, width = segment(F.length("rest") - shorter, part, allowed)
    return shared.select(
        "line_id", F.concat(F.left("rest", start + shift), F.substring(F.col("rest"), start + shift + width + 1, F.lit(1 << 30))).alias("line"),
        F.col("key").alias("within"), allowed.alias("allowed"), shorter.alias("shorter"), (F.col("place") > 0).alias("indexed"))


def _letters(line: Column) -> Column:
    """A bit for each kind of letter that occurs an odd number of times. One edit changes two bits at most."""
    return F.reduce(F.split(line, ""), F.lit(0).cast("bigint"), lambda bits, letter: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 64)))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs ``(one, other)`` of line ids whose lines differ by no more edits than allowed, in no digit.

    ``lines`` has distinct lines, ``line_id`` and ``line``. Lines are compared where they
    meet, so only similar pairs leave the join.
    """
    digits = F.when(F.col("line").rlike("[0-9]"), F.xxhash64(F.regexp_replace("line", "[^0-9]+", ""))).otherwise(0)
    looked, found = lines.withColumn("within", digits), []
    for step in range(REFINEMENTS + 1):
        keys = _keyed(looked, edits, step > 0)
        group = Window.partitionBy("key")
        shared = keys.withColumns({"least": F.min("line_id").over(group), "most": F.max("line_id").over(group),
                                   "crowded": F.count(F.lit(1)).over(group) > CROWD}).filter("least <> most")
        shared = shared.drop("least", "most").join(lines, "line_id").withColumn(
            "letters", _letters(F.col("line")) if step else F.lit(0).cast("bigint"))  # worth it in crowds only
        shared = saved(shared, "segments")
        shared = shared if step else shared.withColumn("rest", F.col("line"))
        crowded = F.col("crowded") & (F.length("rest") > 3 * edits) & F.lit(step < REFINEMENTS)
        met = shared.filter(~crowded)
        one = met.select("key", F.col("line_id").alias("one"), F.col("line").alias("one_line"), F.col("letters").alias("one_letters"))
        other = met.filter("place > 0").select(
            F.col("key").alias("at"), F.col("line_id").alias("other"), F.col("line").alias("other_line"), "letters")
        alike = F.bit_count(F.col("one_letters").bitwiseXOR(F.col("letters"))) <= 2 * edits
        near = alike & F.levenshtein("one_line", "other_line", edits).between(0, allowed_edits(F.length("other_line"), edits))
        found.append(one.join(other, (F.col("key") == F.col("at")) & (F.col("one") != F.col("other")) & near)
                     .select("one", "other"))
        crowds = shared.filter(crowded)
        if crowds.isEmpty():
            break
        looked = _without_segment(crowds, edits)
    return reduce(DataFrame.unionByName, found).distinct()


def dedup_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_removed``.

    A line goes if an earlier document has it or if it stands earlier in its own
    document. It also goes if an earlier document has a similar one: for every 15
    characters one edit, ``edits`` at most, may lie between them, but no digit may
    differ. Earlier means a smaller
    ``doc_id``; rows without one come last, each as a document of its own. Of similar
    lines that first occur in the same document, the one with the smallest hash stays.
    Blank lines always stay. A null text stays null. Rows with the same ``doc_id``
    count as one document. Lines are told apart by 64-bit hashes.
    """
    docs = docs.drop("lines_removed")
    names = docs.columns
    docs = docs.toDF(*(c if c in ("doc_id", "text") else f"column {place}" for place, c in enumerate(names)))
    owned = with_owner(docs)
    # Blank lines are marked with their number, so that only others count as equal.
    parts = F.array_distinct(F.transform(F.split("text", "\n"), lambda line, i: F.when(
        line.rlike(r"\S"), F.concat(F.lit("\n"), line)).otherwise(F.concat_ws("\n", i, line))))
    found = (owned.select(F.col("_owner").alias("owner"), F.explode(parts).alias("part")).filter(F.col("part").startswith("\n"))
             .select("owner", F.substring("part", 2, 1 << 30).alias("line"))
             .withColumn("line_id", F.xxhash64("line")))
    long = found.filter(F.length("line") >= EDIT_CHARS)
    pairs = similar_lines(long.groupBy("line_id").agg(F.first("line").alias("line")), edits)
    places = found.select("line_id", "owner")
    owners = saved(places.groupBy("line_id").agg(F.min("owner").alias("first"), F.max("owner").alias("last")), "lines")
    ends = [owners.select(F.col("line_id").alias(end), F.struct("first", "line_id").alias(f"{end}_line"))
            for end in ("one", "other")]
    similar = (pairs.join(ends[0], "one").join(ends[1], "other")
               .select(F.greatest("one_line", "other_line")["line_id"].alias("line_id"), F.lit(True).alias("similar"))
               .distinct())
    repeated = owners.join(similar, "line_id", "left").filter("similar OR first <> last").select(
        "line_id", F.when(F.col("similar").isNull(), F.col("first")).alias("keeper"))
    gone = (places.join(repeated, "line_id").filter("keeper IS NULL OR keeper <> owner")
            .groupBy(F.col("owner").alias("_owner")).agg(F.collect_set("line_id").alias("_gone")))
    kept = F.filter("_parts", lambda part: ~(part.startswith("\n") & F.coalesce(
        F.array_contains("_gone", F.xxhash64(F.substring(part, 2, 1 << 30))), F.lit(False))))
    text = F.array_join(F.transform(kept, lambda part: F.substring(part, F.instr(part, "\n") + 1, F.lit(1 << 30))), "\n")
    result = owned.join(gone, "_owner", "left").withColumn("_parts", parts)
    before = F.size(F.split("text", "\n"))
    return result.select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(before - F.size(kept)).alias("lines_removed")
    ).toDF(*names, "lines_removed")
