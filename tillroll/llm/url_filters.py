"""Allowing and blocking pages by listed URLs.

An entry names a host and the beginning of a path; it fits that host and all its
subdomains. Every (host suffix, path beginning) of a URL that could be an entry is
looked up in a blocked Bloom filter, where one lookup reads one 64-bit word. Only
possible hits are joined with the entries, which removes the false ones. The filter
never exceeds ``MOST_WORDS`` words; a longer list means more false hits to join,
never a wrong result.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_WORDS = 1 << 18
WORD_ENTRIES = 4  # entries per 64-bit word, 16 bits each
HASH_BITS = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Regular expressions for names of hosts to block, by category: found anywhere in the
# name, and found only between characters that aren't letters. Short words stand alone,
# as "ads" also ends "downloads" and "cialis" lies in "specialist".
BLOCKED_NAMES = {
    "gambling": (("casino", "gambling", "poker", "roulette", "blackjack", "jackpot", "sportsbook", "bookmaker", "freebet"),
                 ("bets", "betting", r"bet(?=\d|-|$)", "slots", "lotto")),
    "adult": (("porn", "hentai", "xvideo", "camgirl", "sexcam", "sexchat"),
              ("adults?(?!-?(?:education|learning|literacy|care))", "sex", "sexy", "xxx", "nudes?", "milfs?", "escorts?")),
    "advertising and tracking": (
        ("doubleclick", "adserv", "adsystem", "adtrack", "adclick", "clicktrack", "popunder", "googlesyndication"),
        ("ads", r"ad(?=[-.\d].)", "adverts?", "banners", "tracking")),
    "pharmacy": (("pills", "viagra", "levitra", "tramadol", "onlinepharmacy", "canadianpharmacy"),
                 ("cialis", "xanax", "meds", "rx", "(?:online|cheap|canadian|discount)-(?:pharmacy|drugs)")),
    "spam": (("spam", "linkfarm", "contentfarm"), ("(?:link|content)-farm",)),
}


def url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(url_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return url_part(url, 2)


def spam_hosts(pages: DataFrame, names: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = BLOCKED_NAMES) -> DataFrame:
    """Entries ``(host, path)`` for every host of ``pages`` whose name fits one of ``names``."""
    anywhere = "|".join(word for words, _ in names.values() for word in words)
    alone = "|".join(word for _, words in names.values() for word in words)
    fits = rf"{anywhere}|(?<!\p{{L}})(?:{alone})(?!\p{{L}})"
    return (pages.select(url_host(F.col("url")).alias("host")).filter(F.col("host").rlike(fits))
            .distinct().withColumn("path", F.lit("/")))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key within its word."""
    mask = F.lit(0).cast("long")
    for i in range(HASH_BITS):
        place = F.shiftrightunsigned(F.xxhash64(F.lit(1), key), 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row with the filter of column ``key``: an array of ``words`` 64-bit words."""
    filled = keys.groupBy(_word(F.col("key"), words).alias("id")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(words).join(filled, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(ordered, lambda word: word["bits"]).alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); the longest
    fitting rule decides. Where none fits, pages under an entry of ``listed (host,
    path)`` are blocked and all others allowed; ``listed`` shows that entry. A null
    URL, or one without ``://``, has an empty host and path and is allowed. Columns
    of ``pages`` with those names are replaced; repeated rows stay.
    """
    entries = rules.select("host", "path", "verdict", F.lit(True).alias("is_rule"))
    if listed is not None:
        entries = entries.unionByName(listed.select("host", "path", F.lit("block").alias("verdict"),
                                                    F.lit(False).alias("is_rule")))
    entries = entries.filter(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat("host", "path").alias("key"), F.length("path").alias("size"), "verdict", "is_rule")
    sizes = {size: n for size, n in entries.groupBy("size").count().collect()}

    pages = pages.drop("host", "path", "rule", "verdict", "listed") \
        .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    if not sizes:
        none = F.lit(None).cast("string")
        return pages.withColumns({"rule": none, "verdict": F.lit("allow"), "listed": none})

    words = min(MOST_WORDS, 1 << max(4, ceil(log2(sum(sizes.values()) / WORD_ENTRIES + 1))))
    bits = bloom_filter(entries, words).scalar()
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(F.array(*(F.when(F.length("path") >= size, F.substring("path", 1, size)) for size in sorted(sizes))),
                      lambda begin: begin.isNotNull())
    urls = pages.select("host", "path").filter("host <> ''").distinct()
    possible = (urls.select("host", "path", F.explode(hosts).alias("suffix"), begins.alias("begins"))
                .select("host", "path", "suffix", F.explode("begins").alias("begin"))
                .select("host", "path", F.concat("suffix", "begin").alias("key"))
                .filter(F.get(bits, _word(F.col("key"), words)).bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key"))))
    found = possible.join(entries, "key").groupBy("host", "path").agg(
        F.max(F.struct("is_rule", F.length("key").alias("length"), "key", "verdict")).alias("best"))
    judged = found.select("host", "path", F.when(F.col("best.is_rule"), F.col("best.key")).alias("rule"),
                          F.col("best.verdict").alias("verdict"),
                          F.when(~F.col("best.is_rule"), F.col("best.key")).alias("listed"))
    return pages.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
