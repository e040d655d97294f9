"""Small fingerprints of texts that tell how alike two texts are, computed with Spark's own functions.

One-permutation MinHash: every five-word shingle is hashed once, and the top bits of its
hash name one of 128 bins, which keeps its smallest hash. An empty bin takes over the hash
of another one: each bin asks the others in a random order of its own, the same for all
texts, until it meets one that has a hash. Only the low eight bits of each hash are stored,
packed into 16 longs. Two different hashes agree in them by chance once in 256 times; the
likeness is corrected for that.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
LOWEST_BITS = 0x0101010101010101  # the lowest bit of each byte


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; of the whole sequence if there are fewer."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\v\f\r", " " * 5)
    words = F.array_remove(F.split(plain, " "), "")

    def of(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        return F.when(last > 0, F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(words, i + place) for place in range(SHINGLE_WORDS)))
        )).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), of)


def _bin(shingle: Column) -> Column:
    """Bins are numbered in the order of their hashes."""
    return F.shiftright(shingle, 64 - BIN_BITS) + F.lit(BINS // 2)


def _orders() -> Column:
    """For each bin, all bins in the order in which it asks them for a hash."""
    orders = [random.Random(number).sample(range(BINS), BINS) for number in range(BINS)]
    return F.from_json(F.lit(json.dumps(orders)), "array<array<bigint>>")


def _filled(smallest: Column) -> Column:
    """One hash for each bin, from the smallest hashes of the bins that have any."""
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))

    def of(held: Column, orders: Column) -> Column:
        def lent(number: Column) -> Column:
            lender = F.get(F.array_intersect(F.get(orders, number.cast("int")), held), F.lit(0))
            return F.struct(number.alias("bin"), F.get(smallest, F.array_position(held, lender).cast("int") - 1).alias("hash"))

        own = F.zip_with(held, smallest, lambda number, x: F.struct(number.alias("bin"), x.alias("hash")))
        both = F.concat(own, F.transform(F.array_except(every, held), lent))
        return F.transform(F.sort_array(both), lambda pair: pair["hash"])

    return F.when(F.size(smallest) == BINS, smallest).when(F.size(smallest) > 0, _let(
        F.transform(smallest, _bin), lambda held: _let(_orders(), lambda orders: of(held, orders)))) \
        .otherwise(F.array_repeat(F.lit(0).cast("bigint"), BINS))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of 16 longs.

    Equal texts have equal fingerprints; case and white space don't matter. Null, empty and
    wordless texts share one fingerprint, which is like no other.
    """
    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(ordered, i - 1))))

    def packed(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BINS - 7), F.lit(8)), lambda start: F.reduce(
            F.slice(hashes, start, 8), F.lit(0).cast("bigint"),
            lambda bits, x: F.shiftleft(bits, 8).bitwiseOR(x.bitwiseAND(F.lit(255)))))

    return _let(F.sort_array(_shingles(text)), lambda ordered: _let(
        smallest(ordered), lambda found: _let(_filled(found), packed)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1, from their fingerprints.

    The standard error is at most 0.05.
    """
    def folded(bits: Column, shift: int, mask: int) -> Column:
        return _let(bits, lambda own: own.bitwiseOR(
            F.shiftrightunsigned(own, shift).bitwiseAND(F.lit(mask * LOWEST_BITS))))

    def differing(x: Column, y: Column) -> Column:
        """The number of bytes that differ: each byte's bits are gathered in its lowest one."""
        bits = folded(folded(folded(x.bitwiseXOR(y), 4, 15), 2, 3), 1, 1)
        return F.bit_count(bits.bitwiseAND(F.lit(LOWEST_BITS)))

    agreeing = 1 - F.reduce(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n) / BINS
    return F.greatest((agreeing - 1 / 256) / (1 - 1 / 256), F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` to ``docs``, replacing a column of that name; see :func:`fingerprint`.

    Every row gets its own, so repeated rows have equal ones. Needs no shuffle.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("string")))
