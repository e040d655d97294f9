"""Passages that repeat themselves: runs of words with a period, found by a dictionary of basic factors.

The dictionary names every word sequence of length 1, 2, 4, 8, ... in a text, so that
two sequences of such a length are equal exactly if their names are. For each length,
the occurrences of one sequence that follow each other closely form arithmetic
progressions. Pairs of occurrences between one and two lengths apart propose periods.
A pair counts if it can't be moved one word to the left, or one to the right; only the
ends of progressions can have such pairs, so there are few. Left ends and right ends of
the same period alternate, which gives the full extent of every run at once. A run
proposed by several periods keeps the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.arrays import ranges
from tillroll.llm.batches import map_batches, one_by_one

LEAST_WORDS = 12
BATCH_CHARS = 1 << 21  # texts are searched together up to this many characters, a longer one alone

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _named(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and places of all sequences that occur twice or more, by name, then place.

    ``places`` ascend; equal ``keys`` mean equal sequences.
    """
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
    names = np.cumsum(fresh) - 1
    repeated = np.bincount(names)[names] > 1
    return names[repeated], places[repeated]


def _pairs(keys: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of occurrences ``size`` to ``2 * size - 1`` apart of which at least one is in ``ends``."""
    marked, others = np.flatnonzero(ends), np.flatnonzero(~ends)
    found = keys[marked]
    low = np.searchsorted(found, keys - 2 * size, "right")
    count = np.searchsorted(found, keys - size, "right") - low
    left, right = marked[ranges(low, count)], np.repeat(np.arange(len(keys)), count)
    low = np.searchsorted(found, keys[others] + size, "left")
    count = np.searchsorted(found, keys[others] + 2 * size, "left") - low
    return np.concatenate((left, np.repeat(others, count))), np.concatenate((right, marked[ranges(low, count)]))


def find_runs(words: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in texts laid end to end: rows of start, length and period, by start, then period.

    ``words`` numbers the words, ``texts`` the text of each word in ascending order. A
    run has at least ``least`` words and twice its period.
    """
    total = len(words)
    if not total:
        return np.empty((0, 3), dtype=np.int64)
    # A different mark stands between texts, so that no repeated sequence reaches across.
    apart = np.arange(total) + texts - texts[0]
    line = -1 - np.arange(total + texts[-1] - texts[0] + 2, dtype=np.int64)
    line[apart + 1] = words
    span = 4 * len(line)
    names, places = _named(texts.astype(np.int64) * (int(words.max()) + 1) + words, apart + 1)
    found, size = [np.empty((0, 3), dtype=np.int64)], 1
    while len(names):
        keys = names * span + places
        gaps = np.concatenate(([span], np.diff(keys), [span]))
        near = np.minimum(gaps[:-1], gaps[1:]) < 2 * size
        close, at = keys[near], places[near]
        left, right = _pairs(close, gaps[:-1][near] > size // 2, size)
        ends = line[at[left] - 1] != line[at[right] - 1]
        starts = np.sort((at[right] - at[left])[ends] * span + at[left][ends])
        left, right = _pairs(close, gaps[1:][near] > size // 2, size)
        ends = line[at[left] + size] != line[at[right] + size]
        stops = np.sort((at[right] - at[left])[ends] * span + at[left][ends])
        periods = starts // span
        lengths = stops - starts + size + periods
        whole = lengths >= np.maximum(2 * periods, least)
        found.append(np.stack((starts % span, lengths, periods), axis=1)[whole])

        name_at = np.full(len(line) + size, -1, dtype=np.int64)
        name_at[places] = names
        ordered = np.sort(places)
        ordered = ordered[name_at[ordered + size] >= 0]
        names, places = _named(name_at[ordered] * span + name_at[ordered + size], ordered) if len(ordered) \
            else (ordered, ordered)
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    runs[:, 0] = np.searchsorted(apart + 1, runs[:, 0])
    return runs[np.lexsort(runs.T[[2, 0]])]


def _searched(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owners = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    words, owners = words.filter(real), owners.filter(real).to_numpy().astype(np.int64)
    edges = np.searchsorted(owners, np.arange(len(texts) + 1))
    runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), owners, least)

    repeats = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    offsets = np.concatenate(([0], np.cumsum(kept)))[edges]
    collapsed = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words.filter(pa.array(kept))).cast(pa.list_(pa.string())), " ")

    owner = owners[runs[:, 0]] if len(runs) else runs[:, 0]
    runs[:, 0] -= edges[owner]
    rows = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], [field.name for field in RUN])
    limits = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(limits, rows), collapsed


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to ``docs``; existing columns of those names are replaced.

    Words are runs of characters other than space and U+0009 to U+000D, numbered from 0.
    ``runs`` lists ``start``, ``length`` and ``period`` of every stretch of at least
    ``least`` words that repeats with a smallest period of at most half its length and
    can't be extended, by start, then period. ``collapsed`` holds the words that are left
    when every run keeps only its first period, joined by single spaces.

    Null, empty and wordless texts have no runs and collapse to the empty text. Rows are
    handled one by one, so repeated rows give equal results and an empty table none.
    """
    docs = docs.drop("runs", "collapsed")
    place = docs.columns.index("text")
    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([*docs.schema, T.StructField("runs", T.ArrayType(RUN)),
                           T.StructField("collapsed", T.StringType())])

    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            lengths = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy()
            ends = np.cumsum(lengths, dtype=np.int64)
            start = 0
            while start < len(batch):
                done = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_CHARS)))
                part = batch.slice(start, stop - start)
                added = _searched(part.column(place), least)
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names)
                start = stop

    return map_batches(docs, run, schema)
