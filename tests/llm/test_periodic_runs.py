"""Periodic runs against a search of all periods, on made-up words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every stretch of equal words ``period`` apart, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(2 * period, least):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up(pick: random.Random) -> list[int]:
    """Random words of a small vocabulary, or a repeated stretch with some words changed."""
    size, kinds = pick.randint(0, 70), pick.choice([1, 2, 3, 5])
    if pick.random() < 0.5:
        return [pick.randrange(kinds) for _ in range(size)]
    words = ([pick.randrange(kinds) for _ in range(pick.randint(1, 15))] * 70)[:size]
    for _ in range(pick.randint(0, 2) if words else 0):
        words[pick.randrange(len(words))] = pick.randrange(kinds)
    return words


def test_runs_equal_a_search_of_all_periods():
    pick = random.Random(5)
    for _ in range(1500):
        texts, least = [made_up(pick) for _ in range(pick.randint(1, 4))], pick.choice([1, 12])
        expected, before = [], 0
        for words in texts:
            expected += [(before + start, length, period) for start, length, period in all_runs(words, least)]
            before += len(words)
        owners = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        found = find_runs(np.array([word for words in texts for word in words], dtype=np.int64), owners, least)
        assert [tuple(run) for run in found.tolist()] == expected


def test_collapsed_texts(spark):
    rows = [
        (1, "so la la la la la la la la la la la la end"),
        (2, "a b\tc a b\nc a  b c a b c a d"),
        (3, "la la la"),  # too short to count as a run
        (4, None), (5, ""), (6, " \n "), (None, "la la la"), (None, "la la la"),
        (7, "x " * 30_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string") \
        .withColumns({"runs": F.lit("old"), "a.b": F.create_map(F.lit("k"), F.lit(1))})
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "a.b", "runs", "collapsed"]
    by_id = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in found.collect()}
    assert by_id == {
        1: ([(1, 12, 1)], "so la end"), 2: ([(0, 13, 3)], "a b c d"), 3: ([], "la la la"), None: ([], "la la la"),
        4: ([], ""), 5: ([], ""), 6: ([], ""), 7: ([(0, 30_000, 1)], "x"),
    }
    assert found.count() == len(rows)
    assert collapse_runs(docs.limit(0)).count() == 0
