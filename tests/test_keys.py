"""Rows are split by whether their key occurs again."""

from __future__ import annotations

import pytest
from support import below_shuffle

from tillroll.operators.keys import repeated_hashes, split_by_repeats


@pytest.mark.parametrize("few, alone", [(10, [("a", 1), ("c", 1)]), (1, [])])
def test_rows_of_repeated_keys_stay_together(spark, few, alone):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("d", 5), ("d", 5)]
    single, several = split_by_repeats(spark.createDataFrame(rows, "k string, n int"), ["k"], few)
    assert sorted(map(tuple, single.collect())) == alone
    assert sorted(map(tuple, several.collect())) == sorted(set(rows) - set(alone) | {("d", 5)}) + [("d", 5)]


def test_a_large_load_shuffles_no_single_rows(spark):
    rows = spark.range(100).selectExpr("cast(id as string) AS k", "id AS n")
    single, several = split_by_repeats(rows, ["k"])
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
    assert (single.count(), several.count()) == (100, 0)


def test_hashes_are_counted_only_after_their_shuffle(spark):
    codes = spark.createDataFrame([(1,), (2,), (2,), (3,)], "_code long")
    found = repeated_hashes(codes)
    assert "Aggregate" not in below_shuffle(found, "_code")
    assert [tuple(r) for r in found.collect()] == [(2,)]
