"""The written sales table: which days a merge rewrites, and merging again after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from support import assert_same_rows
from test_merge import EARLIER, LATER, row
from tillroll.plans import merge
from tillroll.plans.loading import sales_table
from tillroll.sources.day_table import compact, current_days
from tillroll.sources.schemas import ORDER_LINES

D = dt.date


def written(spark, database):
    return [tuple(r) for r in spark.table(f"{database}.sales").collect()]


def test_merge_rewrites_only_changed_days(spark):
    database = "days_changed"
    old = [row("1", day=D(2019, 1, 1)), row("2", day=D(2019, 1, 2)), row("3", day=None), row("4", day=D(2019, 1, 4))]
    new = [row("1", day=D(2019, 1, 1)), row("2", day=D(2019, 1, 3)), row("5", day=None)]
    merge.load_sales_by_day(spark, spark.createDataFrame(old, ORDER_LINES), database)
    before = {r.order_date: r.part for r in current_days(spark, database, "sales").collect()}
    assert set(before) == {D(2019, 1, 1), D(2019, 1, 2), None, D(2019, 1, 4)}
    increment = spark.createDataFrame(new, ORDER_LINES)
    # Order 2 now has two different rows, so it leaves the table and its day is empty.
    assert merge.merge_sales_increment(spark, increment, database) == merge.MergeResult(1, 1, 2)
    after = {r.order_date: r.part for r in current_days(spark, database, "sales").collect()}
    assert set(after) == {D(2019, 1, 1), None, D(2019, 1, 4)}
    assert after[D(2019, 1, 1)] == after[D(2019, 1, 4)] == before[D(2019, 1, 1)] != after[None]
    rows = written(spark, database)
    assert sorted(r[0] for r in rows) == ["1", "3", "4", "5"]
    compact(spark, database, "sales")
    assert current_days(spark, database, "sales").select("part").distinct().count() == 1
    assert_same_rows(written(spark, database), rows)


def test_merge_again_after_a_stop(spark, monkeypatch):
    database = "days_stopped"
    earlier, later = (spark.createDataFrame(rows, ORDER_LINES) for rows in (EARLIER, LATER))
    merge.load_sales_by_day(spark, earlier, database)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the days are written")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(merge, "replace_days", stop)
        merge.merge_sales_increment(spark, later, database)
    merge.merge_sales_increment(spark, later, database)
    kept, rejected = sales_table(earlier.unionByName(later))
    assert_same_rows(written(spark, database), [tuple(r) for r in kept.collect()])
    assert_same_rows([tuple(r) for r in spark.table(f"{database}.sales_quarantine").collect()],
                     [tuple(r) for r in rejected.collect()])


def test_empty_table_grows(spark):
    database = "days_empty"
    merge.load_sales_by_day(spark, spark.createDataFrame([], ORDER_LINES), database)
    assert written(spark, database) == []
    merge.merge_sales_increment(spark, spark.createDataFrame([row("1")], ORDER_LINES), database)
    assert written(spark, database) == [row("1")]
