"""Merging order lines into a loaded sales table gives what one full load gives."""

from __future__ import annotations

import datetime as dt
import random

from support import assert_same_rows
from tillroll.plans.loading import sales_table
from tillroll.plans.merge import merged_rows, merged_sales
from tillroll.sources.schemas import ORDER_LINES

D = dt.date


def row(order, line="0", day=D(2019, 1, 1), qty=1, store="5"):
    return (order, line, day, None, "c", store, "p", qty, "USD")


EARLIER = [
    row("1"), row("1"),                      # exact repeat, kept once
    row("2"), row("2", qty=2),               # conflicting from the start
    row("3"),                                # untouched by the increment
    row("4"),                                # meets a different row later
    row(None), row("9" * 101),               # bad keys
]
LATER = [
    row("1"),                                # repeat of a kept row: no change
    row("2", qty=3),                         # third version of a conflicting key
    row("4", qty=5),                         # conflict with a kept row
    row("5"), row("5"),                      # new key, repeated
    row(None), row("6", line=None),          # bad keys, one already quarantined
]


def _tuples(df, drop_reason=False):
    if drop_reason:
        df = df.drop("reason")
    return [tuple(r) for r in df.collect()]


def test_merge_equals_full_load_and_repeats_change_nothing(spark):
    earlier = spark.createDataFrame(EARLIER, ORDER_LINES)
    later = spark.createDataFrame(LATER, ORDER_LINES)
    table, quarantine = sales_table(earlier)
    kept, rejected = merged_sales(table, quarantine, later)
    full_kept, full_rejected = sales_table(earlier.unionByName(later))
    assert_same_rows(_tuples(kept), _tuples(full_kept), "table")
    assert_same_rows(_tuples(rejected), _tuples(full_rejected), "quarantine")
    assert sorted(r["order_number"] for r in kept.collect()) == ["1", "3", "5"]

    kept_again, rejected_again = merged_sales(spark.createDataFrame(kept.collect(), kept.schema),
                                              spark.createDataFrame(rejected.collect(), rejected.schema),
                                              later)
    assert_same_rows(_tuples(kept_again), _tuples(kept), "table after a second merge")
    assert_same_rows(_tuples(rejected_again), _tuples(rejected), "quarantine after a second merge")


def _random_lines(rng, n):
    rows = []
    for _ in range(n):
        order = rng.choice(["1", "2", "3", "4", "5", "6", "7", "8", None, "x" * 101])
        line_no = rng.choice(["0", "1", None]) if order is not None else rng.choice(["0", "1"])
        rows.append(row(order, line_no or None, D(2019, 1, rng.randint(1, 3)), qty=rng.randint(1, 2),
                        store=rng.choice(["0", "5"])))
    return rows + rng.sample(rows, k=n // 4)


def test_random_splits_merge_to_the_full_load(spark):
    rng = random.Random(5)
    for _ in range(4):
        rows = _random_lines(rng, 40)
        rng.shuffle(rows)
        cut = rng.randint(0, len(rows))
        earlier = spark.createDataFrame(rows[:cut], ORDER_LINES)
        later = spark.createDataFrame(rows[cut:], ORDER_LINES)
        table, quarantine = sales_table(earlier)
        table = spark.createDataFrame(table.collect(), table.schema)
        quarantine = spark.createDataFrame(quarantine.collect(), quarantine.schema)
        kept, rejected = merged_sales(table, quarantine, later)
        full_kept, full_rejected = sales_table(spark.createDataFrame(rows, ORDER_LINES))
        assert_same_rows(_tuples(kept), _tuples(full_kept), "table")
        assert_same_rows(_tuples(rejected), _tuples(full_rejected), "quarantine")
        kept_rows, rejected_rows = kept.collect(), rejected.collect()
        again, again_rejected = merged_sales(spark.createDataFrame(kept_rows, kept.schema),
                                             spark.createDataFrame(rejected_rows, rejected.schema), later)
        assert_same_rows(_tuples(again), [tuple(r) for r in kept_rows], "table after a second merge")
        assert_same_rows(_tuples(again_rejected), [tuple(r) for r in rejected_rows],
                         "quarantine after a second merge")


def _load_by_hand(rows, max_key_length=100):
    """The key rules written out in plain Python, for comparison."""
    distinct = set(rows)
    bad = {r for r in distinct if r[0] is None or r[1] is None or len(r[0]) > max_key_length}
    by_key: dict = {}
    for r in distinct - bad:
        by_key.setdefault((r[0], r[1]), []).append(r)
    kept = [versions[0] for versions in by_key.values() if len(versions) == 1]
    conflicting = [r for versions in by_key.values() if len(versions) > 1 for r in versions]
    reasons = [r + ("null key" if r[0] is None or r[1] is None else "order number longer than 100",)
               for r in bad]
    return kept, reasons + [r + ("conflicting rows",) for r in conflicting]


def test_load_keeps_and_quarantines_as_the_key_rules_say(spark):
    rng = random.Random(8)
    for _ in range(3):
        rows = _random_lines(rng, 60)
        kept, rejected = sales_table(spark.createDataFrame(rows, ORDER_LINES))
        want_kept, want_rejected = _load_by_hand(rows)
        assert_same_rows(_tuples(kept), want_kept, "kept rows")
        assert_same_rows(_tuples(rejected), want_rejected, "quarantined rows")


def test_merge_tells_which_rows_stay_join_and_leave(spark):
    table, quarantine = sales_table(spark.createDataFrame([row("1"), row("2")], ORDER_LINES))
    rows = merged_rows(table, quarantine, spark.createDataFrame([row("2", qty=2), row("3"), row("4")], ORDER_LINES))
    assert sorted(r.order_number for r in rows.added.collect()) == ["3", "4"]
    assert [r.order_number for r in rows.removed.collect()] == ["2"]
    assert [r.order_number for r in rows.stay.collect()] == ["1"]
    assert sorted(r.quantity for r in rows.quarantine.collect()) == [1, 2]
