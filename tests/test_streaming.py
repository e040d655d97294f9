"""Streams end where the batch jobs are, whatever the batch split and arrival order.

The odd order lines are cut into many files delivered in shuffled order, one file
per micro-batch. The first half is ingested by another process, which then ends.
"""

from __future__ import annotations

import os
import random
import subprocess
import sys

import pytest

from support import assert_same_rows
from tillroll import jobs
from tillroll.operators import keys
from tillroll.plans import customers, loading, quality, sales
from tillroll.plans.lines import Star
from tillroll.sources.raw import RawTables
from tillroll.streaming import runner


FIRST_HALF = """
import sys
from pyspark.sql import SparkSession
from tillroll.sources.raw import RawTables
from tillroll.streaming import runner

warehouse, landing, tables = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.warehouse.dir", warehouse).getOrCreate())
source = runner.OrderLineSource(landing, "*.parquet")
runner.run_all(spark, source, RawTables.from_folder(spark, tables), runner.StreamLayout.for_source(spark, source), 3)
"""


@pytest.fixture(scope="module")
def split_source(spark, data_dir, scratch):
    """Order lines of the odd tables split into 24 files, in shuffled arrival order."""
    raw = RawTables.from_folder(spark, f"{data_dir}/odd")
    parts = raw.order_lines.randomSplit([1.0] * 24, seed=7)
    staging = os.path.join(scratch, "stream-staging")
    files = []
    for i, part in enumerate(parts):
        path = os.path.join(staging, f"part{i:02d}")
        part.coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    random.Random(3).shuffle(files)
    return raw, files


def _deliver(files, first_index, target):
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files, start=first_index):
        with open(f, "rb") as src, open(os.path.join(target, f"arrived-{i:03d}.parquet"), "wb") as dst:
            dst.write(src.read())


def test_streams_match_batch_after_restart(spark, data_dir, scratch, split_source):
    raw, files = split_source
    landing = os.path.join(scratch, "landing")
    source = runner.OrderLineSource(landing, "*.parquet")

    half = len(files) // 2
    _deliver(files[:half], 0, landing)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", FIRST_HALF, warehouse, landing, f"{data_dir}/odd"],
                   check=True, timeout=300, cwd=root)
    _deliver(files[half:], half, landing)
    layout = runner.StreamLayout.for_source(spark, source)
    table, daily, first, counters = runner.run_all(spark, source, raw, layout, max_files_per_trigger=3)

    star = Star.from_raw(raw)
    lines = star.lines()
    expected_sales = loading.sales_table(raw.order_lines)[0]
    assert_same_rows([tuple(r) for r in table.collect()], [tuple(r) for r in expected_sales.collect()],
                     "sales table")
    left_out = spark.table(f"{layout.database}.{layout.quarantine}")
    rejected = loading.sales_table(raw.order_lines)[1].drop("reason")
    assert_same_rows([tuple(r) for r in left_out.distinct().collect()], [tuple(r) for r in rejected.collect()],
                     "quarantine")
    assert_same_rows([tuple(r) for r in daily.collect()],
                     [tuple(r) for r in sales.daily_channel_revenue(lines).collect()], "daily revenue")
    assert_same_rows([tuple(r) for r in first.collect()],
                     [tuple(r) for r in customers.customer_first_purchase(lines).collect()], "first purchase")
    audit = {r["check_name"]: r["offending_rows"] for r in quality.quality_audit(raw).collect()}
    found = counters.collect()
    assert len(found) == 6
    for row in found:
        assert audit[row["check_name"]] == row["offending_rows"], row["check_name"]


def test_stream_job_reruns_to_the_same_table(spark, data_dir):
    first = sorted(tuple(r) for r in jobs.stream_load_order_lines(spark, f"{data_dir}/sf0.001").collect())
    again = sorted(tuple(r) for r in jobs.stream_load_order_lines(spark, f"{data_dir}/sf0.001").collect())
    assert first == again
    assert len(first) > 0


def test_stream_reads_a_table_of_many_files(spark, data_dir, scratch):
    lines = RawTables.from_folder(spark, f"{data_dir}/odd").order_lines
    folder = os.path.join(scratch, "many-files")
    lines.repartition(5).write.parquet(f"{folder}/order_lines.parquet")
    streamed = jobs.stream_load_order_lines(spark, folder)
    assert_same_rows([tuple(r) for r in streamed.collect()],
                     [tuple(r) for r in loading.sales_table(lines)[0].collect()], "sales table")


def test_streams_of_an_empty_source(spark, data_dir, scratch):
    raw = RawTables.from_folder(spark, f"{data_dir}/odd")
    folder = os.path.join(scratch, "no-lines")
    raw.order_lines.limit(0).write.parquet(folder)
    source = runner.OrderLineSource(folder)
    layout = runner.StreamLayout.for_source(spark, source)
    table, daily, first, counters = runner.run_all(spark, source, raw, layout)
    assert (table.count(), daily.count(), first.count()) == (0, 0, 0)
    assert [r.offending_rows for r in counters.collect()] == [0] * 6
    assert spark.table(f"{layout.database}.{layout.quarantine}").count() == 0


def test_streams_keep_no_keys_in_memory(spark, data_dir, scratch):
    folder = os.path.join(scratch, "stateless")
    raw = RawTables.from_folder(spark, f"{data_dir}/odd")
    raw.order_lines.limit(50).write.parquet(folder)
    source = runner.OrderLineSource(folder)
    layout = runner.StreamLayout.for_source(spark, source)
    runner.run_all(spark, source, raw, layout)
    for stream in os.listdir(layout.streams.removeprefix("file:")):
        assert "state" not in os.listdir(layout.checkpoint(stream).removeprefix("file:")), stream


def test_repeated_keys_are_looked_up_once_per_micro_batch(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(scratch, "looked-up-once")
    raw = RawTables.from_folder(spark, f"{data_dir}/odd")
    raw.order_lines.union(raw.order_lines.limit(20)).coalesce(1).write.parquet(folder)
    source = runner.OrderLineSource(folder)
    look_up, looked_up = keys.repeated_hashes, []
    monkeypatch.setattr(keys, "repeated_hashes", lambda codes: looked_up.append(codes) or look_up(codes))
    daily = runner.stream_daily_channel_revenue(
        spark, source, raw.product_feed, runner.StreamLayout.for_source(spark, source))
    assert len(looked_up) == 1
    assert_same_rows([tuple(r) for r in daily.collect()],
                     [tuple(r) for r in sales.daily_channel_revenue(Star.from_raw(raw).lines()).collect()], "daily revenue")
