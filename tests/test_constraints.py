"""Constraint gates, CSV exports and SQL views over the star schema.

Rows are made up for the tests; odd rows (NULL keys, repeated keys, long text)
are included on purpose.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.operators.constraints import (
    ConstraintViolation, enforce_max_length, enforce_not_null, enforce_primary_key,
)
from tillroll.sources.raw import RawTables, read_raw, read_raw_csv


def test_primary_key_gate(spark):
    good = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, n int")
    enforce_primary_key(good, ["k", "n"])
    repeated = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "k string, n int")
    with pytest.raises(ConstraintViolation, match="repeated"):
        enforce_primary_key(repeated, ["k", "n"])
    null_part = spark.createDataFrame([("a", 1), (None, 1)], "k string, n int")
    with pytest.raises(ConstraintViolation, match="NULL"):
        enforce_primary_key(null_part, ["k", "n"])


def test_not_null_and_length_gates(spark):
    df = spark.createDataFrame([("abc", 1), ("abcdefgh", None)], "t string, n int")
    enforce_not_null(df, ["t"])
    with pytest.raises(ConstraintViolation):
        enforce_not_null(df, ["n"])
    enforce_max_length(df, {"t": 8})
    with pytest.raises(ConstraintViolation):
        enforce_max_length(df, {"t": 7})


def test_csv_export_reads_back_like_parquet(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="tillroll-csv-", dir="/tmp")
    raw = RawTables.from_folder(spark, folder)
    for name in ("shops", "fx_rates", "order_lines"):
        frame = getattr(raw, name)
        (frame.write.option("header", "true").option("dateFormat", "M/d/yyyy")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(out, f"{name}.csv")))
        back = read_raw_csv(spark, os.path.join(out, f"{name}.csv"), name)
        assert back.schema == read_raw(spark, folder, name).schema
        # Empty text and NULL both come back as NULL from CSV; compare with that rule.
        norm = frame.na.replace("", None)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, norm.collect()), key=repr)


def test_sql_views_answer_like_the_frames(spark, data_dir):
    from tillroll.plans.lines import Star
    from tillroll.plans.sales import annual_performance

    star = Star.from_raw(RawTables.from_folder(spark, os.path.join(data_dir, "odd")))
    names = star.register_views(prefix="odd_")
    assert names == ["odd_store", "odd_product", "odd_customer", "odd_exchange_rates", "odd_sales",
                     "odd_lines"]
    by_sql = spark.sql("SELECT count(*) AS n, sum(quantity) AS q FROM odd_lines").first()
    frame = star.lines()
    assert tuple(by_sql) == (frame.count(), frame.agg({"quantity": "sum"}).first()[0])
    assert annual_performance(spark.table("odd_lines")).collect() == annual_performance(frame).collect()
