"""Running totals over a globally ordered set of rows, without a single-task window.

A plain ``sum() over (order by ...)`` sends every row to one task. Here the rows
are range-partitioned on the full sort order (measure, then key), so each
partition is one contiguous, similarly sized slice of the curve, even when many
rows share a measure value. Each slice gets the total of all slices before it (a
table of one row per slice, at most ``buckets`` rows), and the running sum inside
a slice is a window partitioned by slice. The result is exact: the range
boundaries only decide how evenly the work is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio
from tillroll.session import checkpoint_root


def descending_running_total(df: DataFrame, key: str, measure: str,
                             buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Order rows by ``measure`` descending (NULLs last), ties by ``key`` ascending
    (NULL last), and add ``total``, ``running_total`` and ``running_share``.

    ``df`` holds one row per key. ``total`` and ``running_total`` skip NULL
    measures, so a NULL row carries the total of everything before it. The slice
    number of each row is checkpointed to the shared checkpoint folder, because it
    is read twice (slice totals, final pass) and both reads must agree on it.
    ``materialize`` checkpoints the input first, so that sampling the range
    boundaries and cutting the slices do not both recompute it; pass False when
    ``df`` is already materialised. Without ``buckets`` there are as many slices as
    the session has shuffle partitions.
    """
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    checkpoint_root(df.sparkSession)
    base = df.select(key, measure)
    if materialize:
        base = base.checkpoint(eager=True)
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitions are numbered in sort order; merging adjacent ones (as
    # adaptive execution may do) keeps that order.
    bucketed = (
        base.repartitionByRange(buckets, *order)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_bucket = bucketed.groupBy("_bucket").agg(F.sum(measure).alias("_bucket_sum"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing)
    offsets = per_bucket.select(
        "_bucket",
        F.sum("_bucket_sum").over(earlier).alias("_offset"),
        F.sum("_bucket_sum").over(everything).alias("total"),
    )

    within = (
        Window.partitionBy("_bucket").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = F.sum(measure).over(within)
    # ``offsets`` has one row per slice, so at most ``buckets`` rows.
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    running = (
        joined.withColumn("_inside", inside)
        .withColumn(
            "running_total",
            F.when(F.col("_offset").isNull() & F.col("_inside").isNull(), F.lit(None))
            .otherwise(F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))),
        )
    )
    return running.select(
        key,
        measure,
        "total",
        "running_total",
        ratio(F.col("running_total"), F.col("total")).alias("running_share"),
        "_bucket",
    )


def order_running(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Sort the output of :func:`descending_running_total` into curve order."""
    return df.orderBy(F.col("_bucket"), F.col(measure).desc_nulls_last(),
                      F.col(key).asc_nulls_last()).drop("_bucket")
