"""Dense ranks within groups of any size, without sorting a group in one task.

The distinct values are range-partitioned by group and value, so that a large group
spans several slices. A value's rank is its rank inside the slice plus the number of the
group's values in earlier slices. Values repeat in the data as often as they like: only
one row of each takes part in the sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def with_dense_rank(df: DataFrame, value: str, within: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, the gapless rank by ``value`` descending among rows with equal ``within``.

    NULL values rank last, and NULL is a group of its own. ``df`` and the slices are
    checkpointed to the shared checkpoint folder, since both are read more than once.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    keys = [*within, value]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = (
        df.select(*keys).distinct()
        .repartitionByRange(slices, *within, F.col(value).desc_nulls_last())
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = values.groupBy("_slice", *within).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_slice", *within, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))

    inside = Window.partitionBy("_slice", *within).orderBy(F.col(value).desc_nulls_last())
    ranked = values.withColumn("_rank", F.row_number().over(inside)).alias("r").join(
        before.alias("b"), [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("_slice", *within)]
    ).select(*(F.col(f"r.{c}") for c in keys), (F.col("_rank") + F.col("_before")).cast("int").alias(name))
    return df.alias("d").join(
        ranked.alias("r"), [F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}")) for c in keys]
    ).select("d.*", F.col(f"r.{name}"))
