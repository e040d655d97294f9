"""Reading input tables, and tables written to the shared checkpoint folder to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, run_id


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then read a plain table: nothing upstream runs twice, and a lost
    executor costs only its own unfinished tasks.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_owner(docs: DataFrame) -> DataFrame:
    """Adds ``_owner`` to ``docs``: the ``doc_id``, or for each row without one a number of its own.

    These numbers count down from the largest long, so that such rows come last. The
    rows are written once, so that every later step sees the same numbers.
    """
    number = F.lit((1 << 63) - 1) - F.monotonically_increasing_id()
    unnamed = saved(docs.filter("doc_id IS NULL").withColumn("_owner", number), "unnamed")
    return docs.filter("doc_id IS NOT NULL").withColumn("_owner", F.col("doc_id").cast("long")).unionByName(unnamed)
