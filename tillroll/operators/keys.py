"""Key validation: find NULL, repeated or conflicting keys and split rows on them.

Most of these aggregate on the key, which Spark pre-aggregates before the shuffle, so
a key that holds a large share of the rows costs one partial row per task rather than
one task holding all its rows. Where nearly every row has a key of its own, that only
fills a task's memory and spills; such rows are gathered by key first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, shuffle_partitions

# So many repeated keys are sent to every executor: about 40 bytes each.
FEW_KEYS = 4_000_000
# Aggregating so many keys in one task takes about 200 MB.
ROWS_PER_PARTITION = 1_000_000


def any_null(columns: Sequence[str]) -> Column:
    test = None
    for c in columns:
        cond = F.col(c).isNull()
        test = cond if test is None else (test | cond)
    return test if test is not None else F.lit(False)


def all_present(columns: Sequence[str]) -> Column:
    return ~any_null(columns)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys held by more than one row, with ``n_rows``."""
    return (
        df.filter(all_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def gathered(df: DataFrame, keys: Sequence[str], rows: int = 0) -> DataFrame:
    """``df`` with the rows of each key in one partition, to aggregate keys of few rows each.

    A given number of partitions stays as it is; merged ones would hold too many keys for memory.
    With the number of ``rows``, large tables get more partitions than the session gives to a shuffle.
    """
    partitions = max(shuffle_partitions(df.sparkSession), math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(partitions, *keys)


def repeated_hashes(codes: DataFrame) -> DataFrame:
    """The values of ``_code`` held by more than one row, most being held by one."""
    return (gathered(codes, ["_code"], codes.count()).groupBy("_code").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1).select("_code"))


def split_by_repeats(df: DataFrame, keys: Sequence[str], few: int = FEW_KEYS) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that are alone with their key, and the rest.

    The second frame holds all rows of every repeated key, and may hold some that are
    alone too. Only a hash of each key is shuffled, at once, to find those that occur
    again; the rows stay where they are. With more than ``few`` such hashes, all rows
    are in the second frame.
    """
    checkpoint_root(df.sparkSession)
    coded = df.withColumn("_code", F.xxhash64(*keys))
    shared = repeated_hashes(coded.select("_code")).checkpoint()
    found = shared.count()
    if found == 0:
        return df, df.filter(F.lit(False))
    if found > few:
        return df.filter(F.lit(False)), df
    shared = F.broadcast(shared)
    return (coded.join(shared, "_code", "left_anti").select(*df.columns),
            coded.join(shared, "_code", "left_semi").select(*df.columns))


def split_unique_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is present and unique, and the rest.

    A row goes to the second frame when any key part is NULL or another row shares
    its key; then every row with that key goes. Returns ``(kept, rejected)``; the
    rejected frame carries a ``reason`` column.
    """
    present = df.filter(all_present(keys))
    repeated = repeated_keys(df, keys).select(*keys)
    kept = present.join(repeated, list(keys), "left_anti")
    rejected = (
        df.filter(any_null(keys)).withColumn("reason", F.lit("null key"))
        .unionByName(
            present.join(repeated, list(keys), "left_semi").withColumn("reason", F.lit("repeated key"))
        )
    )
    return kept, rejected


def keyed_versions(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key with its row count and the smallest and largest payload.

    The key has exactly one distinct row when ``low`` equals ``high`` (NULL-safe),
    since two different rows can never both be the minimum and the maximum. This
    answers "how many distinct rows does the key hold, one or several?" in one
    aggregation, without a distinct over all columns first.
    """
    row = F.struct(*[F.col(c) for c in payload])
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(row).alias("low"),
        F.max(row).alias("high"),
    )


def distinct_row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per non-NULL key: ``n_rows`` input rows and ``n_distinct`` different rows.

    Groups by the whole row first, which spreads a hot key over many tasks, then
    sums the small per-row counts per key.
    """
    columns = df.columns
    per_row = df.filter(all_present(keys)).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
