"""Merging a new batch of order lines into the loaded sales table.

The merge gives exactly what loading all order lines at once would give: new keys
are inserted, exact repeats change nothing, and a key met with a different row
leaves the table and goes to quarantine with all its distinct rows. It only needs
the current sales table and its quarantine, because a key's fate depends on its
distinct rows alone, and those two tables hold every distinct row of every valid
key seen so far. Running the same merge twice leaves both tables unchanged.

Only keys that occur more than once in the table, the quarantine and the increment are
compared; any other row of the increment is new. The days on which that adds or removes a row are written anew, all others stay as they are (see
:mod:`tillroll.sources.day_table`).

The quarantine is switched before the table. After a stop in between, rows that left
the table are held by both, and merging again ends with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import FEW_KEYS, any_null, split_by_repeats
from tillroll.plans.loading import DATABASE, ORDER_NUMBER_LENGTH, sales_table
from tillroll.sources.schemas import SALES_COLUMNS, SALES_KEY
from tillroll.session import checkpoint_root
from tillroll.sources.day_table import on_days, replace_days
from tillroll.sources.warehouse import ensure_database, replace_table


@dataclass(frozen=True)
class MergeResult:
    rows_added: int
    rows_removed: int
    days_written: int


@dataclass(frozen=True)
class MergedRows:
    """Rows that stay in the table, join it and leave it, and the next quarantine."""

    stay: DataFrame
    added: DataFrame
    removed: DataFrame
    quarantine: DataFrame


def merged_rows(current: DataFrame, quarantine: DataFrame, increment: DataFrame,
                max_key_length: int = ORDER_NUMBER_LENGTH) -> MergedRows:
    """Apply the key rules to the table, its quarantine and ``increment`` together.

    Rows that are alone with their key are new or stay. Only the others, few as a rule,
    are compared. Rows of NULL or too long keys are de-duplicated together.
    """
    bad_key = any_null(SALES_KEY) | (F.length("order_number") > F.lit(max_key_length))
    no_reason = F.lit(None).cast("string").alias("reason")
    table = current.select(*SALES_COLUMNS, no_reason, F.lit("table").alias("source"))
    held = quarantine.select(*SALES_COLUMNS, "reason", F.lit("quarantine").alias("source"))
    new = increment.select(*SALES_COLUMNS, no_reason, F.lit("increment").alias("source"))
    alone, several = split_by_repeats(
        table.unionByName(held.filter(~bad_key)).unionByName(new.filter(~bad_key)), SALES_KEY)
    several = several.checkpoint()
    before = several.filter(F.col("source") == "table").select(*SALES_COLUMNS)
    kept, conflicting = sales_table(several, max_key_length)
    kept = kept.checkpoint()
    refused = sales_table(held.filter(bad_key).unionByName(new.filter(bad_key)), max_key_length)[1]

    def single(source: str) -> DataFrame:
        return alone.filter(F.col("source") == source).select(*SALES_COLUMNS)

    return MergedRows(
        stay=single("table").unionByName(before.intersect(kept)),
        added=single("increment").unionByName(kept.subtract(before)),
        removed=before.subtract(kept),
        quarantine=refused.unionByName(conflicting).unionByName(
            alone.filter(F.col("source") == "quarantine").select(*SALES_COLUMNS, "reason")),
    )


def merged_sales(current: DataFrame, quarantine: DataFrame, increment: DataFrame,
                 max_key_length: int = ORDER_NUMBER_LENGTH) -> tuple[DataFrame, DataFrame]:
    """The whole next sales table and quarantine after merging ``increment``, without writing them."""
    checkpoint_root(current.sparkSession)
    rows = merged_rows(current, quarantine, increment, max_key_length)
    return rows.stay.unionByName(rows.added), rows.quarantine


def load_sales_by_day(spark: SparkSession, order_lines: DataFrame, database: str = DATABASE,
                      table: str = "sales") -> DataFrame:
    """Load ``order_lines`` as a new table that merges can change day by day, and its quarantine."""
    ensure_database(spark, database)
    kept, rejected = sales_table(order_lines)
    replace_table(rejected, database, f"{table}_quarantine")
    return replace_days(kept, None, database, table)


def merge_sales_increment(spark: SparkSession, increment: DataFrame, database: str = DATABASE,
                          table: str = "sales") -> MergeResult:
    """Merge ``increment`` into a table of :func:`load_sales_by_day` and its quarantine."""
    checkpoint_root(spark)
    current = spark.table(f"`{database}`.`{table}`")
    rows = merged_rows(current, spark.table(f"`{database}`.`{table}_quarantine`"), increment)
    added, removed = rows.added.checkpoint(), rows.removed.checkpoint()
    days = added.select("order_date").union(removed.select("order_date")).distinct().checkpoint()

    replace_table(rows.quarantine, database, f"{table}_quarantine")
    result = MergeResult(added.count(), removed.count(), days.count())
    if result.days_written:
        gone = removed.select(*SALES_KEY)
        if result.rows_removed <= FEW_KEYS:
            gone = F.broadcast(gone)
        kept = on_days(current, F.broadcast(days)).join(gone, SALES_KEY, "left_anti")
        replace_days(kept.select(*SALES_COLUMNS).unionByName(added), days, database, table)
    return result
