"""Tables whose days can be rewritten one by one.

The rows lie in parts, each written once and sorted by day. A small table names the part
that holds each day's current rows, and a view joins the two, so that readers and SQL see
an ordinary table. Replacing some days writes a new part with just those, then switches
the small table in one step: a stop before that leaves the table as it was, and readers
never see half of a change. Rows of replaced days stay in their old parts until
:func:`compact`; they are skipped by the join, and parts without current days are dropped
from the catalog. Files are left for the owner of the warehouse to prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_id, shuffle_partitions
from tillroll.sources.warehouse import database_location, replace_table, table_exists


def current_days(spark: SparkSession, database: str, table: str, day: str = "order_date") -> DataFrame:
    """The part that holds each day: ``(day, part)``, one row per day, NULL being a day of its own."""
    return spark.table(f"`{database}`.`{table}_days`").select(day, "part")


def on_days(rows: DataFrame, days: DataFrame, day: str = "order_date", how: str = "left_semi") -> DataFrame:
    """The ``rows`` on any of ``days``, or with ``left_anti`` on none of them. NULL days match."""
    return rows.alias("r").join(days.alias("d"), F.col(f"r.{day}").eqNullSafe(F.col(f"d.{day}")), how)


def replace_days(rows: DataFrame, days: DataFrame | None, database: str, table: str,
                 day: str = "order_date") -> DataFrame:
    """Make ``rows`` the whole content of ``days``, and of the table if ``days`` is None.

    All ``rows`` must lie on ``days``; a day without rows leaves the table. Returns the table.
    """
    spark = rows.sparkSession
    parts, part = f"`{database}`.`{table}_parts`", run_id()
    home = f"{database_location(spark, database)}/{table}_parts"
    # A whole table fills all partitions: merged ones would be too large to sort in memory.
    whole = [shuffle_partitions(spark)] if days is None else []
    rows.repartitionByRange(*whole, day).sortWithinPartitions(day).write.parquet(f"{home}/part={part}")
    if not table_exists(spark, database, f"{table}_parts"):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        spark.sql(f"CREATE TABLE {parts} ({columns}, part string) USING parquet PARTITIONED BY (part) LOCATION '{home}'")
    spark.sql(f"ALTER TABLE {parts} ADD IF NOT EXISTS PARTITION (part='{part}') LOCATION '{home}/part={part}'")

    owners = spark.read.schema(rows.schema).parquet(f"{home}/part={part}").select(day).distinct() \
        .withColumn("part", F.lit(part))
    if days is not None:
        owners = on_days(current_days(spark, database, table, day), days, day, "left_anti").unionByName(owners)
    replace_table(owners.coalesce(1), database, f"{table}_days")

    names = ", ".join(f"p.`{name}`" for name in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {names} FROM {parts} p "
              f"JOIN `{database}`.`{table}_days` d ON p.part = d.part AND p.`{day}` <=> d.`{day}`")
    held = {row.part for row in current_days(spark, database, table, day).select("part").distinct().collect()}
    for (name,) in spark.sql(f"SHOW PARTITIONS {parts}").collect():
        if name.removeprefix("part=") not in held | {part}:
            spark.sql(f"ALTER TABLE {parts} DROP PARTITION (part='{name.removeprefix('part=')}')")
    return spark.table(f"`{database}`.`{table}`")


def compact(spark: SparkSession, database: str, table: str, day: str = "order_date") -> DataFrame:
    """Write all current rows as one part, so that readers no longer pass over replaced ones."""
    return replace_days(spark.table(f"`{database}`.`{table}`"), None, database, table, day)
