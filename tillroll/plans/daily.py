"""A written table of daily revenue per channel that follows the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import outside_year
from tillroll.plans.lines import EXCLUDE_YEAR, enriched_lines
from tillroll.plans.loading import DATABASE
from tillroll.plans.sales import daily_channel_revenue
from tillroll.session import checkpoint_root
from tillroll.sources.day_table import current_days, on_days
from tillroll.sources.warehouse import replace_table, table_exists

KEY = ["order_date", "channel"]
FIGURES = ["lines", "units", "revenue"]


def refresh_daily_revenue(spark: SparkSession, products: DataFrame, database: str = DATABASE, table: str = "sales",
                          exclude_year: int | None = EXCLUDE_YEAR) -> DataFrame:
    """Bring ``daily_revenue`` in step with the sales table and report the figures that changed.

    Every row notes the part of the sales table that its day was read from. Days whose part
    has changed since are computed anew, so only days that were written are read, and a
    refresh that was stopped or left out is made up for by the next one. Returns one row per
    changed ``(order_date, channel)`` with the figures before and after; a missing row
    counts as 0 lines and units and NULL revenue.
    """
    checkpoint_root(spark)
    days = current_days(spark, database, table).filter(outside_year(F.col("order_date"), exclude_year))
    if table_exists(spark, database, "daily_revenue"):
        old = spark.table(f"`{database}`.`daily_revenue`")
    else:
        empty = "order_date date, channel string, lines bigint, units bigint, revenue decimal(38,3), part string"
        old = spark.createDataFrame([], empty)
    known = old.select("order_date", "part").distinct()
    stale = days.subtract(known).union(known.subtract(days)).select("order_date").distinct().checkpoint()

    lines = enriched_lines(on_days(spark.table(f"`{database}`.`{table}`"), stale), products, exclude_year)
    new = daily_channel_revenue(lines).join(days, "order_date").checkpoint()
    was = on_days(old, stale).select(*KEY, *(F.col(c).alias(f"{c}_before") for c in FIGURES))
    now = new.select(*KEY, *(F.col(c).alias(f"{c}_after") for c in FIGURES))
    counts = [f"{c}_{side}" for c in ("lines", "units") for side in ("before", "after")]
    same = F.lit(True)
    for c in FIGURES:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    changes = (
        was.join(now, KEY, "full").filter(~same)
        .withColumns({c: F.when(F.col(f"lines_{c.split('_')[1]}").isNull(), 0).otherwise(F.col(c)) for c in counts})
        .select(*KEY, *(f"{c}_{side}" for c in FIGURES for side in ("before", "after"))).checkpoint()
    )
    replace_table(on_days(old, stale, how="left_anti").unionByName(new).coalesce(1), database, "daily_revenue")
    return changes
