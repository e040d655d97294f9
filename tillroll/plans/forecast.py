"""Monthly revenue that each store can expect, from its level and the chain's seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import month_start
from tillroll.plans.lines import with_measures
from tillroll.session import checkpoint_root

FROM_MONTH = dt.date(2020, 1, 1)


def _months_after(month: Column, start: dt.date) -> Column:
    """Whole months from ``start``, a first of month, to ``month``; negative before it."""
    return (F.year(month) - start.year) * 12 + F.month(month) - start.month


def seasons(monthly: DataFrame, years: int = 3) -> DataFrame:
    """How a usual year's revenue spreads over the months: ``(place, season)``, 1 on average.

    ``monthly`` has ``ago``, months counted back from -1, and ``revenue``. The last
    ``years`` whole years count equally, whatever they sold. Without a whole year every
    month gets 1.
    """
    year = F.floor((-1 - F.col("ago")) / 12)
    per = monthly.groupBy(year.alias("year"), F.pmod("ago", F.lit(12)).alias("place")).agg(F.sum("revenue").alias("revenue"))
    begun = monthly.agg(F.min("ago").alias("begun"))
    totals = per.groupBy("year").agg(F.sum("revenue").alias("total")).join(F.broadcast(begun)).filter(
        (F.col("year") < years) & (F.col("begun") <= -12 * (F.col("year") + 1)) & (F.col("total") > 0))
    whole = totals.agg(F.count(F.lit(1)).alias("years"))
    shares = per.join(totals, "year").groupBy("place").agg(F.sum(F.col("revenue") * 12 / F.col("total")).alias("shares"))
    months = monthly.sparkSession.range(12).select(F.col("id").cast("int").alias("place"))
    return months.join(shares, "place", "left").join(F.broadcast(whole)).select("place", F.when(
        F.col("years") > 0, F.coalesce("shares", F.lit(0.0)) / F.col("years")).otherwise(1.0).alias("season"))


def store_revenue_forecast(lines: DataFrame, from_month: dt.date = FROM_MONTH, closed_after: int = 6) -> DataFrame:
    """Expected and reached revenue per store for the twelve months from ``from_month``.

    A store's level is its revenue of the last twelve months, or since its first sale, over
    what the seasons of those months would give a store of level 1. The forecast is that
    level in the season of the month. A store that sold nothing in the last ``closed_after``
    months counts as closed and gets 0. Only lines before ``from_month`` are used.
    ``actual`` is NULL for months after the last order date. Stores without an earlier line
    have no row.
    """
    checkpoint_root(lines.sparkSession)
    ago = _months_after(F.col("month"), from_month).cast("int").alias("ago")
    monthly = (
        with_measures(lines).groupBy("store_key", month_start(F.col("order_date")).alias("month"))
        .agg(M.amount_sum(F.col("revenue")).alias("revenue"), F.max("order_date").alias("last"))
        .select("store_key", ago, "revenue", "last").checkpoint(eager=True)
    )
    past = monthly.filter("ago < 0").withColumn("revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))
    season = seasons(past).checkpoint(eager=True)

    stores = past.filter(F.col("store_key").isNotNull()).groupBy("store_key").agg(
        F.min("ago").alias("first"), F.max("ago").alias("latest"),
        F.sum(F.when(F.col("ago") >= -12, F.col("revenue")).otherwise(0.0)).alias("sold"))
    # The month at place p was p - 12 months ago.
    grid = stores.join(F.broadcast(season))
    usual = grid.groupBy("store_key").agg(
        F.sum(F.when(F.col("place") - 12 >= F.col("first"), F.col("season")).otherwise(0.0)).alias("usual"))
    level = F.when(F.col("latest") >= -closed_after, F.coalesce(F.try_divide("sold", "usual"), F.lit(0.0))).otherwise(0.0)

    last = monthly.agg(F.max("last").alias("data_ends"))
    month = F.add_months(F.lit(from_month), F.col("place"))
    return (
        grid.join(usual, "store_key").join(F.broadcast(last))
        .join(monthly.select("store_key", F.col("ago").alias("place"), "revenue"), ["store_key", "place"], "left")
        .select("store_key", month.alias("month"), F.greatest(level * F.col("season"), F.lit(0.0)).alias("forecast"),
                F.when(month <= F.col("data_ends"), F.coalesce(F.col("revenue"), F.lit(0).cast(M.AMOUNT))).alias("actual"))
    )
