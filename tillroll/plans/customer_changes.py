"""How customers change: what moves revenue from year to year, and when they try the other channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.calendar import year_start
from tillroll.plans.lines import with_measures
from tillroll.plans.star_schema_sql import star_sql


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Each year's change in revenue over the year before, by what its customers did.

    Causes are ``new``, ``won_back``, ``lost``, ``more``, ``less`` and ``same``; lines without
    a customer count as ``unknown``. The changes of a year add up to its whole change in
    revenue. Years whose previous year has no lines are left out.
    """
    per_year = with_measures(lines).groupBy("customer_key", "year").agg(
        F.coalesce(M.amount_sum(F.col("revenue")), F.lit(0)).cast("decimal(38,3)").alias("revenue"))
    # A customer has at most one row per year here, so no task gets a long list.
    years = Window.partitionBy("customer_key").orderBy("year")
    revenue, before = F.col("revenue"), F.lag("revenue").over(years)
    last, following = F.lag("year").over(years), F.lead("year").over(years)
    next_year = F.add_months("year", 12)
    stayed = last == F.add_months("year", -12)
    cause = (F.when(last.isNull(), "new").when(~stayed, "won_back")
             .when(revenue > before, "more").when(revenue < before, "less").otherwise("same"))
    moves = per_year.select(
        "customer_key",
        F.struct("year", cause.alias("cause"), F.when(stayed, revenue - before).otherwise(revenue).alias("change"),
                 F.lit(1).alias("bought")).alias("came"),
        F.when(following.isNull() | (following != next_year), F.struct(
            next_year.alias("year"), F.lit("lost").alias("cause"), (-revenue).alias("change"),
            F.lit(0).alias("bought"))).alias("went"))
    known = F.col("customer_key").isNotNull()
    causes = (moves.select("customer_key", F.explode(F.array("came", "went")).alias("move")).filter("move IS NOT NULL")
              .groupBy("move.year", F.when(known, F.col("move.cause")).otherwise("unknown").alias("cause"))
              .agg(F.count("customer_key").alias("customers"), F.sum("move.change").cast("decimal(38,3)").alias("change"),
                   F.max("move.bought").alias("bought")))
    # A handful of rows per year are left.
    calendar = Window.orderBy(F.year("year"))
    return (causes.withColumn("now", F.max("bought").over(calendar.rangeBetween(0, 0)))
            .withColumn("earlier", F.max("bought").over(calendar.rangeBetween(-1, -1)))
            .filter("now = 1 AND earlier = 1").select("year", "cause", "customers", "change"))


def channel_crossover(lines: DataFrame) -> DataFrame:
    """Share of customers who have bought in the other channel, by days since their first purchase.

    Customers who haven't crossed count as observed until the last order day, so those who
    joined late don't lower the share (the Kaplan-Meier estimate). One row per first year,
    first channel and number of days at which someone crosses.
    """
    measured = with_measures(lines).select("customer_key", "order_date", "channel")
    last_day = measured.agg(F.max("order_date")).scalar()
    firsts = measured.filter("customer_key IS NOT NULL").groupBy("customer_key").agg(
        F.min(F.when(F.col("channel") == M.ONLINE, F.col("order_date"))).alias("online"),
        F.min(F.when(F.col("channel") != M.ONLINE, F.col("order_date"))).alias("physical"))
    first, crossing = F.least("online", "physical"), F.when(F.col("online").isNotNull(), F.greatest("online", "physical"))
    crossing = F.when(F.col("physical").isNotNull(), crossing)
    timed = firsts.select(
        year_start(first).alias("first_year"),
        F.when(F.col("online") == first, M.ONLINE).otherwise(M.PHYSICAL).alias("acquisition_channel"),
        F.datediff(F.coalesce(crossing, last_day), first).alias("days"), crossing.isNotNull().cast("int").alias("crosses"))
    group = ["first_year", "acquisition_channel"]
    per_day = timed.groupBy(*group, "days").agg(F.count("*").alias("n"), F.sum("crosses").alias("crossed"))
    # One row per day from here on.
    days = Window.partitionBy(*group).orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(days.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.sum(F.log1p(-F.col("crossed") / F.col("at_risk"))).over(days.rowsBetween(Window.unboundedPreceding, 0))
    share = F.when(F.col("crossed") == F.col("at_risk"), 1.0).otherwise(-F.expm1(stay))
    return (at_risk.withColumn("crossed_share", share).filter("crossed > 0")
            .select(*group, "days", "at_risk", "crossed", "crossed_share"))


# Reference SQL (DuckDB).
REVENUE_BRIDGE_SQL = star_sql("""
per_year AS (SELECT customer_key, year, coalesce(sum(revenue), 0) AS revenue FROM measured GROUP BY ALL),
years AS (SELECT DISTINCT year FROM measured),
compared AS (SELECT year, CAST(year - INTERVAL 1 YEAR AS DATE) AS earlier FROM years
             WHERE CAST(year - INTERVAL 1 YEAR AS DATE) IN (SELECT year FROM years)),
firsts AS (SELECT customer_key, min(year) AS first_year FROM per_year GROUP BY customer_key),
both_years AS (
    SELECT c.year, f.customer_key, f.first_year, a.revenue AS now, b.revenue AS before
    FROM compared c CROSS JOIN firsts f
    LEFT JOIN per_year a ON a.year = c.year AND a.customer_key IS NOT DISTINCT FROM f.customer_key
    LEFT JOIN per_year b ON b.year = c.earlier AND b.customer_key IS NOT DISTINCT FROM f.customer_key
    WHERE a.year IS NOT NULL OR b.year IS NOT NULL
)
SELECT year,
       CASE WHEN customer_key IS NULL THEN 'unknown' WHEN now IS NULL THEN 'lost' WHEN first_year = year THEN 'new'
            WHEN before IS NULL THEN 'won_back' WHEN now > before THEN 'more' WHEN now < before THEN 'less'
            ELSE 'same' END AS cause,
       count(customer_key) AS customers, sum(coalesce(now, 0) - coalesce(before, 0)) AS change
FROM both_years GROUP BY ALL
""")
CHANNEL_CROSSOVER_SQL = star_sql("""
firsts AS (
    SELECT customer_key, min(order_date) AS first_date,
           CASE WHEN arg_min(channel, (order_date, channel)) = 'online' THEN 'online' ELSE 'physical' END AS acquisition_channel
    FROM measured WHERE customer_key IS NOT NULL GROUP BY customer_key
),
crossings AS (
    SELECT f.customer_key, min(m.order_date) AS crossing FROM firsts f
    JOIN measured m ON m.customer_key = f.customer_key AND m.channel <> f.acquisition_channel GROUP BY f.customer_key
),
timed AS (
    SELECT CAST(date_trunc('year', first_date) AS DATE) AS first_year, acquisition_channel, crossing,
           CAST(coalesce(crossing, (SELECT max(order_date) FROM measured)) - first_date AS INTEGER) AS days
    FROM firsts LEFT JOIN crossings USING (customer_key)
),
per_day AS (SELECT first_year, acquisition_channel, days, count(*) AS n, count(crossing) AS crossed FROM timed GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY first_year, acquisition_channel ORDER BY days DESC) AS at_risk FROM per_day)
SELECT first_year, acquisition_channel, days, at_risk, crossed,
       1 - product(1 - crossed / at_risk) OVER (PARTITION BY first_year, acquisition_channel ORDER BY days) AS crossed_share
FROM risk WHERE crossed > 0
""")
