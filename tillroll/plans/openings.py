"""What a new branch takes from the branches around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.plans.star_schema_sql import star_sql
from tillroll.sources.schemas import AMOUNT

STATE = ["country", "state"]


def _steps(rows: DataFrame, value: str, start, end=None) -> DataFrame:
    """``value`` as a step up on the day ``start`` and, if it ends, a step down after ``end``."""
    up = rows.select(*STATE, start.alias("day"), F.col(value).alias(value))
    if end is None:
        return up
    lasting = start <= end
    down = rows.filter(lasting).select(*STATE, F.date_add(end, 1).alias("day"), (-F.col(value)).alias(value))
    return rows.filter(lasting).select(*STATE, start.alias("day"), F.col(value).alias(value)).unionByName(down)


def store_cannibalisation(branches: DataFrame, branch_sales: DataFrame, products: DataFrame,
                          days: int = 365) -> DataFrame:
    """Revenue of a state's older branches in the ``days`` before and after a branch opens there.

    Older branches are those open before the whole period. A sale of theirs counts for every
    opening within ``days`` of it, that is for a range of opening days. So each day's sales
    are added on the first day of that range and taken off after its last; the running total
    on an opening day is what its period sold. No branch is joined with another, and a
    state's window holds at most one row per calendar day.
    """
    span = branch_sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    placed = branches.filter(F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("open_date").isNotNull())
    daily = (
        branch_sales.join(products.select("product_key", "unit_price_usd"), "product_key")
        .filter(F.col("sale_date").isNotNull())
        .groupBy("branch_id", "sale_date").agg(M.amount_sum(M.revenue(F.col("quantity"), F.col("unit_price_usd"))).alias("sold"))
        .join(placed, "branch_id")
        .groupBy(*STATE, "open_date", "sale_date").agg(M.amount_sum(F.col("sold")).alias("sold"))
        .filter(F.col("sold").isNotNull())
    )
    old_enough, sold_on = F.date_add("open_date", days), F.col("sale_date")
    before = daily.withColumn("revenue_before", F.col("sold"))
    after = daily.withColumn("revenue_after", F.col("sold"))
    steps = (
        _steps(before, "revenue_before", F.greatest(F.date_add(sold_on, 1), old_enough), F.date_add(sold_on, days))
        .unionByName(_steps(after, "revenue_after", F.greatest(F.date_sub(sold_on, days - 1), old_enough), sold_on),
                     allowMissingColumns=True)
        .unionByName(_steps(placed.withColumn("others", F.lit(1)), "others", old_enough), allowMissingColumns=True)
        .unionByName(placed.select(*STATE, F.col("open_date").alias("day")), allowMissingColumns=True)
    )
    totals = ("others", "revenue_before", "revenue_after")
    per_day = steps.groupBy(*STATE, "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals))
    so_far = Window.partitionBy(*STATE).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(*STATE, F.col("day").alias("open_date"), *(F.sum(c).over(so_far).alias(c) for c in totals))

    first, last = F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date")
    covered = (F.date_sub("open_date", days) >= first) & (F.date_add("open_date", days - 1) <= last)
    change = F.col("revenue_after") - F.col("revenue_before")
    return placed.filter(covered).join(running, [*STATE, "open_date"]).filter(F.col("others") > 0).select(
        "branch_id", *STATE, "open_date", F.col("others").cast("bigint").alias("others"),
        F.col("revenue_before").cast(AMOUNT).alias("revenue_before"),
        F.col("revenue_after").cast(AMOUNT).alias("revenue_after"),
        M.ratio(change, F.col("revenue_before")).alias("revenue_change"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views.
STORE_CANNIBALISATION_SQL = star_sql("""
span AS (SELECT min(sale_date) AS low, max(sale_date) AS high FROM branch_sales),
opened AS (
    SELECT b.* FROM branches b, span
    WHERE b.open_date - 365 >= low AND b.open_date + 364 <= high
),
around AS (
    SELECT o.branch_id, o.open_date, other.branch_id AS other_id
    FROM opened o JOIN branches other
      ON other.country = o.country AND other.state = o.state AND other.open_date <= o.open_date - 365
),
sold AS (
    SELECT s.branch_id, s.sale_date, s.quantity * p.unit_price_usd AS revenue
    FROM branch_sales s JOIN products p ON p.product_key = s.product_key
),
sums AS (
    SELECT a.branch_id, count(DISTINCT a.other_id) AS others,
           CAST(coalesce(sum(revenue) FILTER (sale_date < open_date), 0) AS DECIMAL(38,3)) AS revenue_before,
           CAST(coalesce(sum(revenue) FILTER (sale_date >= open_date), 0) AS DECIMAL(38,3)) AS revenue_after
    FROM around a LEFT JOIN sold s ON s.branch_id = a.other_id
     AND s.sale_date BETWEEN a.open_date - 365 AND a.open_date + 364
    GROUP BY a.branch_id
)
SELECT o.branch_id, o.country, o.state, o.open_date, others, revenue_before, revenue_after,
       CAST(revenue_after - revenue_before AS DOUBLE) / NULLIF(CAST(revenue_before AS DOUBLE), 0) AS revenue_change
FROM sums JOIN opened o ON o.branch_id = sums.branch_id
""")
