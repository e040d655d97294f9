"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.plans.star_schema_sql import star_sql
from tillroll.session import checkpoint_root

BLOCK = 200


def _pairs(left: Column, right: Column, same: Column) -> Column:
    """Each product of ``left`` with those of ``right``; if both are the same, with itself and later ones."""
    return F.transform(left, lambda a, i: F.struct(
        a.alias("product_a"), F.when(same, F.slice(right, i + 1, F.size(right))).otherwise(right).alias("partners")))


def pair_counts(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(product_a, product_b, orders)`` of all products that share an order, ``product_a`` the smaller key.

    A product's pair with itself counts the orders that hold it, and a pair of NULLs all
    orders that hold any product, so one pass gives every count. Orders of up to ``block``
    products pair them where the order is; larger ones are cut into blocks, and the pairs
    of blocks are dealt out again, so that no task pairs a very large order alone. An order
    is gathered as its distinct products, at most the catalogue.
    """
    baskets = (
        lines.filter(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
        .groupBy("order_number").agg(F.sort_array(F.collect_set("product_key")).alias("items"))
    )
    small = baskets.filter(F.size("items") <= block).select(
        F.col("items").alias("left"), F.col("items").alias("right"), F.lit(True).alias("same"), F.lit(True).alias("first"))

    starts = F.sequence(F.lit(1), F.size("items"), F.lit(block))
    large = (
        baskets.filter(F.size("items") > block)
        .select("order_number", "items", F.explode(starts).alias("a"))
        .select("order_number", "items", "a", F.explode(F.filter(starts, lambda b: b >= F.col("a"))).alias("b"))
        .select("order_number", "a", "b", F.slice("items", F.col("a"), block).alias("left"),
                F.slice("items", F.col("b"), block).alias("right"))
        .repartition("order_number", "a", "b")
        .select("left", "right", (F.col("a") == F.col("b")).alias("same"),
                ((F.col("a") == 1) & (F.col("b") == 1)).alias("first"))
    )
    whole = F.array(F.struct(F.lit(None).cast("string").alias("product_a"),
                             F.array(F.lit(None).cast("string")).alias("partners")))
    pairs = _pairs(F.col("left"), F.col("right"), F.col("same"))
    return (
        small.unionByName(large)
        .select(F.inline(F.when(F.col("first"), F.concat(whole, pairs)).otherwise(pairs)))
        .select("product_a", F.explode("partners").alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )


def product_affinity(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share an order, with confidence both ways and lift.

    Confidence is the share of one product's orders that hold the other too. A lift above 1
    means that the two meet more often than if orders were put together by chance.
    """
    checkpoint_root(lines.sparkSession)
    counts = pair_counts(lines, block).checkpoint(eager=True)
    orders = (counts.filter(F.col("product_a").isNull()).first() or (None, None, 0))[2]
    single = counts.filter(F.col("product_a") == F.col("product_b"))
    both = counts.filter(F.col("product_a") < F.col("product_b")).withColumnRenamed("orders", "orders_both")
    joined = (
        both.join(single.select("product_a", F.col("orders").alias("orders_a")), "product_a")
        .join(single.select("product_b", F.col("orders").alias("orders_b")), "product_b")
    )
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return joined.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        M.ratio(F.col("orders_both"), F.col("orders_a")).alias("confidence_ab"),
        M.ratio(F.col("orders_both"), F.col("orders_b")).alias("confidence_ba"),
        M.ratio(F.col("orders_both").cast("double") * F.lit(orders), expected).alias("lift"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views.
PRODUCT_AFFINITY_SQL = star_sql("""
held AS (SELECT DISTINCT order_number, product_key FROM lines WHERE product_key IS NOT NULL),
sold AS (SELECT product_key, count(*) AS n FROM held GROUP BY product_key),
together AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS n
    FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY ALL
)
SELECT product_a, product_b, t.n AS orders_both, a.n AS orders_a, b.n AS orders_b,
       t.n / a.n AS confidence_ab, t.n / b.n AS confidence_ba,
       t.n::DOUBLE * (SELECT count(DISTINCT order_number) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM together t JOIN sold a ON a.product_key = product_a JOIN sold b ON b.product_key = product_b
""")
