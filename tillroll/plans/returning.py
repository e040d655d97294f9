"""How likely each customer is to buy again, learned from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.operators.keys import gathered
from tillroll.session import checkpoint_root

CUTOFF = dt.date(2020, 1, 1)
FEATURES = ["orders", "recency", "tenure", "online", "lines_per_order"]


def customer_features(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per customer with a line before ``cutoff``: what their purchases until then look like."""
    known = lines.filter(F.col("customer_key").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    order = ["customer_key", "order_number"]
    per_order = gathered(known, order).groupBy(*order).agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.max(M.is_online(F.col("store_key")).cast("int")).alias("online"))
    per = per_order.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lines").alias("lines"), F.avg("online").alias("online"),
        F.datediff(F.lit(cutoff), F.max("last")).alias("since_last"),
        F.datediff(F.lit(cutoff), F.min("first")).alias("since_first"))
    return per.select(
        "customer_key", F.log("n").alias("orders"), F.log1p("since_last").alias("recency"),
        F.log1p("since_first").alias("tenure"), "online", F.log(F.col("lines") / F.col("n")).alias("lines_per_order"))


def buyers_between(lines: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    """Customers with a line from ``start`` on, before ``end`` if given."""
    inside = F.col("order_date") >= F.lit(start)
    if end is not None:
        inside = inside & (F.col("order_date") < F.lit(end))
    return lines.filter(inside & F.col("customer_key").isNotNull()).select("customer_key").distinct()


def _labelled(lines: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    back = buyers_between(lines, start, end).withColumn("returned", F.lit(True))
    return customer_features(lines, start).join(back, "customer_key", "left").withColumn(
        "returned", F.coalesce("returned", F.lit(False)))


def customer_return_score(lines: DataFrame, cutoff: dt.date = CUTOFF, horizon: int = 365) -> DataFrame:
    """Every customer known before ``cutoff`` with a ``score`` from 0 to 1 for buying again.

    A logistic regression learns from the ``horizon`` days before the cut-off: which of the
    customers known by then came back, given their purchases until then. It is then applied
    to all purchases before the cut-off. Nothing on or after the cut-off enters a score;
    ``returned`` tells what really happened then. If nobody or everybody came back in the
    learning period, customers with more orders score higher: ``n / (n + 1)``.
    """
    checkpoint_root(lines.sparkSession)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = _labelled(lines, cutoff - dt.timedelta(days=horizon), cutoff)
    past = assembler.transform(past).select("features", F.col("returned").cast("double").alias("label")).checkpoint(eager=True)
    customers = _labelled(lines, cutoff, None)
    if past.select("label").distinct().count() < 2:
        orders = F.exp("orders")
        return customers.select("customer_key", (orders / (orders + 1)).alias("score"), "returned")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past)
    return model.transform(assembler.transform(customers)).select(
        "customer_key", F.get(vector_to_array("probability"), F.lit(1)).alias("score"), "returned")
