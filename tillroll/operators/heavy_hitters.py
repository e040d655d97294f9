"""Frequent items with bounded memory: a weighted Misra-Gries summary per partition.

Each task keeps at most ``k = ceil(1 / error)`` counters. When an Arrow batch adds
more, every counter is lowered by the ``(k+1)``-th largest one and the
non-positive ones are dropped, which undercounts any item by at most the task's
total weight divided by ``k + 1``. Summaries of different tasks are then added
per item by an ordinary aggregation, so the combined estimate of an item lies
between its true weight minus ``error`` times the total weight, and its true
weight. This is the mergeable summary of Agarwal et al. (PODS 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpoint_root


def _reduce(counters: dict, k: int) -> dict:
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {item: w - cut for item, w in counters.items() if w - cut > 0}


def partition_summaries(df: DataFrame, item: str, weight: str, error: float) -> DataFrame:
    """Per-task summaries: ``(item, est, is_total)`` rows, at most ``ceil(1/error)``
    counters per task plus one row (``is_total`` true, ``item`` NULL) holding the
    task's total weight, so the total needs no second pass over the input."""
    k = max(1, math.ceil(1.0 / error))
    item_type = df.schema[item].dataType
    schema = T.StructType([
        T.StructField(item, item_type, True),
        T.StructField("est", T.LongType(), False),
        T.StructField("is_total", T.BooleanType(), False),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for batch in batches:
            total += int(batch[weight].sum())
            sums = batch.groupby(item, dropna=False, sort=False)[weight].sum()
            for key, value in sums.items():
                key = None if (isinstance(key, float) and math.isnan(key)) else key
                counters[key] = counters.get(key, 0) + int(value)
            counters = _reduce(counters, k)
        yield pd.DataFrame({
            item: list(counters.keys()) + [None],
            "est": list(counters.values()) + [total],
            "is_total": [False] * len(counters) + [True],
        })

    return df.select(item, F.col(weight).cast("long").alias(weight)).mapInPandas(summarize, schema)


def frequent_items(df: DataFrame, item: str, weight: str, share: float,
                   error: float) -> DataFrame:
    """Items whose weight is at least ``share`` of the total, with estimated weight.

    Every such item is returned; no item below ``share - error`` of the total is.
    The input is read once: the summaries, small by construction, are
    checkpointed to the shared checkpoint folder and give both the total and the
    estimates.
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    checkpoint_root(df.sparkSession)
    summaries = partition_summaries(df, item, weight, error).checkpoint(eager=True)
    total = summaries.filter(F.col("is_total")).agg(F.sum("est").cast("long")).first()[0] or 0
    estimates = (
        summaries.filter(~F.col("is_total"))
        .groupBy(item).agg(F.sum("est").cast("long").alias("est"))
    )
    return estimates.filter(F.col("est") >= F.lit((share - error) * total))
