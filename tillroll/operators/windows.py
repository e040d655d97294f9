"""Growth over the previous row and shares of a total, applied after aggregation.

These windows run on aggregated rows (one per year, store, band...), never on
order lines, so even an unpartitioned window touches only a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import growth, ratio


def with_growth(df: DataFrame, value: str, order_by: str, partition_by: Sequence[str] = (),
                name: str | None = None) -> DataFrame:
    """Add ``(value - previous) / previous`` over the previous row of the series.

    The previous row is the nearest earlier one present, so a gap year compares
    with the last year that exists. NULL on a series' first row and when the
    previous value is zero or NULL.
    """
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    previous = F.lag(F.col(value), 1).over(window)
    return df.withColumn(name or f"{value}_growth", growth(F.col(value), previous))


def with_share(df: DataFrame, value: str, within: Sequence[str], name: str) -> DataFrame:
    """Add ``value / sum(value) over rows with the same ``within`` keys`` as a double."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*within))
    return df.withColumn(name, ratio(F.col(value), total))


def dense_rank_desc(value: str, partition_by: Sequence[str] = ()) -> Column:
    """Gapless rank by ``value`` descending, NULL values ranked last."""
    window = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return F.dense_rank().over(window).cast("int")
