"""Business measures as column expressions.

Money stays decimal end to end; only ratios become doubles, computed from the exact
decimal sums, and a zero or NULL divisor gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.sources.schemas import AMOUNT

ONLINE = "online"
PHYSICAL = "physical"
ONLINE_STORE = "0"


def channel(store_key: Column, online_key: str = ONLINE_STORE) -> Column:
    """``online`` for the online shop's key, ``physical`` for anything else.

    A NULL store key is physical: the comparison is NULL and falls to ``otherwise``.
    """
    return F.when(store_key == F.lit(online_key), F.lit(ONLINE)).otherwise(F.lit(PHYSICAL))


def is_online(store_key: Column, online_key: str = ONLINE_STORE) -> Column:
    return F.coalesce(store_key == F.lit(online_key), F.lit(False))


def revenue(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price; NULL for a line without a price."""
    return quantity * unit_price


def cost(quantity: Column, unit_cost: Column) -> Column:
    return quantity * unit_cost


def gross_profit(quantity: Column, unit_price: Column, unit_cost: Column) -> Column:
    """Quantity times (price - cost); NULL unless the line has both."""
    return quantity * (unit_price - unit_cost)


def amount_sum(value: Column) -> Column:
    """Sum of money values as ``decimal(38,3)``; NULL when every value is NULL."""
    return F.sum(value).cast(AMOUNT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous`` as a double, NULL without a usable base."""
    return ratio(current - previous, previous)


def band(value: Column, bounds: Sequence[float | int], labels: Sequence[str],
         inclusive: bool) -> Column:
    """Label ``value`` by ascending ``bounds``; the last label takes the rest.

    With ``inclusive`` a value equal to a bound falls in the lower band. A NULL
    value fails every comparison and takes the last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        test = value <= F.lit(bound) if inclusive else value < F.lit(bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(labels[-1])
    return expr.otherwise(F.lit(labels[-1]))


def lead_time_band(days: Column, bounds: Sequence[int] = (4, 10)) -> Column:
    """Delivery band: ``A`` under the first bound, ``B`` under the second, else ``C``."""
    labels = [chr(ord("A") + i) for i in range(len(bounds) + 1)]
    return band(days, bounds, labels, inclusive=False)


def recency_band(days: Column, bounds: Sequence[int] = (90, 365)) -> Column:
    """Days-since-last-purchase band: ``0-90``, ``91-365`` and ``366+`` by default."""
    labels = []
    low = 0
    for bound in bounds:
        labels.append(f"{low}-{bound}")
        low = bound + 1
    labels.append(f"{low}+")
    return band(days, bounds, labels, inclusive=True)


def frequency_band(orders: Column, bounds: Sequence[int] = (2, 5)) -> Column:
    """Purchase-count band: ``1-2``, ``3-5`` and ``6+`` with the default bounds."""
    labels = []
    low = 1
    for bound in bounds:
        labels.append(f"{low}-{bound}")
        low = bound + 1
    labels.append(f"{low}+")
    return band(orders, bounds, labels, inclusive=True)
