"""Display text for reports: money with thousands separators, ratios as percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(value: Column) -> Column:
    """``1234.125`` -> ``'1,234.13'``: comma thousands, two decimals.

    Rounds half away from zero in decimal arithmetic before formatting, because
    ``format_number`` alone rounds half to even and can print ``-0.00``.
    """
    rounded = F.round(value.cast("decimal(38,3)"), 2)
    return F.format_number(rounded, 2)


def percent_text(ratio: Column) -> Column:
    """``0.12345`` -> ``'12.35%'``; NULL stays NULL."""
    scaled = ratio.try_cast("decimal(30,12)") * F.lit(100)
    return F.concat(F.format_number(F.round(scaled, 2), 2), F.lit("%"))
