"""First-touch attribution in a single hash aggregation.

A customer's first purchase day and whether any purchase on that day was online
are found together by packing each line into one long, ``day * 2 + flag`` with
flag 0 for online and 1 for physical, and taking the minimum per customer. The
minimum picks the earliest day and, on that day, online over physical. A plain
``min`` over a long keeps Spark's partial hash aggregation, so customers that
buy very often cost one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)


def pack_day_flag(day: Column, flag: Column) -> Column:
    """``days since 1970-01-01 * 2 + flag`` as a long; ``flag`` must be 0 or 1."""
    return F.datediff(day, F.lit(EPOCH)).cast("long") * 2 + flag.cast("long")


def unpack_day(packed: Column) -> Column:
    """The day of a packed value (floor division, correct before 1970 too)."""
    days = ((packed - F.pmod(packed, F.lit(2))) / 2).cast("int")
    return F.date_add(F.lit(EPOCH), days)


def unpack_flag(packed: Column) -> Column:
    return F.pmod(packed, F.lit(2)).cast("int")
