"""The money rule of the product feed.

Money arrives as text such as ``"$1,234.50 "``. Every ``$`` and ``,`` is removed,
then outer spaces; what is left must be a plain decimal (an optional ``-``, digits,
and optionally ``.`` followed by digits) that fits ``decimal(10,3)`` after rounding
half away from zero to three places. Anything else (NULL, empty text, ``N/A``,
exponent text such as ``1e2``, an inner space, or a value of ten million or more)
does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.sources.schemas import MONEY

# A plain decimal: optional minus sign, digits, optional fraction, and nothing after it.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def money_digits(text: Column) -> Column:
    """The text with ``$`` and ``,`` removed and outer spaces trimmed."""
    return F.trim(F.translate(text, "$,", ""))


def money_to_decimal(text: Column) -> Column:
    """``decimal(10,3)`` value of money text, or NULL when it does not convert.

    The pattern guard comes first because a bare cast would accept exponent text.
    The cast rounds half away from zero and yields NULL when the value overflows.
    """
    digits = money_digits(text)
    return F.when(digits.rlike(PLAIN_DECIMAL), digits.try_cast(MONEY))


def money_fails(text: Column) -> Column:
    """True when money text does not convert (NULL text included)."""
    return money_to_decimal(text).isNull()
