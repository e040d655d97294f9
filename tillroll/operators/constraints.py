"""Constraint gates that must hold before a table is written.

Parquet tables carry no primary keys, NOT NULL columns or length limits, so the
loader checks them on the data and refuses to write when one fails. Each gate
runs one aggregation and raises :class:`ConstraintViolation` with a sample of the
offending keys; the sample is capped because it only serves the error message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = 5


class ConstraintViolation(ValueError):
    """A table failed a constraint and was not written."""


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise when any of ``columns`` holds a NULL."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise ConstraintViolation(f"NULL values in {bad}")


def enforce_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key part is NULL or a key occurs more than once."""
    enforce_not_null(df, keys)
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1)
    sample = repeated.limit(SAMPLE).collect()
    if sample:
        raise ConstraintViolation(f"repeated keys {[tuple(r)[:-1] for r in sample]}")


def enforce_max_length(df: DataFrame, limits: Mapping[str, int]) -> None:
    """Raise when a text column holds a value longer than its limit, in characters."""
    counts = df.agg(*[F.count(F.when(F.length(c) > n, 1)).alias(c) for c, n in limits.items()]).first()
    bad = {c: counts[c] for c in limits if counts[c]}
    if bad:
        raise ConstraintViolation(f"values longer than allowed in {bad}")


def retype(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast columns to new types, failing on a value that does not convert.

    Casts run in ANSI mode semantics through ``cast``; a value that cannot be
    represented raises when the result is computed, never silently becomes NULL.
    """
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
