"""Column expressions for per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barriometer.functions.sql import double


def truncate_to_long(value: str) -> Column:
    """Truncate a value toward zero, returning 0 if it is null, NaN or outside the 64-bit integer range."""
    limit = double(2**63)
    return F.expr(f"if({value} >= -{limit} AND {value} < {limit}, bigint({value}), 0L)")


def per_capita_rate_or_zero(count: str, population: str, per: int = 10_000) -> Column:
    """Return ``count`` per ``per`` inhabitants, or 0 if either input is null or the population is zero."""
    return F.expr(f"coalesce(try_divide({count}, {population} / {double(per)}), 0D)")


def per_capita_rate_or_null(count: str, population: str, per: int = 1_000) -> Column:
    """Return ``count`` per ``per`` inhabitants, or null if either input is null or the population is zero."""
    return F.expr(f"try_divide({count}, {population}) * {double(per)}")
