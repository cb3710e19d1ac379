"""Numeric and NULL-handling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimal(c: Column | str, precision: int, scale: int, name: str = "value") -> Column:
    """Round to decimal(precision, scale), halves away from zero.

    A value that does not fit fails the job, whatever the session's ANSI
    setting, instead of silently becoming NULL.
    """
    x = _col(c)
    limit = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, 0))
    rounded = F.round(x, scale)
    return (
        F.when(F.abs(rounded) >= limit, F.raise_error(F.lit(f"{name} does not fit decimal({precision},{scale})")))
        .otherwise(rounded)
        .cast(T.DecimalType(precision, scale))
    )


def zero_fill(c: Column | str, zero=0) -> Column:
    """Missing counts and ratios become zero."""
    return F.coalesce(_col(c), F.lit(zero))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; 0.0 when the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def share(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the denominator is 0 or missing."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
