"""Null-aware arithmetic and time helpers, all as built-in Spark expressions.

Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; everything else is kept (Spark compares NaN as the largest value)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """NaN and plus or minus infinity become NULL."""
    c = as_double(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_missing(c: Column | str, numeric: bool = True) -> Column:
    """True where the value is NULL, or NaN for a floating column; never NULL itself."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def null_safe_true(cond: Column) -> Column:
    """A condition that is false, not NULL, when its inputs are missing."""
    return F.coalesce(cond, F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str, fill: float | None = 0.0) -> Column:
    """``numerator / denominator`` as a double.

    ``fill`` applies only when the denominator is exactly zero; a NULL input stays NULL.
    ``fill=None`` makes division by zero NULL as well. ANSI mode would raise on a bare ``/``.
    """
    num = as_double(numerator)
    den = as_double(denominator)
    fill_col = F.lit(fill).cast("double") if fill is not None else F.lit(None).cast("double")
    return F.when(den == 0, fill_col).otherwise(F.try_divide(num, den))


def hour_of_day(step: Column | str) -> Column:
    """Hour of the day 1..24 of a 1-based hourly step."""
    return (F.pmod(_col(step) - 1, F.lit(24)) + 1).cast("int")


def day_of_step(step: Column | str) -> Column:
    """0-based day of a 1-based hourly step: floor((step - 1) / 24)."""
    return F.floor((_col(step) - 1) / F.lit(24)).cast("int")
