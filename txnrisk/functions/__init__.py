"""Column expressions shared by the operators."""

from txnrisk.functions.expressions import (
    as_double,
    day_of_step,
    finite_or_null,
    hour_of_day,
    is_missing,
    nan_to_null,
    null_safe_true,
    safe_divide,
)
from txnrisk.functions.formatting import format_count, format_money, format_percent

__all__ = [
    "as_double",
    "day_of_step",
    "finite_or_null",
    "format_count",
    "format_money",
    "format_percent",
    "hour_of_day",
    "is_missing",
    "nan_to_null",
    "null_safe_true",
    "safe_divide",
]
