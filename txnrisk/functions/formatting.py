"""Display text for report numbers, computed on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_round(c: Column) -> Column:
    """A double rounded to hundredths by its exact binary value, ties to the even one."""
    size = F.abs(c)
    # The part after the point in units of 2^-60 is a whole number, or the value rounds to 0. Its two
    # halves of 30 bits are multiplied by 100 on their own, as the product needs more than a long.
    part, unit = (size - F.floor(size)) * F.lit(2.0**30), 2**30
    low = (((part - F.floor(part)) * F.lit(2.0**30)).cast("long")) * 100
    high = F.floor(part) * 100 + F.shiftright(low, 30)
    hundredths, rest = F.shiftright(high, 30), high.bitwiseAND(unit - 1) * unit + low.bitwiseAND(unit - 1)
    half = F.lit(2**59)
    up = (rest > half) | ((rest == half) & (hundredths % 2 == 1))
    total = F.floor(size).cast("decimal(30,0)") * 100 + hundredths + up.cast("int")
    return (F.when(c < 0, -total).otherwise(total) * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")


def format_count(c: Column) -> Column:
    """Integer with comma thousands separators: ``1,234``."""
    return F.when(c.isNotNull(), F.format_number(c.cast("decimal(38,0)"), 0))


def format_money(c: Column) -> Column:
    """Dollar amount with two decimals and separators: ``$1,234.56`` or ``$-1,234.56``."""
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(_exact_round(c), 2)))


def format_percent(c: Column) -> Column:
    """A share as a percentage with two decimals: 0.0077 becomes ``0.77%``."""
    return F.when(c.isNotNull(), F.concat(F.format_number(_exact_round(c * F.lit(100.0)), 2), F.lit("%")))
