"""Number parsing and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import strip_space


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text read as a decimal, surrounding white space ignored, junk -> NULL."""
    return strip_space(c).try_cast(f"decimal({precision},{scale})")


def parse_long(c: Column | str) -> Column:
    """Text read as a whole number (bigint), junk -> NULL."""
    return strip_space(c).try_cast("bigint")


def parse_int(c: Column | str) -> Column:
    """Text read as an int, junk -> NULL."""
    return strip_space(c).try_cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double when den > 0, else 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def percent(num: Column, den: Column) -> Column:
    """num / den x 100, NULL when den is 0 or NULL."""
    return ratio(num, den) * 100.0


def percent_or_zero(num: Column, den: Column) -> Column:
    """num / den x 100 when den > 0, else 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double") * 100.0).otherwise(F.lit(0.0))


def money(c: Column | str) -> Column:
    """Exact decimal money sum presented as double."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def round_half_even(c: Column) -> Column:
    """Round to the nearest integer, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(c, 0)
