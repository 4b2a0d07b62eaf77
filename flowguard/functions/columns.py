"""Small column helpers: schema-time column choice and numeric cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_column(df: DataFrame, *names: str) -> Column:
    """The first of ``names`` present in the schema (case-sensitive).

    The choice is made once, when the plan is built, not per row.
    """
    present = set(df.columns)
    for name in names:
        if name in present:
            return F.col(f"`{name}`")
    raise KeyError(f"none of the columns {list(names)} is present; have {df.columns}")


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_zero(col: Column) -> Column:
    """The double value, with NULL, NaN and infinities replaced by 0.0."""
    c = col.cast("double")
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def floor_to_long(col: Column) -> Column:
    """floor() as a 64-bit integer; NULL, NaN and infinite give 0, larger values the nearest limit."""
    c = col.cast("double")
    return F.when(is_finite(c), F.floor(c)).otherwise(F.lit(0).cast("long"))


def bounded_sum(value: Column) -> Column:
    """Sum of 64-bit integers that stops at the 64-bit limits instead of overflowing.

    Upper and lower halves are summed apart, which is exact for any 2 ** 31 rows.
    """
    high = F.sum(F.shiftright(value, 32)).cast("decimal(20,0)") * F.lit(2 ** 32).cast("decimal(10,0)")
    total = high + F.sum(value.bitwiseAND(F.lit(2 ** 32 - 1))).cast("decimal(20,0)")
    limits = [F.lit(x).cast("decimal(20,0)") for x in (-2 ** 63, 2 ** 63 - 1)]
    return F.least(F.greatest(total, limits[0]), limits[1]).cast("long")
