"""Money expressions. Money is ``decimal(19,4)``; rounding is half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
def zero() -> Column:
    """Money zero."""
    return F.lit(0).cast(MONEY_TYPE)


def money(col: Column) -> Column:
    """Round half up to four decimals and type as money."""
    return F.round(col, 4).cast(MONEY_TYPE)


def nz(col: Column) -> Column:
    """Money with NULL read as zero."""
    return F.coalesce(col, zero())


def money_sum(col: Column) -> Column:
    """Sum of money, zero for an empty or all-NULL group."""
    return money(F.coalesce(F.sum(col), zero()))


def ratio(num: Column, den: Column) -> Column:
    """Quotient as double, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
