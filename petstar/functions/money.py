"""Exact money arithmetic.

Amounts have at most two decimals, so they are summed as ``decimal(18,2)`` and
returned as double. A double sum would depend on partitioning (and flip rank ties
between runs); the decimal sum does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def money(c: str | Column) -> Column:
    """A double amount as ``decimal(18,2)``; NaN, infinities and overflow become NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of an amount column (NULL over no values)."""
    return F.sum(money(c))


def to_double(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def exact_avg(total: str | Column, count: str | Column) -> Column:
    """Mean from an exact sum and a count of non-NULL values; NULL when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t.cast("double"), n.cast("double"))
