"""Aggregate measures of the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendflow.schemas import MONEY


def sum_money(c: str = "amt") -> Column:
    """Exact sum narrowed to decimal(18,2); NULL when all inputs are NULL or it overflows."""
    return F.sum(c).try_cast(MONEY)


def sum_wide(c: str = "amt") -> Column:
    """Exact sum at Spark's widened precision (decimal(28,2) for money)."""
    return F.sum(c)


def count_rows() -> Column:
    """Rows in the group, repeats and NULL amounts included, as an int; NULL beyond its range, like a sum."""
    return F.count(F.lit(1)).try_cast("int")


def count_present(c: str = "cc_num") -> Column:
    """Rows whose column is not NULL (a NULL-card group gives 0)."""
    return F.count(c)
