"""Sums of whole pieces that no quantity can break."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from turnolog.functions.text import col_of


def exact_sum(c: Column | str) -> Column:
    """The exact sum of whole numbers as DECIMAL(38,0), for sums that are added up further."""
    return F.sum(col_of(c).cast("decimal(38,0)"))


def total(c: Column | str, window: WindowSpec | None = None) -> Column:
    """The exact sum of whole numbers as BIGINT, null where it doesn't fit.

    Junk such as a 19-digit quantity is a valid BIGINT, and two of them exceed it.
    """
    summed = exact_sum(c)
    return (summed if window is None else summed.over(window)).try_cast("bigint")
