"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a per-key side (files, groups, labels) is broadcast; its
# rows are a few narrow columns, so this stays far below executor memory.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, checked with a bounded scan."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, side: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """Join ``big`` to a per-key side, broadcasting that side when it is proven small.

    A broadcast keeps ``big`` where it is, so a key holding a third of all rows
    costs nothing extra. Beyond ``max_rows`` both sides are shuffled and
    adaptive execution splits skewed keys. ``small`` passes a size decision
    already made (for example for a table this side is a subset of).
    """
    if small is None:
        small = fits_broadcast(side, max_rows)
    return big.join(F.broadcast(side) if small else side, on, how)
