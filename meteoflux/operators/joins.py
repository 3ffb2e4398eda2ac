"""Joins against tables that grow with the data but stay far smaller than the readings.

A side is broadcast only after its row count was checked against a bound; beyond the bound the
join is left to a shuffle (sort-merge) join, where adaptive execution splits a skewed key such
as a location that holds a third of all readings. Counting the narrow projected side costs one
scan of a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 40 bytes per row for the narrow per-location tables joined here: 2M rows ~ 80 MB.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`small` marked for broadcast when it has at most max_rows rows, else unchanged."""
    # The count stops after max_rows + 1 rows: enough to decide, without scanning a large side.
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """big joined with small, broadcasting small only below the row bound."""
    return big.join(bounded_broadcast(small, max_rows), on, how)
