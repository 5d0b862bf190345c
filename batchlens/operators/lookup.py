"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out large. A larger table is returned unchanged and
    joined by shuffle, where adaptive execution may still pick a broadcast at
    run time from the measured size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
