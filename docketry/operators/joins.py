"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables with at most this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The bound is measured with a cheap limited count, so a dimension that grows
    past it falls back to a shuffle join that adaptive execution can still turn
    into a broadcast or split when skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast hint for a frame that holds exactly one row by construction (a global aggregate)."""
    return F.broadcast(df)
