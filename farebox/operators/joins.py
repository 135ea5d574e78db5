"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows.

    The count runs on the lookup side only (a stored dimension or an
    aggregate), never on the large side. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join, with adaptive execution
    splitting skewed partitions.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large frame to a lookup table, broadcasting the lookup when it is small."""
    return df.join(broadcast_if_small(lookup, max_rows), on, how)
