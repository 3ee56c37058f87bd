"""Size-checked broadcast of a join side.

A side is broadcast only after its row count is shown to be at most a bound;
counting stops at ``limit + 1`` rows so the check is cheap even when the side
turns out large.  Beyond the bound the side is joined by shuffle, where
adaptive execution handles skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings


def fits_broadcast(df: DataFrame, max_rows: int = settings.BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = settings.BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
