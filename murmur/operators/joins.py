"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else left to a shuffle join.

    Meant for reference tables (tags, topics, lexicons) whose size does not grow with the data;
    the count is taken so the broadcast stays proven small even if that assumption breaks.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
