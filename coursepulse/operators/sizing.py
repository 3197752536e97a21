"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_BROADCAST_ROWS = 1_000_000
"""Largest dimension (rows) that is broadcast to every task."""


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Meant for dimension tables read from storage, whose row count Spark can
    take from file metadata; a larger table is joined by shuffle instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
