"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.session import materialise, shared_path

__all__ = ["BROADCAST_ROWS", "broadcast_if_small", "materialise", "shared_path"]

#: Tables of words are broadcast up to so many rows (some 50 MB) and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, with a broadcast hint if its rows are few."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
