"""Broadcast a join side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup lists (stop words, labels) up to this size are broadcast.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when its rows are few and short enough, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows and measures their values as
    text. Beyond the bounds the join falls back to a shuffle join that adaptive
    execution may still convert.
    """
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(sum(sizes, F.lit(0)))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
