"""Size-checked broadcasting of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 bytes per lookup row: 200,000 rows stay near 40 MB per executor.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, measured: DataFrame | None = None) -> DataFrame:
    """Hint ``df`` for broadcasting only if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of ``measured`` (default:
    ``df`` itself; pass the raw table when ``df`` is derived from it row for
    row, so the count avoids recomputing the derivation). Above the limit the
    frame is returned unhinted and Spark plans a shuffle join, which adaptive
    execution may still turn into a broadcast from runtime sizes.
    """
    probe = measured if measured is not None else df
    rows = probe.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
