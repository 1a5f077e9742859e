"""Broadcast behind a size check.

A broadcast side travels through the driver and is held whole by every
executor, so it must have a proven bound.  ``checked_broadcast`` counts the
rows (one cheap job over an already filtered side) and broadcasts only if
the estimated size fits; otherwise the caller keeps a shuffle plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on a replicated side, in bytes of its row data.
DEFAULT_MAX_BYTES = 256 * 1024 * 1024
# Bytes per column of a row in Spark's binary row format, plus a row header.
_BYTES_PER_COLUMN = 8
_ROW_OVERHEAD = 16


def max_broadcast_rows(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> int:
    """How many rows of ``df`` fit in ``max_bytes``."""
    return max_bytes // (_ROW_OVERHEAD + _BYTES_PER_COLUMN * max(1, len(df.columns)))


def bounded_count(df: DataFrame, limit: int) -> int:
    """The row count of ``df`` if at most ``limit``, else ``limit + 1``; the check stops early."""
    return df.limit(limit + 1).count()


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame | None:
    """``F.broadcast(df)`` when its rows fit in ``max_bytes``, else ``None``."""
    max_rows = max_broadcast_rows(df, max_bytes)
    if bounded_count(df, max_rows) > max_rows:
        return None
    return F.broadcast(df)
