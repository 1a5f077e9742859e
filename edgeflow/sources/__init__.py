"""Readers and writers: Parquet tables, raw edge/path/text lines, text sinks."""
from edgeflow.sources.tables import read_table, stream_table

__all__ = [
    "read_table",
    "stream_table",
]
