"""Parquet tables named ``<folder>/<name>.parquet``, read as batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def _as_glob(path: str) -> str:
    # The file stream source lists a folder or a glob, not a single file; a
    # one-character class turns a plain path into a glob matching only itself.
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Streaming read of a table that is one Parquet file or a folder of them.

    New files landing in the folder become new micro-batches, oldest first, of at
    most ``max_files_per_trigger`` files, so a stop repeats only that much of a
    backlog.  The schema is taken from the current table, so the stream never
    infers it from data.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))
