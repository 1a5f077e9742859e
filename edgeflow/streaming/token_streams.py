"""Streaming token counts over post lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edgeflow.operators.tokens import token_count
from edgeflow.streaming.changelog import batch_writer, compact, current
from edgeflow.streaming.event_streams import StreamRun, finish_query, start_query


def token_count_stream(lines: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Running ``token, n`` over every line that has arrived; changed counts written per batch."""
    write = batch_writer({run.output: lambda b: b})
    return finish_query(start_query(token_count(lines), run, write, "update", available_now), available_now)


TOKEN_SCHEMA = StructType().add("token", "string").add("n", "long")


def token_counts(spark: SparkSession, run: StreamRun, table_dir: str | None = None) -> DataFrame:
    """Current ``token, n`` (from the compacted table at ``table_dir``, if given)."""
    return current(spark, run.output, TOKEN_SCHEMA, ["token"], ["n"], table_dir)


def compact_token_counts(spark: SparkSession, run: StreamRun, table_dir: str) -> None:
    """Fold the counts written so far into a snapshot table."""
    compact(spark, run.output, TOKEN_SCHEMA, ["token"], ["n"], table_dir)
