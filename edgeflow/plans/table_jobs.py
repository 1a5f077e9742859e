"""Jobs that turn the follow table and post lines into stored tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeflow.operators.events import follow_history
from edgeflow.operators.quality import clean_follow_edges
from edgeflow.operators.tokens import token_count
from edgeflow.sources.lines import read_lines
from edgeflow.sources.runs import commit, committed_runs, new_run_id, read_run_folders
from edgeflow.sources.sinks import write_counts


def clean_follow_edges_job(follows: DataFrame, base_dir: str) -> DataFrame:
    """Write the clean edge table and the quarantined rows; returns the clean table.

    A run's tables are ``edges`` and ``quarantine`` in a new folder below
    ``base_dir``, which so holds exactly one copy of each.  ``clean_follow_tables``
    reads those of the newest complete run: a rerun replaces the tables.
    """
    spark, run = follows.sparkSession, new_run_id()
    clean, bad = clean_follow_edges(follows)
    clean.write.parquet(f"{base_dir}/{run}/edges")
    bad.write.parquet(f"{base_dir}/{run}/quarantine")
    commit(spark, f"{base_dir}/_runs", spark.range(1).select(F.lit(run).alias("run")))
    return read_run_folders(spark, base_dir, "edges", clean.schema, [run])


def clean_follow_tables(spark: SparkSession, base_dir: str, follows_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The clean edges and the quarantined rows of the newest complete run (empty before the first)."""
    newest = committed_runs(spark, base_dir)[-1:]
    clean, bad = clean_follow_edges(spark.createDataFrame([], follows_schema))
    return tuple(read_run_folders(spark, base_dir, name, df.schema, newest) for name, df in (("edges", clean), ("quarantine", bad)))


def follow_history_job(follows: DataFrame, events: DataFrame, table_dir: str) -> DataFrame:
    """Write every period of following to a new table at ``table_dir``; returns the stored table."""
    follow_history(follows, events).write.parquet(table_dir)
    return follows.sparkSession.read.parquet(table_dir)


# A stored count line: "(" token "," count ")"; the token may hold commas,
# parentheses and carriage returns, so the count is the last comma field.
COUNT_LINE = r"(?s)\A\((.*),([0-9]+)\)\z"


def token_count_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Count tokens of every line and store ``(token,n)`` lines; returns them parsed back."""
    write_counts(token_count(lines), out_dir)
    stored = read_lines(lines.sparkSession, out_dir)
    return stored.select(
        F.regexp_extract("line", COUNT_LINE, 1).alias("token"),
        F.regexp_extract("line", COUNT_LINE, 2).cast("long").alias("n"),
    )
