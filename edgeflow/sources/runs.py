"""Tables with committed runs.

A job writes its rows under a new ``run`` partition or folder and, only after
every output of the run is written, appends the run to a manifest table.  Readers
see committed runs only, so a job that stops halfway leaves nothing visible, and a
rerun replaces what readers see without deleting any file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_run(df: DataFrame, path: str, run_id: str) -> None:
    """Append ``df`` as partition ``run=run_id`` of the table at ``path``."""
    df.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("run").parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def commit(spark: SparkSession, manifest: str, rows: DataFrame) -> None:
    """Record committed runs (``rows`` holds a ``run`` column and any keys)."""
    rows.write.mode("append").parquet(manifest)


def committed_runs(spark: SparkSession, base_dir: str) -> list[str]:
    """The committed runs of a job that keeps each run in a folder of its own, oldest first."""
    manifest = read_if_present(spark, f"{base_dir}/_runs")
    return [] if manifest is None else sorted(r.run for r in manifest.select("run").distinct().collect())


def read_run_folders(spark: SparkSession, base_dir: str, name: str, schema: StructType, runs: list[str]) -> DataFrame:
    """The table ``name`` of the given runs; empty without runs."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{base_dir}/{run}/{name}" for run in runs))
