"""Micro-batch tables that survive a stop at any moment.

A replayed micro-batch is always computed and written again, because the state
store expects it to be consumed.  ``batch_writer`` therefore gives each attempt
a partition of its own and records the attempt once all of its files are
written.  Readers take exactly one recorded attempt per batch, so a half-written
attempt is never seen and a repeated one never counts twice.

``latest`` reads a table of updated rows back as the current value per key (the
row of the highest batch), a merge done at read time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from edgeflow.sources.runs import append_run, commit, new_run_id, read_if_present


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending ``make(batch)`` to each output as one attempt of the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, new_run_id()
        if len(outputs) > 1:
            batch = batch.persist()  # one pass over the stream's state feeds all outputs
        try:
            for path, make in outputs.items():
                rows = make(batch).withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
                rows.write.mode("append").partitionBy("batch_id", "attempt").parquet(path)
                done = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
                commit(spark, f"{path}/_attempts", done)
        finally:
            if len(outputs) > 1:
                batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of every recorded batch with their ``batch_id``; empty before the first row."""
    attempts, stored = read_if_present(spark, f"{path}/_attempts"), read_if_present(spark, path)
    if attempts is None or stored is None:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", IntegerType())]))
    # One short row per micro-batch.
    chosen = attempts.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return stored.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the highest batch."""
    picked = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_snapshot(spark: SparkSession, table_dir: str | None) -> tuple[DataFrame | None, int]:
    """The newest committed snapshot at ``table_dir`` and the last batch folded into it."""
    if table_dir is None:
        return None, -1
    runs = read_if_present(spark, f"{table_dir}/_runs")
    if runs is None:
        return None, -1
    newest = runs.orderBy(F.col("run").desc()).first()
    return spark.read.parquet(table_dir).where(F.col("run") == newest["run"]).drop("run"), newest["upto_batch"]


def current(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: list[str],
    values: list[str],
    table_dir: str | None = None,
    last_batch: int | None = None,
) -> DataFrame:
    """The current value per key: the compacted snapshot, if any, updated by newer batches.

    ``last_batch`` ignores batches after it, for a consistent compaction.
    """
    snapshot, upto = latest_snapshot(spark, table_dir)
    batches = read_batches(spark, path, schema).where(F.col("batch_id") > upto)
    if last_batch is not None:
        batches = batches.where(F.col("batch_id") <= last_batch)
    if snapshot is not None:
        batches = snapshot.withColumn("batch_id", F.lit(upto)).unionByName(batches.select(*keys, *values, "batch_id"))
    return latest(batches, keys, values)


def compact(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], values: list[str], table_dir: str
) -> None:
    """Fold every batch written so far into a new committed snapshot at ``table_dir``.

    Readers then merge only batches newer than the snapshot; nothing is deleted.
    """
    upto = read_batches(spark, path, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    _, done = latest_snapshot(spark, table_dir)
    if done >= upto:
        return
    run_id = new_run_id()
    append_run(current(spark, path, schema, keys, values, table_dir, upto), table_dir, run_id)
    commit(spark, f"{table_dir}/_runs", spark.range(1).select(F.lit(run_id).alias("run"), F.lit(upto).alias("upto_batch")))
