"""Session helpers: where jobs put the folders they create."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# With it, Spark removes the shuffle files of a query when that ends, not when the driver happens to collect its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their outputs there, because on a cluster a
    machine-local folder would vanish with the executor that wrote it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A folder path under the checkpoint root that no run has used yet."""
    return f"{checkpoint_root(spark)}/edgeflow/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to ``spark.checkpoint.dir`` and read back from there.

    For intermediate tables that feed several joins: each use reads the stored
    rows instead of recomputing them, and the lineage is cut, so a lost
    executor costs a re-read rather than a rerun from the raw input.
    """
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as a new table under ``spark.checkpoint.dir`` and read back.

    For loops: a checkpoint hands what the optimizer has inferred about its
    rows on to the next step, where it piles up until planning takes longer
    than the work.  A table starts afresh.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` written like ``written``, with its rows dealt by ``key`` over as many buckets as there are shuffle partitions.

    For loops over a large table: joins and groupings by ``key`` find its rows in
    place and only shuffle the other side.  ``df`` should come partitioned by
    ``key``, or each of its tasks writes a file for every bucket.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "dealt")
    name = "edgeflow_" + folder.rpartition("-")[2]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(parts, key).option("path", folder).saveAsTable(name, format="parquet")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; only the catalog forgets them
    return table


class ShortLived:
    """Tables of a loop whose steps are too large to keep them all.

    ``put`` writes a table as ``dealt`` does and then drops the one of the same name
    that it replaces.  The end of the ``with`` block drops the rest, so what is
    computed from them must be collected or stored before.  Inside the block,
    shuffle files go with the query that made them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = fresh_folder(spark, "loop")
        self._database = "edgeflow_" + self._folder.rpartition("-")[2]
        self._tables: dict[str, str] = {}
        self._written = 0

    def __enter__(self) -> ShortLived:
        # Dropping a table that lies in its database's own folder also removes its files.
        location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"CREATE DATABASE {self._database} LOCATION '{location}'")
        self._cleaned = self._spark.conf.get(CLEAN_SHUFFLES, "false")
        self._spark.conf.set(CLEAN_SHUFFLES, "true")
        return self

    def __exit__(self, *error: object) -> None:
        self._spark.conf.set(CLEAN_SHUFFLES, self._cleaned)
        self._spark.sql(f"DROP DATABASE {self._database} CASCADE")

    def put(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        self._written += 1
        table = f"{self._database}.{name}_{self._written}"
        parts = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(parts, *keys).saveAsTable(table, format="parquet")
        if name in self._tables:
            self._spark.sql(f"DROP TABLE {self._tables[name]}")
        self._tables[name] = table
        return self._spark.table(table)
