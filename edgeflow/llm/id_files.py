"""Token ids of a corpus in compressed files, in the order of document ids.

A file holds frames, each with the ids of whole documents.  The ids of a frame
are cut into blocks, which ``range_coder`` compresses separately, with a
checksum each.  Files are Parquet tables of frames, so any store that Spark
writes to will do, and readers that want a few documents skip other frames.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from edgeflow.llm import range_coder
from edgeflow.llm.bpe import encoder
from edgeflow.llm.words import slices
from edgeflow.operators.broadcast import checked_broadcast

FRAME_CHARS = 20_000_000
SLICE_CHARS = 1_000_000
FRAME = (
    "part int, frame int, n_ids long, doc_ids array<long>, lengths array<int>, "
    "sizes array<int>, checksums array<long>, blocks binary"
)
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"


def write_id_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of every whole text to a new ``folder``, ``end_id`` after each document.

    Documents are ordered by id, rows without one last.  Null and empty texts
    only have the end id.  Repeated rows are all written.  Other columns are
    ignored.  Parts of the id order go to separate tasks and files; the number
    of parts is ``spark.sql.shuffle.partitions``.
    """
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], FRAME).schema)

    def frames(batches: Iterator[pa.RecordBatch]):
        held: list[np.ndarray] = []
        names: list[int | None] = []
        chars = number = 0

        def frame(part: int) -> pa.RecordBatch:
            lengths = [len(ids) for ids in held]
            blocks, sizes, checksums = range_coder.encode(np.concatenate(held))
            row = [part, number, sum(lengths), names, lengths, sizes, checksums, blocks]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

        part = 0
        for rows in slices(batches, 1, SLICE_CHARS):
            part = rows[0][2]
            texts = [row[1] for row in rows]
            held += [np.append(ids, np.uint32(end_id)) for ids in encoder(tokenizer_json).encode_whole(texts)]
            names += [row[0] for row in rows]
            chars += sum(len(text or "") for text in texts)
            if chars >= FRAME_CHARS:
                yield frame(part)
                held, names, chars, number = [], [], 0, number + 1
        if held:
            yield frame(part)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("doc_id").asc_nulls_last()
    in_order = rows.repartitionByRange(parts, order).sortWithinPartitions(order)
    in_order.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(frames, FRAME).write.parquet(folder)


def read_id_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.  ``ids`` is null
    unless ``with_ids``.
    """
    frames = spark.read.schema(FRAME).parquet(folder)
    # One row per frame, that is per some million ids: small enough to replicate, so the blocks aren't shuffled.
    before = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("part", "frame", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    schema = to_arrow_schema(spark.createDataFrame([], DOCUMENT).schema)

    def documents(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = range_coder.decode(row["blocks"], row["sizes"], row["checksums"], row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                view = memoryview(ids.tobytes())
                sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                ids_of = schema.field(4).type
                lists = pa.nulls(len(sums), ids_of)
                if with_ids:
                    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))).cast(ids_of)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["start"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(sums, pa.int64()),
                        lists,
                    ],
                    schema=schema,
                )

    replicated = checked_broadcast(starts)
    placed = frames.join(starts if replicated is None else replicated, ["part", "frame"])
    return placed.mapInArrow(documents, DOCUMENT)
