"""Draws the documents that look most like a target corpus.

Importance resampling after Xie, Santurkar, Ma and Liang, "Data Selection for
Language Models via Importance Resampling" (2023).  Words fall into hashed
buckets.  A bucket's gain is the logarithm of how much more frequent it is in
the target than in the documents, and a document weighs the sum of its words'
gains.  Adding Gumbel noise to the weights and taking the highest scores draws
without replacement, in proportion to the weights.  The noise depends on a seed
and the id alone, so every run draws the same documents.

Scores are ranked by a distributed radix sort (``radix_ranks``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.radix_ranks import with_rank
from edgeflow.session import written

BUCKETS = 10_000
PIECE = 1 << 20  # bytes of a text whose words are held at a time
# Lower-cases A-Z; ASCII characters other than letters and digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _word_buckets(text: bytes | None) -> Iterator[np.ndarray]:
    """The bucket of every word, a piece of the text at a time."""
    folded, start = (text or b"").translate(FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        words = folded[start:end].split()
        yield np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
        start = end


def _bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _bytes(batch.column(0)):
            for buckets in _word_buckets(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket; tasks add up their own texts first."""
    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col(text_col).cast("string")).mapInArrow(_count_buckets, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1,000 times the logarithm of its smoothed share in the target over that in the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def target_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` percent are
    drawn (rounded down), the highest scores first and ties by smaller id.

    Null and empty texts have no words and a weight of 0.  A document without
    an id has no score and is never drawn.  Repeated rows count one by one,
    in the statistics too.  Without target texts the weights only tell how rare
    a document's words are.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((batch.num_rows, 2), np.int64)
            for total, text in zip(totals, _bytes(batch.column(1)), strict=True):
                for buckets in _word_buckets(text):
                    total += len(buckets), gains[buckets].sum()
            yield pa.record_batch([batch.column(0), pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["doc_id", "n_features", "weight"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(texts.mapInArrow(weigh, "doc_id long, n_features long, weight long").withColumn("score", F.col("weight") + noise))

    takes_part = F.col("score").isNotNull() & (F.col("n_features") >= min_words)
    ranked = with_rank(scored.where(takes_part).withColumn("_down", F.bitwise_not("score")), ["_down", "doc_id"]).drop("_down")
    drawn = scored.where(takes_part).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long")))
