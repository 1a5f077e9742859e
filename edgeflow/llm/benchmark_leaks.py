"""Benchmark items that leaked into training documents.

An item is short and a document long, so their similarity says little; what
counts is containment: the share of the item's word shingles found anywhere in
the document.  The search sketches only the short side.

Items are partitioned by size.  Each size class has a sketch length ``k``, and
an item's sketch is its ``k`` smallest shingle hashes (bottom-k MinHash).  A
document that holds at least ``threshold`` of ``n`` shingles misses at most
``n - threshold * n`` of them, so with one hash more than that in the sketch
at least one must occur in the document: the search loses nothing.  Documents
that hit a sketch are then compared with the item's full shingle set.

Everything is Spark's own functions.  Sketches are replicated to the tasks
only after a check of their size; a larger benchmark is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.broadcast import checked_broadcast
from edgeflow.session import written


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column, width: int) -> Column:
    """Hashes of every ``width`` consecutive words, case and punctuation ignored; a shorter text is one shingle."""
    # The inner function takes the words as an argument, so that they are split once and not per shingle.
    all_words = F.array(F.coalesce(_words(text), F.array().cast("array<string>")))
    hashes = F.transform(
        all_words,
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, width)))
        ),
    )
    return F.element_at(hashes, 1)


def _small(df: DataFrame) -> DataFrame:
    replicated = checked_broadcast(df)
    return df if replicated is None else replicated


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, text_key, item_id, containment`` for every document that contains a benchmark item.

    ``containment`` is the share of the item's distinct ``width``-word shingles
    that the document holds, at least ``threshold``.  ``text_key`` is the
    document's ``xxhash64(text)``, which tells rows with equal ids apart.

    Null and empty texts hold nothing, on either side.  An item of fewer than
    ``width`` words is one shingle, and every document with these words in a row
    contains it.  Repeated documents and items give one row; missing ids are returned
    as null.  Other columns are ignored.  Without documents or items the result is empty.
    """
    known = items.select(
        F.col(item_id_col).alias("item_id"), F.array_sort(F.array_distinct(_shingles(F.col(item_text_col), width))).alias("own")
    ).where("size(own) > 0").distinct()
    known = known.withColumn("item", F.xxhash64("item_id", "own")).withColumn("n", F.size("own"))
    # Size classes are powers of two; the sketch length holds for the largest item of the class.
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    length = F.least(F.floor(largest * (1 - threshold) + 1e-9) + 1, F.col("n")).cast("int")
    sketches = known.select(F.explode(F.slice("own", F.lit(1), length)).alias("shingle")).distinct()

    # Documents also get shingles of the lengths of shorter items, mostly none.
    short = items.select(F.size(_words(F.col(item_text_col))).alias("n")).where(F.col("n").between(1, width - 1)).distinct()
    in_doc = F.concat(*(_shingles(F.col("text"), n) for n in [width, *(row.n for row in short.collect())]))

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    scanned = rows.select("doc_id", "text_key", F.explode(in_doc).alias("shingle"))
    # Few texts hit a sketch.  Their keys travel to the texts, so that no text is shuffled.
    hits = written(scanned.join(_small(sketches), "shingle").select(F.col("text_key").alias("hit")).distinct())
    suspects = rows.join(_small(hits), F.col("text_key") == F.col("hit"), "left_semi")

    held = suspects.select("doc_id", "text_key", F.explode(F.array_distinct(in_doc)).alias("shingle"))
    members = known.select("item", "item_id", "n", F.explode("own").alias("shingle"))
    shared = held.join(_small(members), "shingle").groupBy("doc_id", "text_key", "item", "item_id", "n")
    share = F.count_distinct("shingle") / F.col("n")
    return shared.agg(share.alias("containment")).where(F.col("containment") >= threshold - 1e-9).select(
        "doc_id", "text_key", "item_id", "containment"
    )


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark item (see ``benchmark_leaks``)."""
    found = benchmark_leaks(docs, items, id_col=id_col, text_col=text_col, **options)
    leaked = _small(written(found.select(F.col("text_key").alias("_leaked_text")).distinct()))
    return docs.join(leaked, F.xxhash64(docs[text_col]) == leaked["_leaked_text"], "left_anti")
