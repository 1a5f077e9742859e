"""Removal of passages that already occurred elsewhere in the corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A
window is a repeat if the same words also start earlier: in a document with a
smaller id, or earlier in the same document.  Words covered by a repeat are
removed; overlapping repeats merge into maximal intervals.

How the windows are counted:

1. A scan hashes all windows of a slice of documents, keeps the first of each
   hash in the slice and ships only these.  A passage found in a third of all
   documents therefore costs one entry per slice, not one per document.
2. Hashes are dealt by value to buckets, two per shuffle partition.  Each
   bucket finds the first occurrence of its hashes and reports all others.
3. The reports are dealt by document, beside the texts, and applied.

Entries travel as packed columns of about ten bytes per window.  Memory in a
task is that of one slice or one bucket; ``spark.sql.shuffle.partitions``
sets the size of a bucket.  Hashes have 64 bits: a window is wrongly taken for
a repeat with a chance of (windows in the corpus) / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.words import slices, split_words, window_hashes, word_hashes

LAST = 2**63 - 1
BLOB = "bucket int, docs binary, tags binary, bases binary, places binary, hashes binary"
REPORT = "doc_bucket int, docs binary, tags binary, starts binary"
RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes of their steps; small for rising values."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel().cumsum()


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _blob(bucket: int, docs, tags, bases, places, hashes) -> dict:
    """One row: the windows at the rising ``places`` of a slice, with the documents they lie in."""
    owners = np.unique(np.searchsorted(bases, places, "right") - 1)
    return {
        "bucket": bucket,
        "docs": _pack(docs[owners]),
        "tags": tags[owners].tobytes(),
        "bases": _pack(bases[owners]),
        "places": _pack(places),
        "hashes": hashes.tobytes(),
    }


def _hash_windows(batches: Iterator[pa.RecordBatch], window: int, buckets: int, slice_chars: int, schema: pa.Schema):
    for turn, rows in enumerate(slices(batches, 2, slice_chars)):
        rows = sorted({(doc, tag): text for doc, tag, text in rows}.items())
        docs = np.array([key[0] for key, _ in rows], np.int64)
        tags = np.array([key[1] for key, _ in rows], np.int32)
        counts, words = word_hashes([text for _, text in rows])
        bases = np.cumsum(counts) - counts
        hashes = window_hashes(words, window)
        # Windows that run over the end of their document don't count.
        room = np.repeat(bases + counts, counts)[: len(hashes)]
        places = np.flatnonzero(np.arange(len(hashes)) + window <= room)
        if not len(places):
            continue
        hashes = hashes[places]
        order = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), bool)
        again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        filled = counts > 0
        held = (docs[filled], tags[filled], bases[filled])
        out = []
        if again.any():
            out.append(_blob(turn % buckets, *held, places[again], np.zeros(0, np.uint64)))
        places, hashes = places[~again], hashes[~again]
        bucket = _bucket_of(hashes, buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in range(buckets):
            own = order[ends[b] : ends[b + 1]]
            if len(own):
                out.append(_blob(b, *held, places[own], hashes[own]))
        yield pa.RecordBatch.from_pylist(out, schema)


def _find_repeats(group: pa.Table, doc_buckets: int, schema: pa.Schema) -> pa.Table:
    """Windows of one bucket that are not the first with their words, by document bucket."""
    parts: list[tuple] = []
    known: list[tuple] = []
    for row in group.to_pylist():
        places, bases = _unpack(row["places"]), _unpack(row["bases"])
        owner = np.searchsorted(bases, places, "right") - 1
        where = (_unpack(row["docs"])[owner], np.frombuffer(row["tags"], np.int32)[owner], places - bases[owner])
        hashes = np.frombuffer(row["hashes"], np.uint64)
        if len(hashes):
            parts.append((hashes, *where))
        else:
            known.append(where)
    if parts:
        hashes, docs, tags, starts = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        shared = order[np.append(same, False) | np.insert(same, 0, False)] if len(same) else order[:0]
        shared = shared[np.lexsort((starts[shared], tags[shared], docs[shared], hashes[shared]))]
        hashes, docs, tags, starts = hashes[shared], docs[shared], tags[shared], starts[shared]
        new = np.ones(len(shared), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        # A repeated row brings the very same occurrence again; it isn't earlier than itself.
        later = (docs != docs[first]) | (tags != tags[first]) | (starts != starts[first])
        known.append((docs[later], tags[later], starts[later]))
    docs, tags, starts = (np.concatenate(column) for column in zip(*known, strict=True))
    order = np.lexsort((starts, tags, docs))
    docs, tags, starts = docs[order], tags[order], starts[order]
    to = docs % doc_buckets
    out = []
    for b in np.unique(to):
        own = to == b
        out.append({"doc_bucket": int(b), "docs": _pack(docs[own]), "tags": _pack(tags[own]), "starts": _pack(starts[own])})
    return pa.Table.from_pylist(out, schema)


def _remove(texts: pa.Table, reports: pa.Table, window: int, schema: pa.Schema) -> pa.Table:
    """The documents of one document bucket without the words that their repeats cover."""
    found = [(_unpack(r["docs"]), _unpack(r["tags"]), _unpack(r["starts"])) for r in reports.to_pylist()]
    docs, tags, starts = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((tags, docs))
    docs, tags, starts = docs[order], tags[order], starts[order]
    out = []
    for row in texts.select(["doc_id", "doc", "tag", "text"]).to_pylist():
        words = split_words(row["text"])
        lo, hi = np.searchsorted(docs, row["doc"]), np.searchsorted(docs, row["doc"], "right")
        own = starts[lo:hi][tags[lo:hi] == row["tag"]]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, own, 1)
        np.add.at(depth, own + window, -1)
        gone = np.cumsum(depth)[:-1] > 0
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
        if len(edges):
            words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        out.append({
            "doc_id": row["doc_id"],
            "text": b" ".join(words).decode("utf-8", "surrogatepass"),
            "n_words": len(gone),
            "n_removed": int(gone.sum()),
            "removed": [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
        })
    return pa.Table.from_pylist(out, schema)


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", slice_chars: int = 10_000_000
) -> DataFrame:
    """``doc_id, text, n_words, n_removed, removed`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space.  ``text`` holds
    the kept words joined by one space; ``removed`` the maximal intervals of
    removed words (end exclusive).

    A null or empty text has no words and gives an empty text.  Rows without
    an id come last in the order of documents.  Rows that repeat id and text
    are one document and all get its result; rows that share an id but not the
    text are told apart by the text.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    arrow = {ddl: to_arrow_schema(spark.createDataFrame([], ddl).schema) for ddl in (BLOB, REPORT, RESULT)}
    doc_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * doc_buckets
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"),
        F.hash(text_col).alias("tag"),
        F.col(text_col).alias("text"),
    )
    windows = rows.select("doc", "tag", "text").mapInArrow(
        lambda batches: _hash_windows(batches, window, buckets, slice_chars, arrow[BLOB]), BLOB
    )
    reports = windows.groupBy("bucket").applyInArrow(lambda group: _find_repeats(group, doc_buckets, arrow[REPORT]), REPORT)
    return (
        rows.withColumn("doc_bucket", F.pmod("doc", F.lit(doc_buckets)).cast("int"))
        .groupBy("doc_bucket")
        .cogroup(reports.groupBy("doc_bucket"))
        .applyInArrow(lambda texts, found: _remove(texts, found, window, arrow[RESULT]), RESULT)
    )
