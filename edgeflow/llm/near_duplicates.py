"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles.  Locality-sensitive
hashing needs many tables, each keyed by several MinHash values.  Instead of
computing fresh values for every table, two small collections of sketches are
computed and each pair (one sketch from either) keys one table, so 2 * m
sketches serve m * m tables (after Andoni and Indyk's tensoring).

1. A scan computes the sketches and a digest of each document's shingle set.
   Documents with equal sets form one class; only classes go on.
2. Within each table, every class is tied to the smallest class that shares
   its key.  Connected ties form candidate groups; no pairs are listed.
3. The full shingle sets of candidate groups are compared.  A group too large
   for one task is cut into blocks, and each two blocks meet in one task.
4. Confirmed links are followed to connected components.

A pair of similarity 0.85 shares no table with a chance of 7 in 100,000, one of
0.8 with a chance of 6 in 10,000; more similar pairs are missed far more rarely,
and a group of copies only if all of its chains break.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from edgeflow.llm.words import slices, window_hashes, word_hashes
from edgeflow.operators.components import connected_components

SKETCHES = 8  # in each of the two collections; tables: SKETCHES ** 2
VALUES_PER_SKETCH = 2
SLICE_CHARS = 2_000_000
LAST = 2**63 - 1  # stands for a missing id when rows are matched
BLOCK_CLASSES = 2_000  # classes of a candidate group that one side of a comparison holds

SKETCHED = "doc_id long, text_key long, n_shingles long, class long, lefts array<long>, rights array<long>"
SET = "class long, group long, blocks array<string>, shingles binary"
LINK = "u long, v long"


def _shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; a shorter text is one shingle."""
    counts, words = word_hashes(texts, lower=True)
    windows = window_hashes(words, width)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(windows[at : at + n - width + 1]))
        else:
            sets.append(window_hashes(words[at : at + n], n) if n else np.zeros(0, np.uint64))
        at += n
    return sets


def _sketch(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema):
    odd = np.random.default_rng(7).integers(0, 2**63, (2 * SKETCHES * VALUES_PER_SKETCH, 2), np.uint64) * 2 + 1
    for rows in slices(batches, 2, SLICE_CHARS):
        sets = _shingle_sets([row[2] for row in rows], width)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        sketches = np.zeros((len(rows), 2 * SKETCHES), np.uint64)
        if len(full):
            flat = np.concatenate([sets[i] for i in full])
            begins = np.cumsum(sizes[full]) - sizes[full]
            for j, (factor, shift) in enumerate(odd):
                least = np.minimum.reduceat((flat ^ (flat >> np.uint64(31))) * factor + shift, begins)
                column = sketches[:, j // VALUES_PER_SKETCH]
                column[full] = (column[full] ^ least) * factor
        digests = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
        signed = sketches.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([row[0] for row in rows], pa.int64()),
                pa.array([row[1] for row in rows], pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.int64()),
                pa.array(list(signed[:, :SKETCHES]), pa.list_(pa.int64())),
                pa.array(list(signed[:, SKETCHES:]), pa.list_(pa.int64())),
            ],
            schema=schema,
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema):
    for rows in slices(batches, 3, SLICE_CHARS):
        sets = _shingle_sets([row[3] for row in rows], width)
        columns = [[row[i] for row in rows] for i in range(3)] + [[s.tobytes() for s in sets]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _confirm(group: pa.Table, percent: int, schema: pa.Schema) -> pa.Table:
    """Links between the classes of one task, enough to connect all that are similar.

    Classes are compared one at a time with all others.  Those that already
    belong to the largest component are passed over: any link from them to
    another component is found from its other end.  Another component can
    become the largest meanwhile, so that both ends are passed over.  Hence
    those outside the component that is the largest in the end are compared
    after all.
    """
    nodes, first = np.unique(group["class"].to_numpy(), return_index=True)
    held = group["shingles"].take(pa.array(first)).to_pylist()
    sets = [np.frombuffer(s, np.uint64) for s in held]
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    component = np.arange(len(nodes))
    links = []
    mark = np.zeros(len(names), np.int32)

    def compare(x: int) -> None:
        own = codes[begins[x] : begins[x] + sizes[x]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], begins)
        mark[own] = 0
        alike = np.flatnonzero(100 * shared >= percent * (sizes + sizes[x] - shared))
        for other in np.unique(component[alike]):
            if other != component[x]:
                y = alike[component[alike] == other][0]
                links.append((int(nodes[x]), int(nodes[y])))
                component[component == other] = component[x]

    passed_over = []
    for x in np.argsort(-sizes, kind="stable"):
        members = np.bincount(component, minlength=len(nodes))
        if members.max() > 1 and component[x] == members.argmax():
            passed_over.append(x)
        else:
            compare(x)
    largest = np.bincount(component).argmax()
    for x in [x for x in passed_over if component[x] != largest]:
        compare(x)
    u, v = zip(*links, strict=True) if links else ((), ())
    return pa.table([pa.array(u, pa.int64()), pa.array(v, pa.int64())], schema=schema)


def _with_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the names of the tasks that each class goes to."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_CLASSES).alias("n"))
    own = F.pmod("class", F.col("n"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda b: b != own)
    pairs = F.transform(others, lambda b: F.concat_ws("-", F.least(b, own), F.greatest(b, own)))
    return members.join(sizes, "group").select(
        "class", "group", F.when(F.col("n") == 1, F.array(F.lit("0"))).otherwise(pairs).alias("blocks")
    )


def _with_components(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``docs``, as in ``near_duplicates``."""
    schema = {ddl: to_arrow_schema(docs.sparkSession.createDataFrame([], ddl).schema) for ddl in (SKETCHED, SET, LINK)}
    doc_id, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sketched = rows.mapInArrow(lambda batches: _sketch(batches, width, schema[SKETCHED]), SKETCHED).checkpoint()
    rows = rows.withColumn("doc", F.coalesce("doc_id", F.lit(LAST)))
    filled = sketched.where("n_shingles > 0").withColumn("doc", F.coalesce("doc_id", F.lit(LAST)))
    # One document stands for its class; equal sets have equal sketches.
    one = F.min(F.struct("doc", "text_key"))
    classes = filled.groupBy("class").agg(one.alias("one"), F.first("lefts").alias("lefts"), F.first("rights").alias("rights"))
    keys = (
        classes.select("class", "rights", F.posexplode("lefts").alias("i", "left"))
        .select("class", "i", "left", F.posexplode("rights").alias("j", "right"))
        .select("class", F.xxhash64("i", "left", "j", "right").alias("key"))
    )
    leaders = keys.groupBy("key").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader < last")
    ties = keys.join(leaders, "key").where("class != leader").select(F.col("class").alias("u"), F.col("leader").alias("v"))
    groups = connected_components(ties.distinct()).select(F.col("node").alias("class"), F.col("component").alias("group"))
    members = _with_blocks(groups).join(classes.select("class", "one.*"), "class")
    texts = rows.select("doc", "text_key", "text").join(members, ["doc", "text_key"])
    sets = texts.select("class", "group", "blocks", "text").mapInArrow(lambda batches: _sets(batches, width, schema[SET]), SET)
    links = (
        sets.select("class", "group", F.explode("blocks").alias("block"), "shingles")
        .groupBy("group", "block")
        .applyInArrow(lambda group: _confirm(group, percent, schema[LINK]), LINK)
    )
    found = connected_components(links).select(F.col("node").alias("class"), "component")
    # The row that stays: the smallest id, and of equal or missing ids the smallest text key.
    first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    named = filled.groupBy("class").agg(F.min(first).alias("first")).join(found, "class", "left")
    named = named.select("class", "first", F.coalesce("component", "class").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("first"))
    by_class = named.select("class", "component").join(names, "component").select("class", "first")
    alone = F.col("n_shingles") == 0
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return sketched.select("doc_id", "text_key", "n_shingles", "class").join(by_class, "class", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | stays).alias("kept"),
    )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` of their union.  ``component_id`` is the smallest id that
    links lead to; ``kept`` marks the document with that id.  If different texts
    of a component have that id, one of them is kept.

    A-Z is folded; words are runs of characters other than ASCII white space.
    A text with fewer words is one shingle.  A null or empty text has no
    shingles and is linked with nothing.  A row without an id never gives its
    component a name; a component of only such rows has none and keeps one text.
    Repeated rows each get the same result.  Other columns are ignored.  An
    empty table gives an empty result.
    """
    return _with_components(docs, width, percent, id_col, text_col).drop("text_key")


def without_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, that ``near_duplicates`` keeps; of rows that repeat id and text one stays."""
    kept = _with_components(docs, width, percent, id_col, text_col).where("kept")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
