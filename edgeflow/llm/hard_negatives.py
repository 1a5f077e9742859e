"""Hard negatives: vectors of another label that score nearly as high with an anchor as its own kind.

The search is exact and follows MAXIMUS (Abuzaid, Sethi, Bailis and Zaharia,
"To Index or Not to Index", 2019).  Anchors are clustered by direction.  With an
anchor at most an angle ``b`` away from its cluster's centre, a vector ``i`` at
angle ``t`` from that centre can score at most ``|anchor| |i| cos(t - b)``.  So one
list of candidates, sorted by that bound, serves all anchors of a cluster.  Each
walks it from the top and stops once nothing further down can matter.

Candidates are dealt to shards.  A task holds one shard, sorts it once per
cluster, and anchors stream past it.  The first round finds each anchor's
positives, the second the negatives that suit each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.session import written

SHARD_VECTORS = 50_000
ANCHORS_PER_TASK = 100_000
CLUSTERS = 32
SAMPLE = 5_000  # anchors that the cluster centres are fitted on, at most
FIRST_BLOCK = 256  # candidates scored at first; every further block is twice as long
ANGLE_SLACK = 1e-7  # covers rounding in angles


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(float)


def _fit_centres(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centres by a few steps of k-means on directions."""
    units = _unit(vectors)
    centres = units[:: max(1, len(units) // clusters)][:clusters]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def _highest(k: int, found: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """The ``k`` best (-score, id) of those found and new ones; ties go to smaller ids."""
    if len(scores) > k:
        cut = np.partition(scores, -k)[-k]
        level = np.flatnonzero(scores == cut)
        if len(level) > k:
            level = level[np.argpartition(ids[level], k)[:k]]
        keep = np.concatenate([np.flatnonzero(scores > cut), level])
        scores, ids = scores[keep], ids[keep]
    return sorted(found + list(zip((-scores).astype(int).tolist(), ids.tolist(), strict=True)))[:k]


class SharedList:
    """A shard's vectors, ordered by how high they can score with any anchor of a cluster."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centre: np.ndarray, widest: float):
        norms = np.linalg.norm(vectors, axis=1)
        angles = np.arccos(np.clip(_unit(vectors) @ centre, -1, 1))
        reach = norms * np.cos(np.maximum(angles - widest - ANGLE_SLACK, 0))
        order = np.argsort(-reach)
        self.ids, self.labels, self.vectors, self.reach = ids[order], labels[order], vectors[order], reach[order]

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[slice, np.ndarray, float]]:
        """Blocks of candidates with their scores, and a bound for all scores further down."""
        length, start, size = np.linalg.norm(anchor), 0, FIRST_BLOCK
        while start < len(self.ids):
            end = start + size
            ahead = length * self.reach[end] if end < len(self.ids) else -np.inf
            yield slice(start, end), self.vectors[start:end] @ anchor, ahead + abs(ahead) * 1e-9 + 0.5
            start, size = end, 2 * size

    def positives(self, name: int, label: int, anchor: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best others of the anchor's label."""
        found: list[tuple[int, int]] = []
        for block, scores, ahead in self.walk(anchor):
            fit = (self.labels[block] == label) & (self.ids[block] != name)
            found = _highest(k, found, scores[fit], self.ids[block][fit])
            if len(found) == k and -found[-1][0] > ahead:
                break
        return found

    def negatives(self, label: int, anchor: np.ndarray, positive_scores: list[int], k: int, low: int, high: int) -> dict[int, list[tuple[int, int]]]:
        """Per positive score, the ``k`` best of other labels between ``low`` and ``high`` percent of it."""
        found: dict[int, list[tuple[int, int]]] = {p: [] for p in positive_scores}
        open_scores = set(found)
        for block, scores, ahead in self.walk(anchor):
            other = self.labels[block] != label
            scores, ids = scores[other], self.ids[block][other]
            for p in list(open_scores):
                fit = (100 * scores >= low * p) & (100 * scores <= high * p)
                found[p] = _highest(k, found[p], scores[fit], ids[fit])
                if 100 * ahead < low * p or len(found[p]) == k and -found[p][-1][0] > ahead:
                    open_scores.remove(p)
            if not open_scores:
                break
        return found


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of rows that share shard and cluster (the first four columns)."""
    keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
    edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _meet(candidates: DataFrame, anchors: DataFrame, clusters: dict, answer: Callable[[SharedList, dict, np.ndarray], list[tuple]], schema: str, tasks: int) -> DataFrame:
    """``answer`` for every anchor and shard.

    A shard's candidates sort before its anchors, which arrive cluster by
    cluster, so a task holds one shard, one list and one batch of anchors.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, shard, own, shared = None, [], None, None, None
        for batch in batches:
            out = []
            for run in _runs(batch):
                size, cluster = run["size"][0].as_py(), run["cluster"][0].as_py()
                here = (size, run["shard"][0].as_py(), run["part"][0].as_py())
                if here != place:
                    place, held, shard, own = here, [], None, None
                vectors = _matrix(run["vector"], run.num_rows)
                if cluster < 0:
                    held.append((run["vec_id"].to_numpy(), run["label"].to_numpy(), vectors))
                    continue
                if not held:
                    continue
                if shard is None:
                    shard = [np.concatenate(part) for part in zip(*held, strict=True)]
                if own != cluster:
                    own, shared = cluster, SharedList(*shard, *clusters[size][cluster])
                facts = run.drop_columns(["vector"]).to_pylist()
                out += [row for fact, vector in zip(facts, vectors, strict=True) for row in answer(shared, fact, vector)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    place = ["size", "shard", "part"]
    met = candidates.unionByName(anchors, allowMissingColumns=True)
    return met.repartition(tasks, *place).sortWithinPartitions(*place, "cluster").select(*place, "cluster", *(c for c in met.columns if c not in (*place, "cluster"))).mapInArrow(search, schema)


def _clusters(anchors: DataFrame) -> tuple[dict, DataFrame]:
    """Per vector length, (centre, widest angle) of each cluster; and the anchors with their cluster."""
    sample: dict[int, list] = {}
    for row in anchors.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE).collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    centres = {size: _fit_centres(np.array(vectors, float), CLUSTERS) for size, vectors in sample.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, angle = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                cosines = _unit(_matrix(batch["vector"].take(pa.array(rows)), len(rows))) @ centres.get(size, _unit(np.ones((1, size)))).T
                cluster[rows], angle[rows] = cosines.argmax(1), np.arccos(np.clip(cosines.max(1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster), pa.array(angle)], [*batch.schema.names, "cluster", "angle"])

    assigned = written(anchors.mapInArrow(assign, "vec_id long, label long, vector array<bigint>, size int, cluster int, angle double"))
    widest = {(r.size, r.cluster): r.angle for r in assigned.groupBy("size", "cluster").agg(F.max("angle").alias("angle")).collect()}
    known = {size: {} for size, _ in widest}
    for (size, cluster), angle in widest.items():
        known[size][cluster] = (centres.get(size, _unit(np.ones((1, size))))[cluster], angle)
    return known, assigned.drop("angle")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become the integers floor(scale * x), and a score is an inner
    product with the anchor.  An anchor's positives are the ``positives`` highest
    scores among the other rows of its label.  For each, the ``negatives`` highest
    scores of other labels between ``low_percent`` and ``high_percent`` percent of
    the positive's score are returned; ties go to smaller ids.  A positive that
    scores below 0 has none.

    Rows without id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part.  Only vectors of equal length are
    compared.  Of rows that repeat an id, the smallest by label and vector
    counts.  An empty table gives an empty result.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    row = F.struct(F.col(label_col).cast("long").alias("label"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = written(usable.select(F.col(id_col).cast("long").alias("vec_id"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows = rows.withColumn("size", F.size("vector"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, parts = max(1, -(-n // SHARD_VECTORS)), max(1, -(-asking // ANCHORS_PER_TASK))
    clusters, anchors = _clusters(rows.where("asks").drop("asks"))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def bucket(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    candidates = rows.drop("asks").withColumns({"shard": bucket(shards), "part": each(parts), "cluster": F.lit(-1)})

    def meet(asked: DataFrame, answer: Callable, schema: str) -> DataFrame:
        placed = asked.withColumns({"shard": each(shards), "part": bucket(parts)})
        return _meet(candidates, placed, clusters, answer, schema, shards * parts)

    def find_positives(shared: SharedList, fact: dict, anchor: np.ndarray) -> list[tuple]:
        return [(fact["vec_id"], name, -score) for score, name in shared.positives(fact["vec_id"], fact["label"], anchor, positives)]

    def find_negatives(shared: SharedList, fact: dict, anchor: np.ndarray) -> list[tuple]:
        found = shared.negatives(fact["label"], anchor, [p["score"] for p in fact["wanted"]], negatives, low_percent, high_percent)
        return [(fact["vec_id"], p["name"], p["score"], name, -score) for p in fact["wanted"] for score, name in found[p["score"]]]

    near = meet(anchors, find_positives, "anchor_id long, name long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "name")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    wanted = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("name", "score")).alias("wanted"))
    asked = written(anchors.join(wanted, "vec_id"))
    far = meet(asked, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
