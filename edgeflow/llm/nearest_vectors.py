"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt to shards of bounded size.  Each shard builds a KD-tree:
median splits along the widest dimension, each node with the tight box around
its vectors.  No vector of a box can score higher with a query than the box's
best corner.  The search opens boxes best first and stops once no box can beat
the k-th score so far.

A first round searches each query's own shard only.  Its k-th score is a lower
bound for the final one and is propagated to the second round, which searches
all other shards and can pass over most boxes at once.  Queries meet shards in
blocks, so neither side grows beyond what a task can hold.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 2_000
LEAF = 128
FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """Nodes as (low corner, high corner, members or None, children)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._node(np.arange(len(ids)))

    def _node(self, members: np.ndarray):
        own = self.vectors[members]
        low, high = own.min(0), own.max(0)
        if len(members) <= LEAF:
            return low, high, members, ()
        half = len(members) // 2
        order = np.argpartition(own[:, (high - low).argmax()], half)
        return low, high, None, (self._node(members[order[:half]]), self._node(members[order[half:]]))

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        """Up to ``k`` best (score, -id), highest first, none below ``least``; equal scores prefer small ids."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)

        def bound(node) -> float:
            return float(up @ node[1] + down @ node[0])

        best: list[tuple[float, int]] = []
        queue = [(-bound(self.root), 0, self.root)]
        pushed = 0
        while queue:
            top, _, (_, _, members, children) = heapq.heappop(queue)
            if -top < least:
                break
            for child in children:
                pushed += 1
                heapq.heappush(queue, (-bound(child), pushed, child))
            if members is not None:
                scores = self.vectors[members] @ query
                good = scores >= least
                fresh = zip(scores[good].tolist(), (-self.ids[members[good]]).tolist(), strict=True)
                best = heapq.nlargest(k, best + [pair for pair in fresh if pair[1] != -query_id])
                if len(best) == k:
                    least = max(least, best[-1][0])
        return best


def _search_shard(vectors: pa.Table, queries: pa.Table, k: int, schema: pa.Schema) -> pa.Table:
    if not vectors.num_rows or not queries.num_rows:
        return schema.empty_table()

    def matrix(table: pa.Table, column: str) -> np.ndarray:
        return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).astype(np.float64)

    tree = KdTree(vectors["vec_id"].to_numpy(), matrix(vectors, "vector"))
    found = [
        (query_id, -name, int(score))
        for query_id, query, least in zip(queries["query_id"].to_pylist(), matrix(queries, "query"), queries["least"].to_pylist(), strict=True)
        for score, name in tree.search(query_id, query, k, -np.inf if least is None else least)
    ]
    columns = zip(*found, strict=True) if found else ((), (), ())
    return pa.table([pa.array(c, pa.int64()) for c in columns], schema=schema)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best partners of every row for which ``is_query`` holds.

    Components become the integers floor(scale * x), and the score is their
    inner product, which is exact.  Ties go to the smaller id.  A row is no
    partner of its own id.

    Rows without an id, null or empty vectors and vectors with a null or
    non-finite component take no part.  Only vectors of equal length are
    compared.  Rows that repeat id and vector count once.  With fewer than
    ``k`` partners all are returned; an empty table gives an empty result.
    Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).distinct()
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // SHARD_VECTORS)), max(1, -(-asking // BLOCK_QUERIES))
    size = F.size("vector").alias("size")
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    placed = rows.select("vec_id", "vector", size, shard.alias("shard"), F.explode(all_blocks).alias("block"))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), size, shard.alias("home"), block.alias("block"))
    schema = to_arrow_schema(vectors.sparkSession.createDataFrame([], FOUND).schema)
    place = ["size", "shard", "block"]

    def search(asked: DataFrame) -> DataFrame:
        return (
            placed.groupBy(*place)
            .cogroup(asked.select("query_id", "query", "least", *place).groupBy(*place))
            .applyInArrow(lambda own, those: _search_shard(own, those, k, schema), FOUND)
        )

    at_home = search(queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("double"))).checkpoint()
    full = F.count("*") >= k
    kth = at_home.groupBy("query_id").agg(F.when(full, F.min("score").cast("double")).alias("least"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home"))
    away = search(queries.join(kth, "query_id", "left").withColumn("shard", F.explode(others)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = at_home.unionByName(away).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
