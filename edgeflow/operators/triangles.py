"""Directed triangle counting: closed walks of length three, trace(A^3).

``A[i,j]`` is the number of i->j edge rows, so parallel edges multiply and
self-follows count.  A triangle is a directed cycle a->b->c->a; the count
returned by the jobs is ``trace(A^3) div 3``.

The default plan never lists two-hop paths, whose number is the sum of
in-degree times out-degree and explodes at hubs.  It splits the trace into

* cycles on three distinct accounts, each found once from its lowest-ranked
  vertex (rank = number of distinct neighbour pairs, then id).  A vertex only
  pairs neighbours ranked above it, so no vertex pairs more than
  O(sqrt(edges)) of them and the whole enumeration is O(edges^1.5) rows
  however skewed the degrees are (Suri and Vassilvitskii, WWW 2011, adapted
  to directed cycles);
* walks that use a self-follow: (a,a,a) with weight ``A[a,a]^3`` and the
  three rotations of (a,a,c) with weight ``A[a,a] A[a,c] A[c,a]``.

Parallel edges are collapsed first and carried as weights, so each join key
is a distinct pair or vertex.  ``broadcast`` runs this plan with both joins
against replicated edges once their size is proven small.  ``strategy`` also
offers the literal plans, path join plus closing join: shuffled
(``shuffle``) or with only the path join replicated (``mixed``).  Every
strategy returns the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.broadcast import checked_broadcast
from edgeflow.operators.edges import filter_max_id
from edgeflow.operators.paths import close_paths, two_hop_paths
from edgeflow.session import stored

TRIANGLE_STRATEGIES = ("auto", "shuffle", "broadcast", "mixed")


def weighted_pairs(edges: DataFrame) -> DataFrame:
    """``src, dst, w``: each distinct pair with its number of edge rows."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def _ranked_up() -> Column:
    """True when dst ranks above src (more distinct neighbour pairs, then larger id)."""
    return (F.col("dst_deg") > F.col("src_deg")) | (
        (F.col("dst_deg") == F.col("src_deg")) & (F.col("dst") > F.col("src"))
    )


def ranked_pairs(w: DataFrame) -> DataFrame:
    """``src, dst, w, up``, stored once: every pair with whether dst ranks above src.

    ``w`` may be anything known about the pair; it is carried along.

    Ranks count distinct neighbour pairs without self-follows.  Self-follow
    rows are kept (with ``up`` unset) so the walks through them read the
    same stored table.
    """
    plain = w.where(F.col("src") != F.col("dst"))
    ends = plain.select(F.col("src").alias("v")).unionByName(plain.select(F.col("dst").alias("v")))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    ranked = (
        w.join(deg.select(F.col("v").alias("src"), F.col("deg").alias("src_deg")), "src", "left")
        .join(deg.select(F.col("v").alias("dst"), F.col("deg").alias("dst_deg")), "dst", "left")
        .select("src", "dst", "w", _ranked_up().alias("up"))
    )
    return stored(ranked)


def cycle_sides(ranked: DataFrame, replicate: bool = False) -> DataFrame:
    """``a, b, c, w1, w2, w3``: each 3-cycle once, with ``w`` of its pairs a->b, b->c and c->a."""
    plain = ranked.where(F.col("src") != F.col("dst"))
    up = F.col("up")
    out_hi = plain.where(up).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w1"))
    in_hi = plain.where(~up).select(F.col("dst").alias("a"), F.col("src").alias("c"), F.col("w").alias("w3"))
    middle = plain.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("w").alias("w2"))
    if replicate:
        in_hi, middle = F.broadcast(in_hi), F.broadcast(middle)
    # No salting is needed here: a vertex pairs only neighbours ranked above
    # it, which number at most sqrt(2 * pairs), so no key holds a large share.
    wedges = out_hi.join(in_hi, "a").where(F.col("b") != F.col("c"))
    return wedges.join(middle, ["b", "c"]).select("a", "b", "c", "w1", "w2", "w3")


def _cycles_of_ranked(ranked: DataFrame, replicate: bool) -> DataFrame:
    return cycle_sides(ranked, replicate).select("a", "b", "c", (F.col("w1") * F.col("w2") * F.col("w3")).alias("weight"))


def cycles(w: DataFrame, replicate: bool = False) -> DataFrame:
    """Directed 3-cycles on distinct vertices, each once: ``a, b, c, weight``.

    ``w`` holds ``src, dst, w`` with each pair once.  ``a`` is the
    lowest-ranked vertex of the cycle a->b->c->a and ``weight`` is
    ``A[a,b] A[b,c] A[c,a]``.  With ``replicate`` the wedge and closing joins
    read broadcast copies of the edges, so neither join shuffles; the caller
    proves the edges small enough first.
    """
    return _cycles_of_ranked(ranked_pairs(w), replicate)


def _loops(w: DataFrame) -> DataFrame:
    return w.where(F.col("src") == F.col("dst")).select(F.col("src").alias("a"), F.col("w").alias("s"))


def _loop_round_trips(w: DataFrame) -> DataFrame:
    """``a, c, weight`` with weight ``A[a,a] A[a,c] A[c,a]`` for c != a."""
    plain = w.where(F.col("src") != F.col("dst"))
    there = plain.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("w").alias("x"))
    back = plain.select(F.col("dst").alias("a"), F.col("src").alias("c"), F.col("w").alias("y"))
    return (
        there.join(back, ["a", "c"])
        .join(_loops(w), "a")
        .select("a", "c", (F.col("s") * F.col("x") * F.col("y")).alias("weight"))
    )


def closed_triples(edges: DataFrame) -> DataFrame:
    """Every ordered closed walk (a, b, c) of length three with its multiplicity.

    ``weight = A[a,b] A[b,c] A[c,a]`` is the number of edge-row triples that
    form the walk; the weights sum to trace(A^3).
    """
    w = ranked_pairs(weighted_pairs(edges))
    cyc = _cycles_of_ranked(w, False).select(
        F.inline(
            F.array(
                F.struct("a", "b", "c", "weight"),
                F.struct(F.col("b").alias("a"), F.col("c").alias("b"), F.col("a").alias("c"), "weight"),
                F.struct(F.col("c").alias("a"), F.col("a").alias("b"), F.col("b").alias("c"), "weight"),
            )
        )
    )
    two = _loop_round_trips(w).select(
        F.inline(
            F.array(
                F.struct("a", F.col("a").alias("b"), "c", "weight"),
                F.struct("a", F.col("c").alias("b"), F.col("a").alias("c"), "weight"),
                F.struct(F.col("c").alias("a"), F.col("a").alias("b"), F.col("a").alias("c"), "weight"),
            )
        )
    )
    loops = _loops(w).select("a", F.col("a").alias("b"), F.col("a").alias("c"), (F.col("s") * F.col("s") * F.col("s")).alias("weight"))
    return cyc.unionByName(two).unionByName(loops)


def closed_walks(edges: DataFrame) -> DataFrame:
    """One row (a, b, c) per triple of edge rows (a,b), (b,c), (c,a)."""
    return closed_triples(edges).select(
        "a", "b", "c", F.explode(F.sequence(F.lit(1).cast("long"), F.col("weight"))).alias("_k")
    ).drop("_k")


def _trace_parts(edges: DataFrame, replicate: bool = False) -> DataFrame:
    """One row: ``cyc`` (cycle weights), ``two`` (loop round trips), ``loop3``."""
    return _trace_parts_of_pairs(weighted_pairs(edges), replicate)


def _trace_parts_of_pairs(pairs: DataFrame, replicate: bool = False) -> DataFrame:
    w = ranked_pairs(pairs)
    parts = (
        _cycles_of_ranked(w, replicate).select(F.col("weight").alias("cyc"), F.lit(0).cast("long").alias("two"), F.lit(0).cast("long").alias("loop3"))
        .unionByName(_loop_round_trips(w).select(F.lit(0).cast("long").alias("cyc"), F.col("weight").alias("two"), F.lit(0).cast("long").alias("loop3")))
        .unionByName(_loops(w).select(F.lit(0).cast("long").alias("cyc"), F.lit(0).cast("long").alias("two"), (F.col("s") * F.col("s") * F.col("s")).alias("loop3")))
    )
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("cyc", "two", "loop3")])


def closed_walk_count(edges: DataFrame) -> DataFrame:
    """One row ``n = trace(A^3)``; 0 for a graph without closed walks."""
    p = _trace_parts(edges)
    return p.select((3 * F.col("cyc") + 3 * F.col("two") + F.col("loop3")).alias("n"))


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _literal_closed_count(edges: DataFrame, strategy: str, double_round_trips: bool) -> DataFrame:
    """Closing rows counted the literal way: path join, then closing join."""
    if strategy == "shuffle":
        first, second = "shuffle", "shuffle"
    else:
        first, second = "broadcast", "auto"
    paths = two_hop_paths(edges, first, double_round_trips)
    return _count_rows(close_paths(paths, edges, second), "n")


def triangle_count(
    edges: DataFrame,
    max_id: int | None = None,
    strategy: str = "auto",
    double_round_trips: bool = False,
) -> DataFrame:
    """One row ``triangles``: closed walks of length three, div 3, truncated.

    ``max_id`` keeps only edges with both ids at most that bound.  With
    ``double_round_trips`` each round trip a->b->a counts twice in the path
    step, as in the chained job: the count becomes
    ``(trace(A^3) + sum_a A[a,a] A^2[a,a]) div 3``.

    ``auto`` and ``broadcast`` use the degree-ordered plan, ``broadcast``
    with both joins map-side when the edges pass the size check (else as
    ``auto``).  ``shuffle`` and ``mixed`` list every two-hop path first:
    ``shuffle`` with sort-merge joins, ``mixed`` with the path join against
    replicated edges (size-checked) and an ordinary closing join.
    """
    if strategy not in TRIANGLE_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {TRIANGLE_STRATEGIES}")
    edges = filter_max_id(edges.select("src", "dst"), max_id)
    if strategy in ("shuffle", "mixed"):
        n = _literal_closed_count(edges, strategy, double_round_trips)
        return n.select(F.expr("n div 3").alias("triangles"))
    replicate = strategy == "broadcast" and checked_broadcast(edges) is not None
    p = _trace_parts(edges, replicate)
    n = 3 * F.col("cyc") + 3 * F.col("two") + F.col("loop3")
    if double_round_trips:
        n = n + F.col("two") + F.col("loop3")
    return p.select(n.alias("n")).select(F.expr("n div 3").alias("triangles"))


def triangle_count_estimate(edges: DataFrame, fraction: float = 1.0, seed: int = 0) -> DataFrame:
    """One row ``triangles_estimate``: the triangle count, exact or from sampled pairs.

    With ``fraction < 1`` each distinct pair is kept with that probability,
    chosen by a hash of the pair and ``seed`` so a rerun keeps the same
    sample, and each part of the trace is divided by the probability that
    all of its pairs survive (unbiased, after Tsourakakis et al., KDD 2009).
    ``fraction = 1`` gives the exact count, trace(A^3) div 3.
    """
    p = float(fraction)
    if p >= 1.0:
        return triangle_count(edges).selectExpr("CAST(triangles AS DOUBLE) AS triangles_estimate")
    buckets = 1 << 20
    keep = F.pmod(F.xxhash64("src", "dst", F.lit(seed)), F.lit(buckets)) < F.lit(int(p * buckets))
    parts = _trace_parts_of_pairs(weighted_pairs(edges.select("src", "dst")).where(keep))
    trace = (3 * F.col("cyc") + 3 * F.col("two")) / F.lit(p**3) + F.col("loop3") / F.lit(p)
    return parts.select((trace / 3).cast("double").alias("triangles_estimate"))


def triangles_per_account(edges: DataFrame) -> DataFrame:
    """``account, closed_walks = (A^3)[v,v]`` for every account with closed walks."""
    return (
        closed_triples(edges)
        .groupBy(F.col("a").alias("account"))
        .agg(F.sum("weight").cast("long").alias("closed_walks"))
    )


def cycle_closure_per_account(edges: DataFrame) -> DataFrame:
    """``account, paths, closed, ratio``: share of outgoing two-hop paths that return.

    ``paths`` = sum over edge rows a->b of out-degree(b); ``closed`` = (A^3)[a,a].
    """
    w = weighted_pairs(edges)
    out_deg = w.groupBy(F.col("src").alias("dst")).agg(F.sum("w").alias("out_b"))
    paths = (
        w.join(out_deg, "dst")
        .groupBy(F.col("src").alias("account"))
        .agg(F.sum(F.col("w") * F.col("out_b")).cast("long").alias("paths"))
    )
    closed = triangles_per_account(edges).withColumnRenamed("closed_walks", "closed")
    return (
        paths.join(closed, "account", "left")
        .select(
            "account",
            "paths",
            F.coalesce(F.col("closed"), F.lit(0)).cast("long").alias("closed"),
        )
        .withColumn("ratio", (F.col("closed") / F.col("paths")).cast("double"))
    )


def triangle_list(edges: DataFrame) -> DataFrame:
    """Each directed cycle on three distinct accounts once, from its smallest id.

    Repeated follow rows and self-follows are ignored; the two orientations
    of three accounts are separate rows when both exist.
    """
    w = edges.select("src", "dst").distinct().withColumn("w", F.lit(1).cast("long"))
    c = cycles(w)
    m = F.least("a", "b", "c")
    return c.select(
        m.alias("a"),
        F.when(m == F.col("a"), F.col("b")).when(m == F.col("b"), F.col("c")).otherwise(F.col("a")).alias("b"),
        F.when(m == F.col("a"), F.col("c")).when(m == F.col("b"), F.col("a")).otherwise(F.col("b")).alias("c"),
    )


def path_count_per_middle(edges: DataFrame) -> DataFrame:
    """``account, in_degree, out_degree, paths``: two-hop paths through each account."""
    ind = edges.groupBy(F.col("dst").alias("account")).agg(F.count(F.lit(1)).alias("in_degree"))
    outd = edges.groupBy(F.col("src").alias("account")).agg(F.count(F.lit(1)).alias("out_degree"))
    return ind.join(outd, "account").select(
        "account", "in_degree", "out_degree", (F.col("in_degree") * F.col("out_degree")).alias("paths")
    )


def triangle_counts_by_bound(edges: DataFrame, bounds: list[int | None]) -> DataFrame:
    """Per id bound: ``max_id, edges, paths, closed_walks, triangles``.

    One pass serves every bound: an edge, path or closed walk belongs to the
    graph cut at M exactly when its largest id is at most M.
    """
    def within(col: Column, m: int | None) -> Column:
        return F.lit(True) if m is None else col <= m

    e = edges.select("src", "dst")
    top = F.greatest("src", "dst")
    edge_counts = e.agg(*[F.sum(within(top, m).cast("long")).alias(f"e{i}") for i, m in enumerate(bounds)])
    ind = e.groupBy(F.col("dst").alias("v")).agg(
        *[F.sum(within(F.col("src"), m).cast("long")).alias(f"i{i}") for i, m in enumerate(bounds)]
    )
    outd = e.groupBy(F.col("src").alias("v")).agg(
        *[F.sum(within(F.col("dst"), m).cast("long")).alias(f"o{i}") for i, m in enumerate(bounds)]
    )
    path_counts = ind.join(outd, "v").agg(
        *[
            F.sum(F.when(within(F.col("v"), m), F.col(f"i{i}") * F.col(f"o{i}")).otherwise(0)).alias(f"p{i}")
            for i, m in enumerate(bounds)
        ]
    )
    t = closed_triples(e).withColumn("top", F.greatest("a", "b", "c"))
    walk_counts = t.agg(
        *[F.sum(F.when(within(F.col("top"), m), F.col("weight")).otherwise(0)).alias(f"w{i}") for i, m in enumerate(bounds)]
    )

    def long_form(wide: DataFrame, prefix: str, name: str) -> DataFrame:
        rows = F.array(
            *[
                F.struct(F.lit(i).alias("i"), F.coalesce(F.col(f"{prefix}{i}"), F.lit(0)).cast("long").alias(name))
                for i in range(len(bounds))
            ]
        )
        return wide.select(F.inline(rows))

    bound_ids = edges.sparkSession.createDataFrame(
        [(i, m) for i, m in enumerate(bounds)], "i int, max_id long"
    )
    return (
        bound_ids.join(long_form(edge_counts, "e", "edges"), "i")
        .join(long_form(path_counts, "p", "paths"), "i")
        .join(long_form(walk_counts, "w", "closed_walks"), "i")
        .select("max_id", "edges", "paths", "closed_walks", F.expr("closed_walks div 3").alias("triangles"))
    )
