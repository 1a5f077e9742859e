"""Reports over the follow table, one function per report taking ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``.  Edges are the follows
rows with a followee (deleted followees dropped); repeats and self-follows
stay unless a report says otherwise.  Each report with a fixed answer has a
reference SQL statement beside it, written for DuckDB over the same tables,
which the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.operators import audiences, cores, cover, cycle_groups, degrees, density, edges as ed, influence, lists, mutual, paths, quality, reach, triads, triangles as tri
from edgeflow.session import fresh_folder
from edgeflow.sources.adjacency import read_adjacency, write_adjacency
from edgeflow.sources.lines import parse_path_lines
from edgeflow.sources.tables import read_table

EDGES_CTE = "e AS (SELECT follower AS src, followee AS dst FROM follows WHERE followee IS NOT NULL)"
PAIRS_CTE = "p AS (SELECT DISTINCT src, dst FROM e)"
CLOSED_WALKS_SELECT = (
    "SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src "
    "JOIN e z ON z.src = y.dst AND z.dst = x.src"
)


def follow_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return ed.follow_edges(read_table(spark, folder, "follows"))


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The follow table as the edge list src follows dst."""
    return follow_edge_list(spark, folder)


FOLLOW_EDGES_SQL = "SELECT follower AS src, followee AS dst FROM follows WHERE followee IS NOT NULL"


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge turned around, followee to follower."""
    return ed.reverse_edges(follow_edge_list(spark, folder))


REVERSE_EDGES_SQL = "SELECT followee AS src, follower AS dst FROM follows WHERE followee IS NOT NULL"


def edge_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge once under each endpoint, tagged from/to."""
    return ed.edge_incidence(follow_edge_list(spark, folder))


EDGE_INCIDENCE_SQL = f"""WITH {EDGES_CTE}
SELECT src AS node, 'from' AS tag, src, dst FROM e UNION ALL SELECT dst AS node, 'to' AS tag, src, dst FROM e"""


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-hop path a follows b follows c."""
    return paths.two_hop_paths(follow_edge_list(spark, folder))


TWO_HOP_PATHS_SQL = f"""WITH {EDGES_CTE}
SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src"""


def path_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The two ends of every two-hop path."""
    return paths.path_endpoints(paths.two_hop_paths(follow_edge_list(spark, folder)))


PATH_ENDPOINTS_SQL = f"""WITH {EDGES_CTE}
SELECT x.src AS src, y.dst AS dst FROM e x JOIN e y ON x.dst = y.src"""


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Round trips a,b,a per pair of edge rows a->b and b->a."""
    return mutual.mutual_follows(follow_edge_list(spark, folder))


MUTUAL_FOLLOWS_SQL = f"""WITH {EDGES_CTE}
SELECT x.src AS a, x.dst AS b, x.src AS c FROM e x JOIN e y ON x.dst = y.src AND y.dst = x.src"""


def close_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every closed walk a->b->c->a, one row per triple of edge rows."""
    return tri.closed_walks(follow_edge_list(spark, folder))


CLOSE_PATHS_SQL = f"WITH {EDGES_CTE}\n{CLOSED_WALKS_SELECT}"


def closed_walk_count(spark: SparkSession, folder: str) -> DataFrame:
    """trace(A^3) of the whole follow graph."""
    return tri.closed_walk_count(follow_edge_list(spark, folder))


CLOSED_WALK_COUNT_SQL = f"WITH {EDGES_CTE}\nSELECT count(*) AS n FROM ({CLOSED_WALKS_SELECT})"


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Directed triangles of the whole follow graph, trace(A^3) div 3."""
    return tri.triangle_count(follow_edge_list(spark, folder))


TRIANGLE_COUNT_SQL = f"WITH {EDGES_CTE}\nSELECT count(*) // 3 AS triangles FROM ({CLOSED_WALKS_SELECT})"


def triangle_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle count as a double.

    The degree-ordered plan costs O(edges^1.5) however skewed the graph, so
    the whole graph is counted (sampling fraction 1): a sampled estimate
    cannot promise a 10% error on every run of a small graph.
    """
    return tri.triangle_count_estimate(follow_edge_list(spark, folder), fraction=1.0)


def triangles_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """(A^3)[v,v] per account with closed walks."""
    return tri.triangles_per_account(follow_edge_list(spark, folder))


TRIANGLES_PER_ACCOUNT_SQL = (
    f"WITH {EDGES_CTE}\nSELECT a AS account, count(*) AS closed_walks FROM ({CLOSED_WALKS_SELECT}) GROUP BY a"
)


def cycle_closure_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each account's outgoing two-hop paths that close back to it."""
    return tri.cycle_closure_per_account(follow_edge_list(spark, folder))


CYCLE_CLOSURE_PER_ACCOUNT_SQL = f"""WITH {EDGES_CTE},
od AS (SELECT src AS v, count(*) AS d FROM e GROUP BY src),
pa AS (SELECT e.src AS account, sum(od.d)::BIGINT AS paths FROM e JOIN od ON e.dst = od.v GROUP BY e.src),
cl AS (SELECT a AS account, count(*) AS closed FROM ({CLOSED_WALKS_SELECT}) GROUP BY a)
SELECT account, paths, coalesce(closed, 0) AS closed, coalesce(closed, 0)::DOUBLE / paths AS ratio
FROM pa LEFT JOIN cl USING (account)"""


def triangle_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each directed triangle on three distinct accounts once, from its smallest id."""
    return tri.triangle_list(follow_edge_list(spark, folder))


TRIANGLE_LIST_SQL = f"""WITH {EDGES_CTE}, q AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT x.src AS a, x.dst AS b, y.dst AS c FROM q x JOIN q y ON x.dst = y.src
JOIN q z ON z.src = y.dst AND z.dst = x.src WHERE x.src < x.dst AND x.src < y.dst"""


# The id bounds the report compares: the usual job bounds and no bound at all.
BOUNDS = [1000, 5000, 10000, 50000, None]


def triangle_counts_by_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Edges, paths, closed walks and triangles for each id bound."""
    return tri.triangle_counts_by_bound(follow_edge_list(spark, folder), BOUNDS)


def _bound_block(m: int | None) -> str:
    cut = "TRUE" if m is None else f"src <= {m} AND dst <= {m}"
    sub = f"(SELECT * FROM e WHERE {cut})"
    return (
        f"SELECT {'NULL' if m is None else m}::BIGINT AS max_id, "
        f"(SELECT count(*) FROM {sub}) AS edges, "
        f"(SELECT count(*) FROM {sub} x JOIN {sub} y ON x.dst = y.src) AS paths, "
        f"(SELECT count(*) FROM {sub} x JOIN {sub} y ON x.dst = y.src JOIN {sub} z ON z.src = y.dst AND z.dst = x.src) AS closed_walks"
    )


TRIANGLE_COUNTS_BY_BOUND_SQL = (
    f"WITH {EDGES_CTE}, t AS ("
    + " UNION ALL ".join(_bound_block(m) for m in BOUNDS)
    + ")\nSELECT max_id, edges, paths, closed_walks, closed_walks // 3 AS triangles FROM t"
)


def path_count_per_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hop paths through each account: in-degree times out-degree."""
    return tri.path_count_per_middle(follow_edge_list(spark, folder))


PATH_COUNT_PER_MIDDLE_SQL = f"""WITH {EDGES_CTE}
SELECT account, in_degree, out_degree, in_degree * out_degree AS paths
FROM (SELECT dst AS account, count(*) AS in_degree FROM e GROUP BY dst)
JOIN (SELECT src AS account, count(*) AS out_degree FROM e GROUP BY src) USING (account)"""


def edge_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Follow records per follower/followee pair."""
    return ed.edge_multiplicity(follow_edge_list(spark, folder))


EDGE_MULTIPLICITY_SQL = f"WITH {EDGES_CTE}\nSELECT src, dst, count(*) AS n FROM e GROUP BY src, dst"


def follower_count(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree per followed account."""
    return degrees.follower_count(follow_edge_list(spark, folder))


FOLLOWER_COUNT_SQL = f"WITH {EDGES_CTE}\nSELECT dst, count(*) AS n FROM e GROUP BY dst"


def following_count(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree per follower."""
    return degrees.following_count(follow_edge_list(spark, folder))


FOLLOWING_COUNT_SQL = f"WITH {EDGES_CTE}\nSELECT src, count(*) AS n FROM e GROUP BY src"


def degree_table(spark: SparkSession, folder: str) -> DataFrame:
    """Followers, following and mutual partners per account."""
    return degrees.degree_table(follow_edge_list(spark, folder))


DEGREE_TABLE_SQL = f"""WITH {EDGES_CTE},
ids AS (SELECT src AS account FROM e UNION SELECT dst FROM e),
fi AS (SELECT dst AS account, count(*) AS followers FROM e GROUP BY dst),
fo AS (SELECT src AS account, count(*) AS following FROM e GROUP BY src),
q AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
m AS (SELECT x.src AS account, count(*) AS mutuals FROM q x JOIN q y ON x.src = y.dst AND x.dst = y.src GROUP BY x.src)
SELECT account, coalesce(followers, 0) AS followers, coalesce(following, 0) AS following, coalesce(mutuals, 0) AS mutuals
FROM ids LEFT JOIN fi USING (account) LEFT JOIN fo USING (account) LEFT JOIN m USING (account)"""


def in_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts have each follower count."""
    return degrees.in_degree_histogram(follow_edge_list(spark, folder))


IN_DEGREE_HISTOGRAM_SQL = f"""WITH {EDGES_CTE}
SELECT n AS followers, count(*) AS accounts FROM (SELECT dst, count(*) AS n FROM e GROUP BY dst) GROUP BY n"""


def top_followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most followed accounts."""
    return degrees.top_followed_accounts(follow_edge_list(spark, folder), 100)


TOP_FOLLOWED_ACCOUNTS_SQL = f"""WITH {EDGES_CTE}
SELECT CAST(row_number() OVER (ORDER BY followers DESC, account) AS INTEGER) AS rank, account, followers
FROM (SELECT dst AS account, count(*) AS followers FROM e GROUP BY dst)
ORDER BY rank LIMIT 100"""


def follower_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of follower counts; exact maximum."""
    return degrees.follower_count_quantiles(follow_edge_list(spark, folder))


def distinct_followers_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct followers per followed account."""
    return degrees.distinct_followers_estimate(follow_edge_list(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted followees of each follower, repeats kept."""
    return lists.adjacency_lists(follow_edge_list(spark, folder))


ADJACENCY_LISTS_SQL = f"WITH {EDGES_CTE}\nSELECT src, list(dst ORDER BY dst) AS dsts FROM e GROUP BY src"


def neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and outgoing neighbours per account."""
    return lists.neighbor_lists(follow_edge_list(spark, folder))


NEIGHBOR_LISTS_SQL = f"""WITH {EDGES_CTE}
SELECT node,
  coalesce(list(i ORDER BY i) FILTER (WHERE i IS NOT NULL), []::BIGINT[]) AS ins,
  coalesce(list(o ORDER BY o) FILTER (WHERE o IS NOT NULL), []::BIGINT[]) AS outs
FROM (SELECT dst AS node, src AS i, NULL::BIGINT AS o FROM e UNION ALL SELECT src AS node, NULL::BIGINT AS i, dst AS o FROM e)
GROUP BY node"""


def first_edge(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest edge by follower, then followee."""
    return ed.first_edge(follow_edge_list(spark, folder))


FIRST_EDGE_SQL = f"WITH {EDGES_CTE}\nSELECT src, dst FROM e ORDER BY src, dst LIMIT 1"


def mutual_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of distinct accounts that follow each other."""
    return mutual.mutual_pairs(follow_edge_list(spark, folder))


MUTUAL_PAIRS_SQL = f"""WITH {EDGES_CTE}, q AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT x.src AS low, x.dst AS high FROM q x JOIN q y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""


def reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of follow relationships returned by the other side."""
    return mutual.reciprocity(follow_edge_list(spark, folder))


RECIPROCITY_SQL = f"""WITH {EDGES_CTE}, q AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT count(*) AS pairs, count(y.src) AS reciprocated,
  CASE WHEN count(*) > 0 THEN count(y.src)::DOUBLE / count(*) END AS ratio
FROM q x LEFT JOIN q y ON x.src = y.dst AND x.dst = y.src"""


def mutual_follow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the mutual-follow graph, labelled by smallest id."""
    return mutual.mutual_follow_communities(follow_edge_list(spark, folder))


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts exactly two follow steps away."""
    return reach.two_hop_reach(follow_edge_list(spark, folder))


TWO_HOP_REACH_SQL = f"""WITH {EDGES_CTE}, {PAIRS_CTE}
SELECT x.src AS account, count(DISTINCT y.dst) AS reach FROM p x JOIN p y ON x.dst = y.src
WHERE y.dst <> x.src GROUP BY x.src"""


def two_hop_reach_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts two follow steps away."""
    return reach.two_hop_reach_estimate(follow_edge_list(spark, folder))


def three_hop_reach_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts within one to three follow steps."""
    return reach.three_hop_reach_estimate(follow_edge_list(spark, folder))


def followee_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten friends-of-friends per account that it does not follow yet."""
    return reach.followee_recommendations(follow_edge_list(spark, folder), 10)


FOLLOWEE_RECOMMENDATIONS_SQL = f"""WITH {EDGES_CTE}, {PAIRS_CTE},
s AS (SELECT x.src AS a, y.dst AS c, count(DISTINCT x.dst) AS score FROM p x JOIN p y ON x.dst = y.src
      WHERE x.dst <> x.src AND x.dst <> y.dst AND y.dst <> x.src GROUP BY x.src, y.dst),
f AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.src = s.a AND p.dst = s.c)),
r AS (SELECT a, c, score, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, c) AS INTEGER) AS rank FROM f)
SELECT a AS follower, c AS candidate, score, rank FROM r WHERE rank <= 10"""


def follows_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, parallel edges, self-follows and missing values of the follow table."""
    return quality.follows_quality_report(read_table(spark, folder, "follows"))


FOLLOWS_QUALITY_REPORT_SQL = """SELECT count(*) AS rows,
  count(*) FILTER (WHERE followee IS NULL) AS null_followee,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follows)) AS exact_repeats,
  count(*) FILTER (WHERE follower = followee) AS self_follows,
  count(*) FILTER (WHERE followee IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT follower, followee FROM follows WHERE followee IS NOT NULL)) AS parallel_extra,
  count(*) FILTER (WHERE followed_at IS NULL) AS null_followed_at,
  (SELECT count(*) FROM (SELECT follower AS id FROM follows UNION SELECT followee FROM follows WHERE followee IS NOT NULL)) AS accounts
FROM follows"""


def two_hop_paths_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hop paths with the edge list replicated to every task when it is proven small."""
    return paths.two_hop_paths(follow_edge_list(spark, folder), "broadcast")


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Follow edges keyed by source beside stored path endpoints keyed by their end."""
    stored, _ = parse_path_lines(read_table(spark, folder, "path_lines"))
    return ed.tagged_union(follow_edge_list(spark, folder), stored.select("a", "b", "c"))


TAGGED_UNION_SQL = f"""WITH {EDGES_CTE}, ql AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM path_lines),
qf AS (SELECT trim(parts[1], ' ' || chr(9)) AS g1, trim(parts[2], ' ' || chr(9)) AS g2, trim(parts[3], ' ' || chr(9)) AS g3, len(parts) AS k FROM ql),
pp AS (SELECT TRY_CAST(g1 AS BIGINT) AS a, TRY_CAST(g3 AS BIGINT) AS c FROM qf
  WHERE coalesce(k >= 3 AND regexp_full_match(g1, '-?[0-9]+') AND regexp_full_match(g2, '-?[0-9]+') AND regexp_full_match(g3, '-?[0-9]+')
    AND TRY_CAST(g1 AS BIGINT) IS NOT NULL AND TRY_CAST(g2 AS BIGINT) IS NOT NULL AND TRY_CAST(g3 AS BIGINT) IS NOT NULL, false))
SELECT src AS node, 'from' AS tag, src, dst FROM e UNION ALL SELECT c AS node, 'to' AS tag, a AS src, c AS dst FROM pp"""


def account_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's influence in the follow graph (PageRank)."""
    return influence.account_rank(follow_edge_list(spark, folder))


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """About how many pairs of accounts lie within one, two, three and more follow steps."""
    return reach.degrees_of_separation(follow_edge_list(spark, folder))


def follow_cycle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that all reach one another along follow edges."""
    return cycle_groups.follow_cycle_groups(follow_edge_list(spark, folder))


def triad_census(spark: SparkSession, folder: str) -> DataFrame:
    """How many sets of three accounts follow each other in each of the 16 possible ways."""
    return triads.triad_census(read_table(spark, folder, "follows"))


def similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten accounts per followed account whose followers overlap most with its own."""
    return audiences.similar_audiences(follow_edge_list(spark, folder), 10)


SIMILAR_AUDIENCES_SQL = f"""WITH {EDGES_CTE}, p AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
n AS (SELECT dst, count(*) AS n FROM p GROUP BY dst),
s AS (SELECT x.dst AS a, y.dst AS b, count(*) AS shared FROM p x JOIN p y ON x.src = y.src AND x.dst <> y.dst GROUP BY ALL),
j AS (SELECT a, b, shared, shared / (na.n + nb.n - shared) AS similarity FROM s JOIN n na ON na.dst = a JOIN n nb ON nb.dst = b),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank FROM j)
SELECT a AS account, rank, b AS similar_account, shared, similarity FROM r WHERE rank <= 10"""


def follow_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each account sits in the core of the follow graph."""
    return cores.core_numbers(follow_edge_list(spark, folder))


def densest_follow_block(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that follow each other about as densely as any set of accounts does."""
    return density.densest_block(follow_edge_list(spark, folder))


def audience_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty accounts whose followers together make the largest audience: whom to ask to spread a message."""
    return cover.audience_cover(follow_edge_list(spark, folder), 50)


def compact_adjacency_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted follower lists in pieces of 1,000, stored as gaps and read back."""
    out = fresh_folder(spark, "adjacency")
    write_adjacency(follow_edge_list(spark, folder), out)
    return read_adjacency(spark, out)


COMPACT_ADJACENCY_FILES_SQL = f"""WITH {EDGES_CTE}, {PAIRS_CTE},
r AS (SELECT dst AS account, src, row_number() OVER (PARTITION BY dst ORDER BY src) - 1 AS place FROM p WHERE src <> dst)
SELECT account, CAST(place // 1000 + 1 AS INTEGER) AS piece, list(src ORDER BY src) AS followers FROM r GROUP BY ALL"""
