"""Every report with a fixed answer against its reference SQL in DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from edgeflow.plans import event_queries as evq
from edgeflow.plans import file_queries as fq
from edgeflow.plans import graph_queries as gq
from edgeflow.plans import token_queries as tq

TABLES = ["follows", "edge_lines", "path_lines", "post_lines", "follow_events"]

CASES = [
    (fq.triangle_count_bounded, fq.TRIANGLE_COUNT_BOUNDED_SQL),
    (fq.triangle_count_bounded_shuffle, fq.TRIANGLE_COUNT_BOUNDED_SQL),
    (fq.triangle_count_bounded_mixed, fq.TRIANGLE_COUNT_BOUNDED_SQL),
    (fq.triangle_count_replicated, fq.TRIANGLE_COUNT_REPLICATED_SQL),
    (fq.triangle_count_chained, fq.TRIANGLE_COUNT_CHAINED_SQL),
    (fq.triangle_count_chained_report, fq.TRIANGLE_COUNT_CHAINED_REPORT_SQL),
    (fq.filter_edge_file, fq.FILTER_EDGE_FILE_SQL),
    (fq.ingest_edge_lines, fq.INGEST_EDGE_LINES_SQL),
    (fq.edge_file_report, fq.EDGE_FILE_REPORT_SQL),
    (fq.combined_edges, fq.COMBINED_EDGES_SQL),
    (fq.distinct_followees_job, fq.DISTINCT_FOLLOWEES_JOB_SQL),
    (fq.closing_edges_job, fq.CLOSING_EDGES_JOB_SQL),
    (fq.stale_paths, fq.STALE_PATHS_SQL),
    (fq.clean_follow_edges, fq.CLEAN_FOLLOW_EDGES_SQL),
    (gq.follow_edges, gq.FOLLOW_EDGES_SQL),
    (gq.reverse_edges, gq.REVERSE_EDGES_SQL),
    (gq.edge_incidence, gq.EDGE_INCIDENCE_SQL),
    (gq.two_hop_paths, gq.TWO_HOP_PATHS_SQL),
    (gq.two_hop_paths_replicated, gq.TWO_HOP_PATHS_SQL),
    (gq.tagged_union, gq.TAGGED_UNION_SQL),
    (gq.path_endpoints, gq.PATH_ENDPOINTS_SQL),
    (gq.mutual_follows, gq.MUTUAL_FOLLOWS_SQL),
    (gq.close_paths, gq.CLOSE_PATHS_SQL),
    (gq.closed_walk_count, gq.CLOSED_WALK_COUNT_SQL),
    (gq.triangle_count, gq.TRIANGLE_COUNT_SQL),
    (gq.triangles_per_account, gq.TRIANGLES_PER_ACCOUNT_SQL),
    (gq.cycle_closure_per_account, gq.CYCLE_CLOSURE_PER_ACCOUNT_SQL),
    (gq.triangle_list, gq.TRIANGLE_LIST_SQL),
    (gq.triangle_counts_by_bound, gq.TRIANGLE_COUNTS_BY_BOUND_SQL),
    (gq.path_count_per_middle, gq.PATH_COUNT_PER_MIDDLE_SQL),
    (gq.edge_multiplicity, gq.EDGE_MULTIPLICITY_SQL),
    (gq.follower_count, gq.FOLLOWER_COUNT_SQL),
    (gq.following_count, gq.FOLLOWING_COUNT_SQL),
    (gq.degree_table, gq.DEGREE_TABLE_SQL),
    (gq.in_degree_histogram, gq.IN_DEGREE_HISTOGRAM_SQL),
    (gq.top_followed_accounts, gq.TOP_FOLLOWED_ACCOUNTS_SQL),
    (gq.adjacency_lists, gq.ADJACENCY_LISTS_SQL),
    (gq.neighbor_lists, gq.NEIGHBOR_LISTS_SQL),
    (gq.first_edge, gq.FIRST_EDGE_SQL),
    (gq.mutual_pairs, gq.MUTUAL_PAIRS_SQL),
    (gq.reciprocity, gq.RECIPROCITY_SQL),
    (gq.two_hop_reach, gq.TWO_HOP_REACH_SQL),
    (gq.followee_recommendations, gq.FOLLOWEE_RECOMMENDATIONS_SQL),
    (gq.similar_audiences, gq.SIMILAR_AUDIENCES_SQL),
    (gq.follows_quality_report, gq.FOLLOWS_QUALITY_REPORT_SQL),
    (tq.tokenize, tq.TOKENIZE_SQL),
    (tq.token_count_job, tq.TOKEN_COUNT_SQL),
    (tq.token_count_per_author, tq.TOKEN_COUNT_PER_AUTHOR_SQL),
    (tq.top_tokens, tq.TOP_TOKENS_SQL),
    (tq.distinct_token_count, tq.DISTINCT_TOKEN_COUNT_SQL),
    (tq.token_count_stream, tq.TOKEN_COUNT_SQL),
    (evq.dedup_follow_events, evq.DEDUP_FOLLOW_EVENTS_SQL),
    (evq.follower_count_stream, evq.FOLLOWER_COUNT_STREAM_SQL),
    (evq.follow_activity_hourly, evq.FOLLOW_ACTIVITY_HOURLY_SQL),
    (evq.trending_accounts_daily, evq.TRENDING_ACCOUNTS_DAILY_SQL),
    (evq.apply_follow_events, evq.APPLY_FOLLOW_EVENTS_SQL),
    (evq.follow_graph_changes, evq.FOLLOW_GRAPH_CHANGES_SQL),
    (evq.follow_backs, evq.FOLLOW_BACKS_SQL),
    (evq.follow_history, evq.FOLLOW_HISTORY_SQL),
    (evq.triangle_history, evq.TRIANGLE_HISTORY_SQL),
    (evq.timed_follow_cycles, evq.TIMED_FOLLOW_CYCLES_SQL),
    (evq.shared_follow_periods, evq.SHARED_FOLLOW_PERIODS_SQL),
    (evq.follow_bursts, evq.FOLLOW_BURSTS_SQL),
    (gq.compact_adjacency_files, gq.COMPACT_ADJACENCY_FILES_SQL),
    (evq.triangle_count_after_events, evq.TRIANGLE_COUNT_AFTER_EVENTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = _bag(expected.fetchall())
    df = query(spark, folder)
    assert df.columns == names
    assert _bag(df.collect()) == want


ESTIMATES = [
    (gq.triangle_count_estimate, gq.TRIANGLE_COUNT_SQL, 0.10),
    (tq.distinct_token_estimate, "WITH " + tq.TOKENS_CTE[:] + "\nSELECT count(DISTINCT token) FROM tok", 0.05),
]


@pytest.mark.parametrize("query,sql,tolerance", ESTIMATES, ids=[q.__name__ for q, _, _ in ESTIMATES])
def test_estimates_within_bound(spark, data_dir, query, sql, tolerance):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = con.execute(sql).fetchone()[0]
    estimate = query(spark, folder).first()[0]
    assert math.isclose(estimate, exact, rel_tol=tolerance)


def test_frequent_tokens_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW post_lines AS SELECT * FROM read_parquet('{folder}/post_lines.parquet')")
    shares = dict(con.execute(f"WITH {tq.TOKENS_CTE} SELECT token, count(*) / sum(count(*)) OVER () FROM tok GROUP BY token").fetchall())
    got = {r.token: r.share for r in tq.frequent_tokens(spark, folder).collect()}
    assert {t for t, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[t] >= 0.009 and math.isclose(s, shares[t], rel_tol=0.1) for t, s in got.items())
