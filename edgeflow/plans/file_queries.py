"""Reports and jobs over raw edge export lines and stored path lines.

Jobs that store files write them into fresh folders under the session's
``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.operators import edges as ed, quality
from edgeflow.operators.triangles import triangle_count
from edgeflow.plans import edge_jobs
from edgeflow.plans.table_jobs import clean_follow_edges_job
from edgeflow.session import fresh_folder
from edgeflow.sources.lines import parse_edge_lines
from edgeflow.sources.tables import read_table

# Parsing of edge and path lines in DuckDB SQL, the same rule as
# edgeflow.functions.parsing: one trailing CR removed, comma fields, the first
# ones trimmed of spaces and tabs, optional minus and digits, signed 64-bit.
EDGE_PARSE_CTE = """pl AS (SELECT file, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM edge_lines),
pf AS (SELECT *, trim(parts[1], ' ' || chr(9)) AS f1, trim(parts[2], ' ' || chr(9)) AS f2 FROM pl),
pe AS (SELECT file, line_no, line,
  coalesce(len(parts) >= 2 AND regexp_full_match(f1, '-?[0-9]+') AND regexp_full_match(f2, '-?[0-9]+')
    AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false) AS ok,
  TRY_CAST(f1 AS BIGINT) AS src, TRY_CAST(f2 AS BIGINT) AS dst FROM pf)"""

PATH_PARSE_CTE = """ql AS (SELECT file, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM path_lines),
qf AS (SELECT *, trim(parts[1], ' ' || chr(9)) AS g1, trim(parts[2], ' ' || chr(9)) AS g2, trim(parts[3], ' ' || chr(9)) AS g3 FROM ql),
pp AS (SELECT file, line_no, line,
  coalesce(len(parts) >= 3 AND regexp_full_match(g1, '-?[0-9]+') AND regexp_full_match(g2, '-?[0-9]+') AND regexp_full_match(g3, '-?[0-9]+')
    AND TRY_CAST(g1 AS BIGINT) IS NOT NULL AND TRY_CAST(g2 AS BIGINT) IS NOT NULL AND TRY_CAST(g3 AS BIGINT) IS NOT NULL, false) AS ok,
  TRY_CAST(g1 AS BIGINT) AS a, TRY_CAST(g2 AS BIGINT) AS b, TRY_CAST(g3 AS BIGINT) AS c FROM qf)"""


def _bounded_closed_walks(m: int) -> str:
    return (
        f"eb AS (SELECT src, dst FROM pe WHERE ok AND src <= {m} AND dst <= {m}),\n"
        "cw AS (SELECT x.src AS a FROM eb x JOIN eb y ON x.dst = y.src JOIN eb z ON z.src = y.dst AND z.dst = x.src)"
    )


def raw_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed edges of the export files; malformed lines are left out."""
    edges, _ = parse_edge_lines(read_table(spark, folder, "edge_lines"))
    return edges.select("src", "dst")


def triangle_count_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Directed triangles among ids at most 10,000 of the raw edge files."""
    out = fresh_folder(spark, "triangle_count_bounded")
    return edge_jobs.triangle_count_bounded(read_table(spark, folder, "edge_lines"), f"{out}/quarantine", 10000)


TRIANGLE_COUNT_BOUNDED_SQL = f"""WITH {EDGE_PARSE_CTE}, {_bounded_closed_walks(10000)}
SELECT count(*) // 3 AS triangles FROM cw"""


def triangle_count_bounded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """The bounded count the literal way: every two-hop path, then the closing join, both shuffled."""
    return triangle_count(raw_edges(spark, folder), max_id=10000, strategy="shuffle")


def triangle_count_bounded_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The bounded count with the path join against replicated edges and a planner-chosen closing join."""
    return triangle_count(raw_edges(spark, folder), max_id=10000, strategy="mixed")


def triangle_count_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles among ids at most 50,000, filtered edges stored for later jobs."""
    out = fresh_folder(spark, "triangle_count_replicated")
    return edge_jobs.triangle_count_replicated(
        read_table(spark, folder, "edge_lines"), f"{out}/edges", f"{out}/quarantine", 50000
    )


TRIANGLE_COUNT_REPLICATED_SQL = f"""WITH {EDGE_PARSE_CTE}, {_bounded_closed_walks(50000)}
SELECT count(*) // 3 AS triangles FROM cw"""


def triangle_count_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Three stored stages over ids at most 5,000; round trips doubled in the path file."""
    out = fresh_folder(spark, "triangle_count_chained")
    return edge_jobs.triangle_count_chained(read_table(spark, folder, "edge_lines"), out, 5000).triangles


TRIANGLE_COUNT_CHAINED_SQL = f"""WITH {EDGE_PARSE_CTE},
eb AS (SELECT src, dst FROM pe WHERE ok AND src <= 5000 AND dst <= 5000),
p AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM eb x JOIN eb y ON x.dst = y.src),
p2 AS (SELECT * FROM p UNION ALL SELECT * FROM p WHERE a = c)
SELECT count(*) // 3 AS triangles FROM p2 JOIN eb ON eb.src = p2.c AND eb.dst = p2.a"""


def triangle_count_chained_report(spark: SparkSession, folder: str) -> DataFrame:
    """The chained job's stage sizes: stored edges, stored paths, closing rows, and the count."""
    out = fresh_folder(spark, "triangle_count_chained_report")
    return edge_jobs.triangle_count_chained(read_table(spark, folder, "edge_lines"), out, 5000).report


TRIANGLE_COUNT_CHAINED_REPORT_SQL = f"""WITH {EDGE_PARSE_CTE},
eb AS (SELECT src, dst FROM pe WHERE ok AND src <= 5000 AND dst <= 5000),
p AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM eb x JOIN eb y ON x.dst = y.src),
p2 AS (SELECT * FROM p UNION ALL SELECT * FROM p WHERE a = c),
cr AS (SELECT count(*) AS n FROM p2 JOIN eb ON eb.src = p2.c AND eb.dst = p2.a)
SELECT (SELECT count(*) FROM eb) AS edges, (SELECT count(*) FROM p2) AS paths, n AS closing_rows, n // 3 AS triangles FROM cr"""


def filter_edge_file(spark: SparkSession, folder: str) -> DataFrame:
    """Validated edges with both ids at most 1,000, stored as edge lines."""
    out = fresh_folder(spark, "filter_edge_file")
    return edge_jobs.filter_edge_file(
        read_table(spark, folder, "edge_lines"), f"{out}/edges", f"{out}/quarantine", 1000
    )


FILTER_EDGE_FILE_SQL = f"""WITH {EDGE_PARSE_CTE}
SELECT src, dst, src::VARCHAR || ',' || dst::VARCHAR AS line FROM pe WHERE ok AND src <= 1000 AND dst <= 1000"""


def sorted_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Edge lines with both ids at most 1,000 in byte order, numbered and stored in that order."""
    out = fresh_folder(spark, "sorted_edge_lines")
    return edge_jobs.sort_edge_lines(read_table(spark, folder, "edge_lines"), f"{out}/lines", f"{out}/quarantine", 1000)


SORTED_EDGE_LINES_SQL = f"""WITH {EDGE_PARSE_CTE},
kept AS (SELECT src::VARCHAR || ',' || dst::VARCHAR AS line FROM pe WHERE ok AND src <= 1000 AND dst <= 1000)
SELECT row_number() OVER (ORDER BY line) AS position, line FROM kept"""


def ingest_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges with file and line number; malformed lines quarantined."""
    out = fresh_folder(spark, "ingest_edge_lines")
    return edge_jobs.ingest_edge_lines(read_table(spark, folder, "edge_lines"), out)


INGEST_EDGE_LINES_SQL = f"WITH {EDGE_PARSE_CTE}\nSELECT file, line_no, src, dst FROM pe WHERE ok"


def edge_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed, malformed and repeated lines per export file."""
    return quality.edge_file_report(read_table(spark, folder, "edge_lines"))


EDGE_FILE_REPORT_SQL = f"""WITH {EDGE_PARSE_CTE}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE ok) AS well_formed, count(*) FILTER (WHERE NOT ok) AS malformed,
  count(*) - count(DISTINCT line) AS repeated FROM pe GROUP BY file"""


def combined_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The follow table and the raw export files as one edge list."""
    follows = ed.follow_edges(read_table(spark, folder, "follows"))
    return ed.union_edges(follows, raw_edges(spark, folder))


COMBINED_EDGES_SQL = f"""WITH {EDGE_PARSE_CTE}
SELECT follower AS src, followee AS dst FROM follows WHERE followee IS NOT NULL
UNION ALL SELECT src, dst FROM pe WHERE ok"""


def distinct_followees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every followed account of the export files, stored as [id] lines."""
    out = fresh_folder(spark, "distinct_followees_job")
    return edge_jobs.distinct_followees_job(read_table(spark, folder, "edge_lines"), f"{out}/ids", f"{out}/quarantine")


DISTINCT_FOLLOWEES_JOB_SQL = f"WITH {EDGE_PARSE_CTE}\nSELECT DISTINCT dst FROM pe WHERE ok"


def closing_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored paths joined with stored edges; one c,a,c row per closing edge."""
    out = fresh_folder(spark, "closing_edges_job")
    return edge_jobs.closing_edges_job(
        read_table(spark, folder, "edge_lines"),
        read_table(spark, folder, "path_lines"),
        f"{out}/closing",
        f"{out}/quarantine",
    )


CLOSING_EDGES_JOB_SQL = f"""WITH {EDGE_PARSE_CTE}, {PATH_PARSE_CTE}
SELECT pp.c AS src, pp.a AS dst, pp.c AS src_again FROM pp JOIN pe ON pe.src = pp.c AND pe.dst = pp.a
WHERE pp.ok AND pe.ok"""


def stale_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stored paths checked against the current follow graph."""
    follows = ed.follow_edges(read_table(spark, folder, "follows"))
    return quality.stale_paths(read_table(spark, folder, "path_lines"), follows)


STALE_PATHS_SQL = f"""WITH {PATH_PARSE_CTE}
SELECT file, line_no, a, b, c,
  (EXISTS (SELECT 1 FROM follows f WHERE f.follower = pp.a AND f.followee = pp.b)
   AND EXISTS (SELECT 1 FROM follows f WHERE f.follower = pp.b AND f.followee = pp.c)) AS current
FROM pp WHERE ok"""


def clean_follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per following pair of distinct accounts, bad rows quarantined."""
    out = fresh_folder(spark, "clean_follow_edges")
    return clean_follow_edges_job(read_table(spark, folder, "follows"), out)


CLEAN_FOLLOW_EDGES_SQL = """SELECT follower AS src, followee AS dst, count(*) AS n,
  min(followed_at) AS first_followed_at, max(followed_at) AS last_followed_at
FROM follows WHERE followee IS NOT NULL AND follower <> followee GROUP BY follower, followee"""
