"""Token reports over post lines, one function per report taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.operators import phrases
from edgeflow.operators import tokens as tk
from edgeflow.plans.table_jobs import token_count_job as store_token_counts
from edgeflow.session import fresh_folder
from edgeflow.sources.tables import read_table, stream_table
from edgeflow.streaming.event_streams import StreamRun
from edgeflow.streaming.token_streams import token_count_stream as run_token_stream, token_counts

# Tokens in DuckDB SQL: an empty line gives one empty token, an all-space line
# none, otherwise trailing spaces are cut and the rest split at every space.
TOKENS_CTE = """tok AS (SELECT post_id, line_no, author_id, unnest(string_split(rtrim(line, ' '), ' ')) AS token
  FROM post_lines WHERE line = '' OR rtrim(line, ' ') <> '')"""


def post_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with the post and line it came from."""
    return tk.tokenize(post_lines(spark, folder), ("post_id", "line_no"))


TOKENIZE_SQL = f"WITH {TOKENS_CTE}\nSELECT post_id, line_no, token FROM tok"


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all post lines, stored as (token,n) lines."""
    out = fresh_folder(spark, "token_count_job")
    return store_token_counts(post_lines(spark, folder), out)


TOKEN_COUNT_SQL = f"WITH {TOKENS_CTE}\nSELECT token, count(*) AS n FROM tok GROUP BY token"


def token_count_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per author."""
    return tk.token_count_per_author(post_lines(spark, folder))


TOKEN_COUNT_PER_AUTHOR_SQL = f"WITH {TOKENS_CTE}\nSELECT author_id, token, count(*) AS n FROM tok GROUP BY author_id, token"


def top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent tokens."""
    return tk.top_tokens(post_lines(spark, folder), 20)


TOP_TOKENS_SQL = f"""WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM (SELECT token, count(*) AS n FROM tok GROUP BY token) ORDER BY rank LIMIT 20"""


def distinct_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, token occurrences and distinct tokens."""
    return tk.distinct_token_count(post_lines(spark, folder))


DISTINCT_TOKEN_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT (SELECT count(*) FROM post_lines) AS lines, count(*) AS tokens, count(DISTINCT token) AS distinct_tokens FROM tok"""


def distinct_token_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct tokens."""
    return tk.distinct_token_estimate(post_lines(spark, folder))


def frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that make up at least 1% of all occurrences, with their shares."""
    return tk.frequent_tokens(post_lines(spark, folder), 0.01)


def token_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts kept current by a stream over post lines."""
    out = fresh_folder(spark, "token_count_stream")
    run = StreamRun(checkpoint=f"{out}/checkpoint", output=f"{out}/counts")
    run_token_stream(stream_table(spark, folder, "post_lines"), run)
    return token_counts(spark, run)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of any length that at least ten lines and a thousandth of all lines hold."""
    return phrases.frequent_phrases(post_lines(spark, folder))
