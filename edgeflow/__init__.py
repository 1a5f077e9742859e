"""edgeflow: follow-graph and line-text analytics as Spark DataFrame operators.

Every operator takes DataFrames and returns a lazy DataFrame; only the jobs in
``edgeflow.plans`` and ``edgeflow.streaming`` write anything.  The work is
expressed with Spark's built-in functions so that Catalyst plans it: filters
reach the Parquet scan, aggregations combine map-side, and joins are chosen
and re-planned at runtime by adaptive query execution.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
