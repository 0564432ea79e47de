"""Sales analytics on Spark.

A library of DataFrame functions over an order-line sales table: loading and
validating raw exports, enrichment, profiling, report datasets, rankings,
monthly series and forecasts, feature preparation and MLlib revenue models,
plus streaming versions of the loads and live KPIs.

Every function takes and returns Spark DataFrames (or paths where it writes),
so the same code runs on a laptop session or a cluster.
"""

from salesmetrics.session import build_session, work_path

__all__ = ["build_session", "work_path"]
