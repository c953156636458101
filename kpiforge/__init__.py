"""kpiforge: sales analytics and data quality as composable Spark DataFrame jobs.

Every operator takes DataFrames (or a folder of tables) and returns a lazy
DataFrame built from Spark's own expressions, so Catalyst can prune columns,
push filters into the Parquet scan and plan the shuffles.

Subpackages
-----------
functions  column helpers, exact distributed percentiles and ranks, calendars
sources    table loading, file landing zones, CSV/JSON readers and sinks
operators  one module per analysis domain (cleaning, KPIs, time series, ...)
plans      multi-step jobs that chain operators and write their side outputs
streaming  Structured Streaming jobs and batch merges into stored tables
"""

__version__ = "0.1.0"
