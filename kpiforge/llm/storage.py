"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kpiforge.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a fresh shared folder and read it back.

    The result no longer depends on the plan behind it: a lost executor costs only its own reads, a
    table used several times is computed once, and later reads take only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
