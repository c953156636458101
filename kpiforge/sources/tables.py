"""Reading the warehouse tables that the jobs bind to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job:
    selecting two columns reads two column chunks, and range filters on
    timestamps skip row groups by their statistics.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, d).purchases`` reads ``d/purchases.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
