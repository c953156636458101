"""Readers for known-format files: CSV with a given dialect, JSON arrays, dispatch by extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiforge.sources.landing import flatten
from kpiforge.streaming.stored import path_exists


def csv_scan(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
             schema: StructType | str | None = None, null_tokens: list[str] | None = None) -> DataFrame:
    """Read delimited text with a header; a missing path raises ``FileNotFoundError``.

    Without a schema every column is read as text (no inference pass over the
    data).  ``null_tokens`` lists extra strings read as null (for example NA).
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if null_tokens:
        df =df.select(*[F.when(F.col(f"`{c}`").isin(null_tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                         if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])
    return df


def json_scan(spark: SparkSession, path: str, multiline: bool = True, nested: bool = False,
              schema: StructType | str | None = None) -> DataFrame:
    """Read a JSON array of records (or JSON Lines with ``multiline=False``); flatten nested objects on request."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return flatten(df) if nested else df


def format_dispatch_scan(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV or JSON by the file extension; any other extension is rejected."""
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    if ext in ("csv", "tsv"):
        return csv_scan(spark, path, sep=options.pop("sep", "\t" if ext == "tsv" else ","), **options)
    if ext == "json":
        return json_scan(spark, path, **options)
    if ext == "jsonl":
        return json_scan(spark, path, multiline=False, **options)
    raise ValueError(f"unsupported file type: {path}")
