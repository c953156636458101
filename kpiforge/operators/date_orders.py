"""Find out whether the dates of a source put the day or the month first, and read them all alike.

A single date such as 03/04/2024 doesn't tell, but one 25/04/2024 settles all dates of its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import parse_timestamp

PATTERNS = ["dd/MM/yyyy", "MM/dd/yyyy"]
SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _read(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(SHAPE), F.to_date(parse_timestamp(text, [pattern])))


def date_formats(rows: DataFrame, source: str = "source_id", text: str = "date_text") -> DataFrame:
    """The pattern that fits all dates of each source.

    Returns the source, `date_count`, `date_format` ('ambiguous' if both patterns fit all dates, 'none' if
    neither does), `first_date` and `last_date`. A missing text fits no pattern. Every task sums up its rows
    first, so a source of any size is no burden.
    """
    facts = []
    for i, pattern in enumerate(PATTERNS):
        date = _read(F.col(text), pattern)
        facts += [F.every(date.isNotNull()).alias(f"fits{i}"), F.min(date).alias(f"first{i}"), F.max(date).alias(f"last{i}")]
    found = rows.groupBy(source).agg(F.count(F.lit(1)).alias("date_count"), *facts)
    settled = [F.col("fits0") & ~F.col("fits1"), F.col("fits1") & ~F.col("fits0")]

    def chosen(name: str) -> Column:
        return F.when(settled[0], F.col(f"{name}0")).when(settled[1], F.col(f"{name}1"))

    label = F.when(settled[0], PATTERNS[0]).when(settled[1], PATTERNS[1]).when(F.col("fits0"), "ambiguous").otherwise("none")
    return found.select(source, "date_count", label.alias("date_format"), chosen("first").alias("first_date"), chosen("last").alias("last_date"))


def date_order_job(rows: DataFrame, out_dir: str, source: str = "source_id", text: str = "date_text") -> DataFrame:
    """Write the dates of all sources with one pattern to `dates`, and the pattern of every source to `sources`.

    Sources that are ambiguous or can't be read are only reported; none of their dates is guessed.
    """
    spark = rows.sparkSession
    date_formats(rows, source, text).write.parquet(f"{out_dir}/sources")
    sources = spark.read.parquet(f"{out_dir}/sources")
    settled = sources.where(F.col("date_format").isin(PATTERNS)).select(source, "date_format")
    date = F.when(F.col("date_format") == PATTERNS[0], _read(F.col(text), PATTERNS[0])).otherwise(_read(F.col(text), PATTERNS[1]))
    rows.join(settled, source).select(*rows.columns, date.alias("date")).write.parquet(f"{out_dir}/dates")
    return sources
