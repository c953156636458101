"""Exact duplicates: documents whose texts differ in white space at most.

Texts are compared by the SHA-256 of the text with each run of white space as one space. Frequent
digests are found first and settled without moving their rows; see `frequent_keys`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.frequent_keys import with_group_winner
from kpiforge.llm.known_ids import with_ids, without_ids
from kpiforge.llm.storage import stored
from kpiforge.sources.tables import read_table

# White space other than a single space, which needs no change.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space is one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " "), 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document which one of its equals stays.

    Returns `doc_id`, `keep_id` (the smallest id among equal texts), `group_size`, `kept` and
    `text_sha256`, for every row. A null text counts as empty, and all empty texts are equal. Rows that
    repeat both id and text get the same decision. Rows without an id are kept only if no equal text
    has an id. Other columns are ignored. An empty table gives an empty result.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")), "text-digests")
    return with_group_winner(digests, "digest", "doc_id").select(
        "doc_id", F.col("first_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    It is the row that `exact_duplicates` keeps. Of rows that repeat its id and text, the one whose JSON
    comes first stays.
    """
    # A struct, so that rows without an id are found too.
    found = exact_duplicates(docs).select(F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias("_id_text"), "kept")
    rows = stored(found.groupBy("_id_text", "kept").count().where("not kept or count > 1"), "repeated-texts")
    marked = docs.withColumn("_id_text", F.struct("doc_id", text_digest(F.col("text")).alias("digest")))
    once = without_ids(marked, rows.select("_id_text"), "_id_text").select(docs.columns)
    repeated = rows.where("kept").select("_id_text")
    if repeated.isEmpty():
        return once
    row = F.struct(*docs.columns)
    groups = with_ids(marked, repeated, "_id_text").groupBy("_id_text").agg(F.min_by(row, F.to_json(row)).alias("row"))
    return once.unionByName(groups.select("row.*"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`exact_duplicates` over the whole documents table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
