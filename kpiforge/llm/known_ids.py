"""Rows with or without given ids, found without moving most of the other rows.

A bit map of the ids' hashes is broadcast. A row whose bit is clear has none of the ids and stays where it is; only the
others are joined with the ids. The map has at most `MAX_WORDS` words of 64 bits: beyond that more rows are joined, with
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

BITS_PER_ID = 16
MAX_WORDS = 1 << 19


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add `_listed`, which is false only for rows whose id is surely not among `ids`."""
    words = min(MAX_WORDS, ids.count() * BITS_PER_ID // 64 + 1)
    # Whole numbers of any width are compared; other ids, such as structs, have the same type on both sides.
    hashed = F.xxhash64(F.col(key).cast("long") if isinstance(ids.schema[key].dataType, IntegralType) else F.col(key))
    word, bit = F.pmod(F.shiftright(hashed, 6), F.lit(words)), F.pmod(hashed, F.lit(64)).cast("int")
    bits = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.join(F.broadcast(bits), word == F.col("_word"), "left")
    return marked.select(*rows.columns, (F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1).alias("_listed"))


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` is among `ids`, a stored table with one column of the same name."""
    # The ids may be too many to broadcast.
    return _marked(rows, ids, key).where("_listed").join(ids.hint("merge"), key, "left_semi").select(rows.columns)


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` is null or not among `ids`, a stored table with one column of the same name."""
    marked = _marked(rows, ids, key)
    others = marked.where("_listed").join(ids, key, "left_anti")
    return marked.where("not _listed").select(rows.columns).union(others.select(rows.columns))
