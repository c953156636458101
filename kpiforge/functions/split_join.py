"""Joins in which a few keys hold much of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTNERS = 100_000  # most rows of the other side that are broadcast


def frequent_keys(rows: DataFrame, key: str, share: float) -> list:
    """Keys with at least `share` of the rows, most frequent first; there are at most `1 / share`."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row[key] for row in counts.where(F.col("n") >= max(2, share * total)).orderBy(F.desc("n"), key).collect()]


def split_join(rows: DataFrame, partners: DataFrame, key: str, how: str = "inner", share: float = 0.01) -> DataFrame:
    """Join `rows` with `partners` on `key`, where a few keys may hold much of `rows`.

    Rows with a frequent key stay where they are: their partner rows are broadcast, if there are at most
    `PARTNERS` of them. All others meet in an ordinary shuffle, in which no key is large. `how` is
    `inner`, or `right` to keep partners without rows, once each and with nulls.
    """
    if how not in ("inner", "right"):
        raise ValueError(f"unknown kind of join: {how}")
    hot = frequent_keys(rows, key, share)
    few = partners.where(F.col(key).isin(hot))
    if not hot or few.limit(PARTNERS + 1).count() > PARTNERS:
        return rows.join(partners, key, how)
    # Every frequent key has rows, so its partners all find some.
    rare = ~F.coalesce(F.col(key).isin(hot), F.lit(False))
    return rows.where(F.col(key).isin(hot)).join(F.broadcast(few), key).unionByName(rows.where(rare).join(partners.where(rare), key, how))
