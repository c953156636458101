"""The smallest id and the size of each group of equal keys, however large a group is.

Misra-Gries counters find the few keys that hold a noticeable share of all rows. Their groups are
summed up exactly before any row moves, and the answers are broadcast: at most
`4 / (3 * share)` rows. The other keys have small groups, which an ordinary shuffle brings together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def misra_gries(counts: pd.Series, size: int) -> pd.Series:
    """Cut counters to at most `size` by taking the next largest count off all of them."""
    if len(counts) <= size:
        return counts
    counts = counts.sort_values(ascending=False)
    counts = counts.iloc[:size] - counts.iloc[size]
    return counts[counts > 0]


def frequent_keys(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Every key that holds at least `share` of the rows, and perhaps some that come near it.

    Each task keeps `4 / share` counters, so a count is at most a quarter of the limit too low.
    """
    size = int(4 / share)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            kept = misra_gries(kept.add(batch[key].value_counts(), fill_value=0), size)
        yield pd.DataFrame({key: kept.index, "seen": kept.astype("int64").to_numpy()})

    kind = rows.schema[key].dataType.simpleString()
    summaries = rows.select(key).mapInPandas(count, f"{key} {kind}, seen long")
    return summaries.groupBy(key).agg(F.sum("seen").alias("seen")).where(
        F.col("seen") >= max(2, 0.75 * share * rows.count())).select(key)


def with_group_winner(rows: DataFrame, key: str, id_col: str, share: float = 1 / 256) -> DataFrame:
    """Add `first_id`, the smallest id with the same key, and `group_size`, the rows with that key.

    `rows` is read several times, so it should be a stored table; keys must not be null. An id is
    null only if all ids of its group are: then there is no smallest.
    """
    summary = {"first_id": F.min(id_col), "group_size": F.count(F.lit(1))}
    hot = rows.join(F.broadcast(frequent_keys(rows, key, share)), key).groupBy(key).agg(*(value.alias(name) for name, value in summary.items()))
    hot = F.broadcast(hot.checkpoint())
    group = Window.partitionBy(key)
    rare = rows.join(hot, key, "left_anti").select("*", *(value.over(group).alias(name) for name, value in summary.items()))
    return rows.join(hot, key).unionByName(rare)
