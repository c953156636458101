"""Current-state tables that batches are merged into.

A table is divided into parts (by a hash bucket of its key, or by month). A merge reads only the parts
that a batch touches and publishes their new content as a new version of the table, see
`kpiforge.sources.versions`: a job may stop at any point without losing a row.

A log, one empty file for each applied batch, lets a restarted job skip those batches. Merges are
idempotent too, so a batch whose log entry was lost can be applied again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.versions import part_name, path_exists, publish, put_file, read_version, versions


def touched_rows(spark: SparkSession, table: str, rows: DataFrame, part: str) -> DataFrame | None:
    """The stored rows in the parts that `rows` belong to; None if there is no table yet."""
    if not versions(spark, table):
        return None
    names = [row["name"] for row in rows.select(part_name(F.col(part)).alias("name")).distinct().collect()]
    return read_version(spark, table, parts=names)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(int(buckets))).cast("int")


def stored_buckets(spark: SparkSession, table: str, wanted: int) -> int:
    """The number of buckets that a stored table was made with, or ``wanted`` for a new one.

    Every row carries it in ``_buckets``: a key must stay in its bucket for as long as the table lives.
    """
    row = read_version(spark, table).select("_buckets").first() if versions(spark, table) else None
    return row[0] if row else wanted


def merge_by_key(spark: SparkSession, table: str, rows: DataFrame, key: Sequence[str], order: Sequence[Column], part: str) -> None:
    """Merge ``rows`` into the table: per key, the row with the greatest ``order`` wins.

    A key must always map to the same value of the column ``part``.
    """
    # The batch is computed once, though its parts are listed before it is merged.
    rows = rows.checkpoint()
    current = touched_rows(spark, table, rows, part)
    pool = rows if current is None else current.unionByName(rows.select(*current.columns))
    packed = pool.select(*[F.col(k).alias(f"_k_{k}") for k in key],
                         F.struct(*[F.col(f"`{c}`") for c in pool.columns]).alias("_row"), F.struct(*order).alias("_ord"))
    best = packed.groupBy(*[f"_k_{k}" for k in key]).agg(F.max_by("_row", "_ord").alias("_row")).select("_row.*")
    publish(best, table, part)


def apply_batches(spark: SparkSession, log: str, batches: Iterable[tuple[int, DataFrame]], merge) -> list[int]:
    """Apply ``merge(batch_id, df)`` to every batch not yet in the log; returns the applied ids."""
    applied = []
    for batch_id, df in batches:
        entry = f"{log}/{int(batch_id)}"
        if path_exists(spark, entry):
            continue
        merge(int(batch_id), df)
        put_file(spark, entry)
        applied.append(int(batch_id))
    return applied
