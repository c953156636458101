"""Forward fill that stays distributed when one group holds a large share of rows.

``last(x, ignorenulls) OVER (PARTITION BY user ORDER BY t)`` sends each user
to one task, so a single hot user (a guest account, a bot) becomes one task
holding a third of the data.  Here the rows are range-partitioned on
``(by, order)``, so a hot group is spread over many partitions; each
partition fills locally and takes the value carried in from earlier
partitions of the same group from a small (group, partition) table.  The
ranges come from a sample, so the ranged rows are checkpointed: both uses must
see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, value_col: str, order_cols: Sequence[str], out_col: str,
                 by: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: ``value_col`` or, when null, the latest earlier non-null value in its group.

    Leading nulls stay null.  Rows that tie on ``by + order_cols`` keep an
    arbitrary but consistent order within a partition.
    """
    by = list(by)
    order_cols = list(order_cols)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(parts, *[F.col(c) for c in by + order_cols])
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    # Local fill: within (partition, group), in order.
    local = Window.partitionBy("_pid", *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(local))
    # The last non-null value of each (group, partition) chunk, then carried over chunks.
    chunk_last = (ranged.where(F.col(value_col).isNotNull())
                  .groupBy(*by, "_pid")
                  .agg(F.max_by(value_col, F.struct(*order_cols)).alias("_chunk_last")))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pids = ranged.select(*by, "_pid").distinct()
    carry = (pids.join(chunk_last, on=[*by, "_pid"], how="left")
             .withColumn("_carry", F.last("_chunk_last", ignorenulls=True).over(earlier))
             .select(*by, "_pid", "_carry"))
    cond = [ranged["_pid"] == carry["_pid"]] + [ranged[c].eqNullSafe(carry[c]) for c in by]
    joined = ranged.join(carry, cond, "left").drop(carry["_pid"])
    for c in by:
        joined = joined.drop(carry[c])
    return joined.withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_pid", "_local", "_carry")
