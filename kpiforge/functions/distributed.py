"""Exact order statistics that stay distributed.

An unpartitioned window (``rank() OVER (ORDER BY x)``) or the exact
``percentile`` aggregate funnels every row, or every distinct value, through a
single task.  The helpers here instead:

1. count rows per distinct ordering key (a map-side combined aggregate),
2. range-partition those counts on the ordering key,
3. compute running counts inside each range partition with a window that is
   partitioned by the range partition id, and
4. add the counts of all earlier partitions, taken from a table that has one
   row per (group, partition) and is therefore tiny.

The ranges come from a sample, so the ranged counts are checkpointed before they
are used twice; otherwise the two uses could see different partitions.

The result gives, for each distinct key, how many values precede it in its
group, which is all that ranks and interpolated percentiles need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _num_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null group is a group).

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge join.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_totals(counts: DataFrame, order_cols: Sequence[str], amounts: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``<amount>_before`` and ``<amount>_total`` for each of the ``amounts``.

    They sum the amount over the rows of the group ordered strictly before a row, and over the whole group.
    ``counts`` has one row per group and ordering key, and no null keys.
    """
    by, order_cols = list(by), list(order_cols)
    ranged = (counts.repartitionByRange(_num_parts(counts), *[F.col(c) for c in by + order_cols])
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = Window.partitionBy("_pid", *by).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = ranged.select("*", *[(F.sum(a).over(local) - F.col(a)).alias(f"_local_{a}") for a in amounts])
    part_totals = ranged.groupBy("_pid", *by).agg(*[F.sum(a).alias(f"_part_{a}") for a in amounts])
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = part_totals.select(
        "_pid", *by, *[F.coalesce(F.sum(f"_part_{a}").over(earlier), F.lit(0)).alias(f"_offset_{a}") for a in amounts],
        *[F.sum(f"_part_{a}").over(whole).alias(f"{a}_total") for a in amounts])
    joined = join_null_safe(placed, offsets, ["_pid", *by])
    return joined.select(*counts.columns, *[(F.col(f"_offset_{a}") + F.col(f"_local_{a}")).alias(f"{a}_before") for a in amounts],
                         *[f"{a}_total" for a in amounts])


def value_positions(df: DataFrame, order_cols: Sequence[str], by: Sequence[str] = (),
                    count_col: str = "_cnt", weight: str | None = None) -> DataFrame:
    """Distinct ordering keys with their place in each group.

    Returns ``by + order_cols`` plus ``_cnt`` (rows with that key), ``_before``
    (rows of the group ordered strictly before the key) and ``_n`` (rows in the
    group).  Rows with a null ordering key are left out.  A ``weight`` column says
    for how many equal rows a row stands.
    """
    by = list(by)
    order_cols = list(order_cols)
    keep = df
    for c in order_cols:
        keep = keep.where(F.col(c).isNotNull())
    counts = keep.groupBy(*by, *order_cols).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(count_col))
    return running_totals(counts, order_cols, [count_col], by).withColumnsRenamed(
        {f"{count_col}_before": "_before", f"{count_col}_total": "_n"})


def average_rank(df: DataFrame, value_col: str, out_col: str, by: Sequence[str] = (),
                 descending: bool = False) -> DataFrame:
    """Add the 1-based rank of ``value_col`` within ``by``; ties share the mean position.

    Null values get a null rank.  Ranks are joined back on the value, so the
    hot-key case (one value holding many rows) is handled by the join's skew
    splitting rather than by one task.
    """
    by = list(by)
    pos = value_positions(df, [value_col], by)
    if descending:
        start = F.col("_n") - F.col("_before") - F.col("_cnt") + 1
    else:
        start = F.col("_before") + 1
    ranks = pos.select(*by, value_col,
                       (start + (F.col("_cnt") - 1) / F.lit(2.0)).alias(out_col))
    return join_null_safe(df, ranks, [*by, value_col], "left") if by else df.join(ranks, value_col, "left")


def row_positions(df: DataFrame, order_cols: Sequence[str], out_col: str,
                  by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number within ``by`` for an ordering that must be unique.

    Duplicate keys (which the caller should avoid) share the first position.
    """
    by = list(by)
    pos = value_positions(df, order_cols, by)
    numbers = pos.select(*by, *order_cols, (F.col("_before") + 1).alias(out_col),
                         F.col("_n").alias(f"{out_col}_n"))
    if by:
        return join_null_safe(df, numbers, [*by, *order_cols], "left")
    return df.join(numbers, on=list(order_cols), how="left")


def exact_percentiles(df: DataFrame, value_col: str, probs: Sequence[float],
                      by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated percentiles (the closest-ranks rule), exact and distributed.

    Returns one row per group and probability: ``by + ['prob', 'value']``.
    Groups without non-null values give no rows.
    """
    by = list(by)
    spark = df.sparkSession
    pos = value_positions(df, [value_col], by)
    group_n = pos.select(*by, "_n").distinct()
    prob_df = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    targets = (group_n.crossJoin(F.broadcast(prob_df))
               .withColumn("_pos", (F.col("_n") - 1) * F.col("prob"))
               .withColumn("_k_lo", F.floor("_pos"))
               .withColumn("_k_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_k_lo"))
               .drop("_n", "_pos"))
    if not by:
        # One row per probability: a proven size bound.
        targets = F.broadcast(targets)
    covers_lo = (F.col("p._before") <= F.col("t._k_lo")) & (F.col("t._k_lo") < F.col("p._before") + F.col("p._cnt"))
    covers_hi = (F.col("p._before") <= F.col("t._k_hi")) & (F.col("t._k_hi") < F.col("p._before") + F.col("p._cnt"))
    cond = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in by]
    joined_cond = covers_lo | covers_hi
    for c in cond:
        joined_cond = joined_cond & c
    hits = (pos.alias("p").join(targets.alias("t"), joined_cond, "inner")
            .select(*[F.col(f"t.{c}").alias(c) for c in by], F.col("t.prob").alias("prob"),
                    F.col("t._frac").alias("_frac"),
                    F.when(covers_lo, F.col(f"p.{value_col}")).alias("_v_lo"),
                    F.when(covers_hi, F.col(f"p.{value_col}")).alias("_v_hi")))
    out = hits.groupBy(*by, "prob").agg(F.max("_frac").alias("_frac"),
                                        F.max("_v_lo").alias("_v_lo"),
                                        F.max("_v_hi").alias("_v_hi"))
    value = F.col("_v_lo").cast("double") + F.col("_frac") * (F.col("_v_hi").cast("double") - F.col("_v_lo").cast("double"))
    return out.select(*by, "prob", value.alias("value"))


def percentile_columns(df: DataFrame, value_col: str, probs: dict[str, float],
                       by: Sequence[str] = ()) -> DataFrame:
    """Wide form of :func:`exact_percentiles`: one column per named probability."""
    by = list(by)
    long = exact_percentiles(df, value_col, list(probs.values()), by)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in probs.items()]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """One row with ``<name>_<column>`` for every column and named probability.

    All columns go through one long-form pass (column name as the group), so
    the cost is that of a single percentile job however many columns there are.
    NaN counts as missing.
    """
    columns = list(columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"),
                 F.when(F.isnan(F.col(f"`{c}`").cast("double")), F.lit(None))
                 .otherwise(F.col(f"`{c}`").cast("double")).alias("_v")) for c in columns])).alias("_p")).select("_p.*")
    pct = exact_percentiles(long, "_v", list(probs.values()), by=["_col"])
    return pct.agg(*[F.max(F.when((F.col("_col") == c) & (F.col("prob") == float(p)), F.col("value")))
                     .alias(f"{name}_{c}") for c in columns for name, p in probs.items()])


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(stats))
