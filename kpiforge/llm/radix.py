"""Final ranks of all rows by a distributed radix sort.

The sort goes from the last digit of the key to the first. In each pass, rows stand in a known order
that is cut into blocks. Each block counts its rows by digit; running sums of these counts over
digits and blocks say where each block's rows with a digit go. Rows with equal digits keep their
order, so after the last pass a row's position is its rank. A pass moves every row once and deals
them out by block and digit: no value, however frequent, brings more than a block's rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.storage import stored

DIGIT_BITS = 12  # at most; the digits of a key are equally wide
BLOCK_BITS = 14  # rows of a block, as a power of two


def sorted_by_digit(rows: DataFrame, digit: Column) -> DataFrame:
    """Give every row its new `place` after a stable counting sort by one digit."""
    rows = rows.withColumn("block", F.shiftright("place", BLOCK_BITS)).withColumn("digit", digit)
    counts = rows.groupBy("block", "digit").agg(F.count(F.lit(1)).alias("rows"))
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("rows").alias("rows")).select(
        "digit", F.coalesce(F.sum("rows").over(smaller), F.lit(0)).alias("smaller"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(F.broadcast(digits), "digit").select(
        "block", "digit", (F.col("smaller") + F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("start"))
    within = F.row_number().over(Window.partitionBy("block", "digit").orderBy("place"))
    return rows.withColumn("within", within).join(starts, ["block", "digit"]).withColumn(
        "place", F.col("start") + F.col("within") - 1).drop("block", "digit", "within", "start")


def key_digits(key: str, low: int | None, high: int | None) -> list[Column]:
    """The digits in which values from `low` to `high` differ, first digit first; a null has those of `low`."""
    if low is None or low == high:
        return []
    value = F.coalesce(F.col(key), F.lit(low))
    if high - low < 1 << 63:
        value, bits = value - F.lit(low), (high - low).bit_length()
    else:
        value, bits = value.bitwiseXOR(F.lit(-1 << 63)), 64
    width = -(-bits // -(-bits // DIGIT_BITS))
    return [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1)) for shift in reversed(range(0, bits, width))]


def with_rank(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `rank`, from 1, in ascending order of columns of type long; the first key counts most.

    Nulls come last in their key. Rows with equal keys get different ranks in an order left open. `rows`
    should be narrow, as each pass stores them, and may not have columns named `place`, `block`,
    `digit`, `within`, `start` or `rank`. An empty table stays empty.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix")
    spans = rows.agg(*[f(key) for key in keys for f in (F.min, F.max)], *[F.count_if(F.col(key).isNull()) for key in keys]).first()
    passes = []
    for i, key in enumerate(keys):
        if spans[2 * len(keys) + i]:
            passes.append(F.col(key).isNull().cast("long"))
        passes += key_digits(key, spans[2 * i], spans[2 * i + 1])
    # With no pass at all the keys are equal, but places still have gaps, which a pass over one digit closes.
    for digit in reversed(passes or [F.lit(0)]):
        rows = stored(sorted_by_digit(rows, digit), "radix")
    return rows.withColumn("rank", F.col("place") + 1).drop("place")
