"""Customer features, distributions, correlations, scaling and outlier rules.

Order statistics (percentiles, ranks, RFM positions) use the range-partitioned
helpers of :mod:`kpiforge.functions.distributed`, so no step needs all rows
or all distinct values in one task.  Moments and correlations are single-pass
aggregates built from ``covar_samp`` and deviations over the rows where both
values are present (``corr`` raises on a constant column under ANSI mode).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.columns import is_paid, nan_to_null, safe_div, strip_ws, whole_days_between
from kpiforge.functions.distributed import attach_stats, average_rank, column_quantiles, exact_percentiles, \
    percentile_columns, row_positions, running_totals, value_positions
from kpiforge.sources.tables import Tables

CRM_NUMERIC = ["age", "lifetime_value", "churned", "support_tickets", "retention_days", "response_hours"]
DISTRIBUTION_COLUMNS = ["lifetime_value", "response_hours", "retention_days"]
PERCENTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p95": 0.95, "p99": 0.99}


# --------------------------------------------------------------------------- customer features
def customer_features(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, spend, tenure, recency and rates per distinct CRM customer.

    Orders are aggregated per customer before the join, so the guest account
    (a large share of orders) is one row on the join's build side.
    """
    as_of = orders.agg((F.max("order_date") + F.expr("INTERVAL 1 DAY")).alias("_as_of"))
    per_order_customer = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                          .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_amount").alias("_spent"),
                               F.max("order_date").alias("_last")))
    customers = (accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.min("signup_date").alias("_signup")))
    j = customers.join(per_order_customer, "customer_id", "left").crossJoin(F.broadcast(as_of))
    total_orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    total_spent = F.coalesce(F.col("_spent"), F.lit(0.0))
    last = F.coalesce(F.col("_last"), F.col("_signup"))
    j = j.select("customer_id", total_orders.alias("total_orders"), total_spent.alias("total_spent"),
                 last.alias("last_purchase"),
                 F.greatest(whole_days_between("_signup", "_as_of"), F.lit(1)).alias("tenure_days"),
                 F.greatest(whole_days_between(last, "_as_of"), F.lit(1)).alias("recency_days"))
    opm = F.col("total_orders") / F.col("tenure_days") * 30.0
    j = j.withColumn("orders_per_30d", opm).withColumn(
        "spend_per_30d", F.col("total_spent") / F.col("tenure_days") * 30.0).withColumn(
        "spend_per_order", safe_div("total_spent", F.when(F.col("total_orders") > 0, F.col("total_orders"))))
    tier = (F.when(F.col("orders_per_30d") <= 0, F.lit(None)).when(F.col("orders_per_30d") <= 2, "low")
            .when(F.col("orders_per_30d") <= 10, "medium").otherwise("high"))
    return j.withColumn("engagement_tier", tier)


CUSTOMER_FEATURE_JOB_SQL = """
WITH a AS (SELECT (SELECT max(order_date) FROM order_headers) + INTERVAL 1 DAY AS as_of),
o AS (SELECT customer_id, count(*) AS n, sum(order_amount) AS s, max(order_date) AS last FROM order_headers
      WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, min(signup_date) AS signup FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1),
j AS (SELECT c.customer_id, coalesce(o.n, 0) AS total_orders, coalesce(o.s, 0.0) AS total_spent,
             coalesce(o.last, c.signup) AS last_purchase,
             CAST(greatest(floor((epoch_us(a.as_of) - epoch_us(c.signup)) / 86400000000), 1) AS INTEGER) AS tenure_days,
             CAST(greatest(floor((epoch_us(a.as_of) - epoch_us(coalesce(o.last, c.signup))) / 86400000000), 1) AS INTEGER) AS recency_days
      FROM c LEFT JOIN o USING (customer_id) CROSS JOIN a),
k AS (SELECT *, total_orders / tenure_days * 30.0 AS orders_per_30d, total_spent / tenure_days * 30.0 AS spend_per_30d,
             CASE WHEN total_orders > 0 THEN total_spent / total_orders END AS spend_per_order FROM j)
SELECT *, CASE WHEN orders_per_30d <= 0 THEN NULL WHEN orders_per_30d <= 2 THEN 'low'
               WHEN orders_per_30d <= 10 THEN 'medium' ELSE 'high' END AS engagement_tier FROM k
"""


def quintile_bucket(position: Column, n: Column) -> Column:
    """Bucket 1..5 of a 1-based position among n: max(1, ceil(5*(r-1)/(n-1))), 1 when n = 1."""
    return F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(5.0) * (position - 1) / (n - 1)))).cast("int")


def rfm_scores(features: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores from unique (measure, id) positions."""
    # Sums of doubles may differ between two runs, and positions are joined back on them.
    base = features.select("customer_id", "recency_days", "total_orders", "total_spent").checkpoint()
    ranked = row_positions(base, ["recency_days", "customer_id"], "_rr")
    ranked = row_positions(ranked, ["total_orders", "customer_id"], "_rf")
    ranked = row_positions(ranked, ["total_spent", "customer_id"], "_rm")
    r = (6 - quintile_bucket(F.col("_rr"), F.col("_rr_n"))).cast("int")
    f = quintile_bucket(F.col("_rf"), F.col("_rf_n"))
    m = quintile_bucket(F.col("_rm"), F.col("_rm_n"))
    return ranked.select("customer_id", r.alias("recency_score"), f.alias("frequency_score"),
                         m.alias("monetary_score"), (r + f + m).cast("int").alias("rfm_score"))


def _duck_bucket(measure: str) -> str:
    return (f"CASE WHEN count(*) OVER () <= 1 THEN 1 ELSE CAST(greatest(1, ceil(5.0 * (row_number() OVER "
            f"(ORDER BY {measure}, customer_id) - 1) / (count(*) OVER () - 1))) AS INTEGER) END")


RFM_SCORES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURE_JOB_SQL}),
b AS (SELECT customer_id, 6 - {_duck_bucket('recency_days')} AS recency_score,
             {_duck_bucket('total_orders')} AS frequency_score, {_duck_bucket('total_spent')} AS monetary_score FROM f)
SELECT customer_id, CAST(recency_score AS INTEGER) AS recency_score, frequency_score, monetary_score,
       CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score FROM b
"""


def spend_quartiles(features: DataFrame) -> DataFrame:
    """Q1..Q4 by the interpolated quartiles of total_spent; right-closed, minimum included."""
    q = percentile_columns(features, "total_spent", {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75})
    j = attach_stats(features.select("customer_id", "total_spent"), q)
    label = (F.when(F.col("total_spent") <= F.col("_q1"), "Q1").when(F.col("total_spent") <= F.col("_q2"), "Q2")
             .when(F.col("total_spent") <= F.col("_q3"), "Q3").otherwise("Q4"))
    return j.select("customer_id", "total_spent", label.alias("spend_quartile"))


SPEND_QUARTILES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURE_JOB_SQL}),
q AS (SELECT quantile_cont(total_spent, 0.25) AS q1, quantile_cont(total_spent, 0.5) AS q2,
             quantile_cont(total_spent, 0.75) AS q3 FROM f)
SELECT customer_id, total_spent, CASE WHEN total_spent <= q1 THEN 'Q1' WHEN total_spent <= q2 THEN 'Q2'
                                      WHEN total_spent <= q3 THEN 'Q3' ELSE 'Q4' END AS spend_quartile FROM f, q
"""


# --------------------------------------------------------------------------- correlation
def _pairs(columns: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def _pearson(x: Column, y: Column) -> Column:
    """Sample Pearson coefficient over rows where both are non-null; null when n < 2 or constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    den = F.when((sx > 0) & (sy > 0), sx * sy)
    r = F.try_divide(F.covar_samp(xs, ys), den)
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


COMMON_SHARE = 0.01  # values with this share of a column's rows are common; a column has at most 100


def pairwise_ranks(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Average ranks of every value among the rows in which another column has a value too.

    Returns one row for each row of ``clean`` that has any value: each column, and for each an array
    ``_r_<column>`` of its ranks, one for each of ``columns``.
    """
    rows = clean.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    present = [F.col(c).isNotNull().cast("int").alias(f"_w{i}") for i, c in enumerate(columns)]
    weights = [f"_w{i}" for i in range(len(columns))]
    cells = rows.select("_row", *present, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).alias("_v")) for i, c in enumerate(columns)])).alias("p")).select(
        "_row", *weights, "p.*").where("_v IS NOT NULL")
    counts = cells.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(w).alias(w) for w in weights])
    ranks = running_totals(counts, ["_v"], ["_n", *weights], ["_c"]).select(
        "_c", "_v", (F.col("_n") >= COMMON_SHARE * F.col("_n_total")).alias("_common"),
        F.array(*[F.col(f"{w}_before") + (F.col(w) + 1) / F.lit(2.0) for w in weights]).alias("_r")).checkpoint()
    # Common values are few and stay where they are; no other value is large enough to burden a task.
    common, rare = F.broadcast(ranks.where("_common").drop("_common")), ranks.where("NOT _common").drop("_common")
    cells = cells.select("_row", "_c", "_v")
    ranked = cells.join(common, ["_c", "_v"]).unionByName(
        cells.join(common, ["_c", "_v"], "left_anti").join(rare.hint("merge"), ["_c", "_v"]))
    return ranked.groupBy("_row").agg(*[F.max(F.when(F.col("_c") == i, F.col(v))).alias(f"{p}{c}")
                                        for i, c in enumerate(columns) for v, p in (("_v", ""), ("_r", "_r_"))])


def correlation_pairs(df: DataFrame, columns: list[str] = CRM_NUMERIC) -> DataFrame:
    """Pearson and Spearman coefficients per unordered pair of columns, long form.

    Spearman ranks are taken within each pair's complete rows, see :func:`pairwise_ranks`.  One
    aggregate over the ranked rows gives the coefficients of all pairs, so no row is copied for a pair.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    ranked = pairwise_ranks(clean, columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]

    def coefficients(i: int, j: int) -> Column:
        a, b = columns[i], columns[j]
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        return F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.count_if(both).alias("n"),
                        _pearson(F.col(a), F.col(b)).alias("pearson"),
                        _pearson(F.when(both, F.col(f"_r_{a}")[j]), F.when(both, F.col(f"_r_{b}")[i])).alias("spearman"))

    found = ranked.agg(F.array(*[coefficients(i, j) for i, j in pairs]).alias("p")).select(F.explode("p").alias("p")).select("p.*")
    return found.withColumn("strong", F.coalesce(F.abs("pearson") > 0.7, F.lit(False)))


CHURN_FEATURES = ["age", "lifetime_value", "support_tickets", "retention_days", "response_hours"]


def target_correlations(df: DataFrame, target: str = "churned", features: list[str] = CHURN_FEATURES,
                        group: str = "customer_type") -> DataFrame:
    """Pearson and Spearman coefficients of each feature with ``target``, per group and for all rows (group null).

    Groups are trimmed and lower-cased; rows without one count only among all rows. Equal pairs of values
    are counted before anything is ranked, so a large group costs no more than its distinct pairs.
    """
    number = {c: nan_to_null(F.col(c).cast("double")) for c in (*features, target)}
    long = df.select(F.lower(strip_ws(group)).alias("g"), number[target].alias("y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), number[f].alias("x")) for f in features])).alias("p"))
    counts = long.select("g", "p.feature", "p.x", "y").where("x IS NOT NULL AND y IS NOT NULL").groupBy(
        "g", "feature", "x", "y").agg(F.count(F.lit(1)).alias("w"))
    every = F.struct(F.lit(True).alias("all"), F.lit("").alias("g"))
    own = F.struct(F.lit(False).alias("all"), F.col("g").alias("g"))
    scopes = F.when(F.col("g").isNull(), F.array(every)).otherwise(F.array(every, own))
    keys = ["all", "g", "feature"]
    pairs = counts.withColumn("s", F.explode(scopes)).select("s.all", "s.g", "feature", "x", "y", "w").groupBy(
        *keys, "x", "y").agg(F.sum("w").alias("w")).checkpoint()
    sides = pairs.select(*keys, "w", F.explode(F.array(
        F.struct(F.lit("x").alias("side"), F.col("x").alias("v")), F.struct(F.lit("y").alias("side"), F.col("y").alias("v")))).alias("p"))
    places = value_positions(sides.select(*keys, "p.side", "p.v", "w"), ["v"], by=[*keys, "side"], weight="w")
    ranks = places.select(*keys, "side", "v", (F.col("_before") + (F.col("_cnt") + 1) / 2.0).alias("r"), F.col("_n").alias("n"))
    ranked = pairs.join(ranks.where("side = 'x'").select(*keys, F.col("v").alias("x"), F.col("r").alias("rx"), "n"), [*keys, "x"]).join(
        ranks.where("side = 'y'").select(*keys, F.col("v").alias("y"), F.col("r").alias("ry")), [*keys, "y"])
    means = pairs.groupBy(*keys).agg(*[(F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(f"m{c}") for c in "xy"])
    middle = (F.col("n") + 1) / 2.0
    parts = ranked.join(F.broadcast(means), keys).select(
        *keys, "x", "y", "w", "n", (F.col("x") - F.col("mx")).alias("dx"), (F.col("y") - F.col("my")).alias("dy"),
        (F.col("rx") - middle).alias("dr"), (F.col("ry") - middle).alias("dt"))

    def coefficient(a: str, b: str) -> Column:
        ab, aa, bb = (F.sum(F.col("w") * F.col(p) * F.col(q)) for p, q in ((a, b), (a, a), (b, b)))
        varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(ab, F.sqrt(aa) * F.sqrt(bb)))))

    found = parts.groupBy(*keys).agg(F.sum("w").alias("n"), coefficient("dx", "dy").alias("pearson"),
                                     coefficient("dr", "dt").alias("spearman"))
    groups = df.select(F.lower(strip_ws(group)).alias("g")).where("g IS NOT NULL").distinct().select(F.lit(False).alias("all"), "g")
    groups = groups.unionByName(df.sparkSession.createDataFrame([(True, "")], "all boolean, g string"))
    wanted = groups.select("*", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return wanted.join(found, keys, "left").select(
        F.when(~F.col("all"), F.col("g")).alias(group), "feature", F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman")


def strong_pairs(corr: DataFrame, threshold: float = 0.7, top: int = 10) -> DataFrame:
    """Pairs with |r| above the threshold, strongest first (each pair once)."""
    return (corr.where(F.abs("pearson") > threshold)
            .orderBy(F.abs("pearson").desc(), "col_a", "col_b").limit(top))


def _duck_corr(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
            f"THEN least(1.0, greatest(-1.0, covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})))) END")


def _target_sql() -> str:
    group = "lower(regexp_replace(customer_type, '^[\\s\\pZ\\x0B\\x85]+|[\\s\\pZ\\x0B\\x85]+$', '', 'g'))"
    features = " UNION ALL ".join(f"SELECT {group} AS g, '{f}' AS feature, CAST({f} AS DOUBLE) AS x, CAST(churned AS DOUBLE) AS y FROM accounts"
                                  for f in CHURN_FEATURES)
    return f"""
WITH l AS ({features}),
s AS (SELECT g AS customer_type, feature, x, y FROM l WHERE g IS NOT NULL UNION ALL SELECT NULL, feature, x, y FROM l),
k AS (SELECT DISTINCT customer_type, feature FROM s),
v AS (SELECT * FROM s WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
r AS (SELECT *, rank() OVER (PARTITION BY customer_type, feature ORDER BY x)
                + (count(*) OVER (PARTITION BY customer_type, feature, x) - 1) / 2.0 AS rx,
             rank() OVER (PARTITION BY customer_type, feature ORDER BY y)
                + (count(*) OVER (PARTITION BY customer_type, feature, y) - 1) / 2.0 AS ry FROM v),
c AS (SELECT customer_type, feature, count(*) AS n, {_duck_corr('x', 'y')} AS pearson, {_duck_corr('rx', 'ry')} AS spearman
      FROM r GROUP BY 1, 2)
SELECT k.customer_type, k.feature, coalesce(n, 0) AS n, pearson, spearman
FROM k LEFT JOIN c ON k.feature = c.feature AND k.customer_type IS NOT DISTINCT FROM c.customer_type
"""


TARGET_CORRELATIONS_SQL = _target_sql()


def _correlation_sql() -> str:
    parts = []
    for a, b in _pairs(CRM_NUMERIC):
        parts.append(f"""
  SELECT '{a}' AS col_a, '{b}' AS col_b, x, y,
         rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM accounts) t
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)""")
    union = " UNION ALL".join(parts)
    return f"""
WITH l AS ({union}),
c AS (SELECT col_a, col_b, count(*) AS n, {_duck_corr('x', 'y')} AS pearson, {_duck_corr('rx', 'ry')} AS spearman
      FROM l GROUP BY 1, 2)
SELECT col_a, col_b, n, pearson, spearman, coalesce(abs(pearson) > 0.7, false) AS strong FROM c
"""


CORRELATION_JOB_SQL = _correlation_sql()


def drop_redundant_features(df: DataFrame, columns: list[str] = CRM_NUMERIC, threshold: float = 0.7) -> DataFrame:
    """Drop the later column of each strongly correlated pair, then recompute the matrix.

    Columns are visited in ``columns`` order (the keep order); a column is
    dropped when it is strongly correlated with a column that is kept.
    Returns the recomputed long-form matrix of the kept columns.
    """
    # The decision needs only Pearson coefficients: one aggregate pass over the rows.
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    pairs = _pairs(columns)
    r = clean.agg(*[_pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs]).first()
    strong = {(a, b) for a, b in pairs if r[f"{a}|{b}"] is not None and abs(r[f"{a}|{b}"]) > threshold}
    kept: list[str] = []
    for c in columns:
        if not any((k, c) in strong or (c, k) in strong for k in kept):
            kept.append(c)
    if len(kept) < 2:
        return correlation_pairs(df, columns).limit(0)
    return correlation_pairs(df, kept)


# --------------------------------------------------------------------------- distributions
def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    casted = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    return casted.unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())


def distribution_stats(df: DataFrame, columns: list[str] = DISTRIBUTION_COLUMNS) -> DataFrame:
    """Descriptive statistics, exact percentiles and population shape per column."""
    long = _long_values(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.stddev_pop("value").alias("_sdp"),
        F.skewness("value").alias("_skew"), F.kurtosis("value").alias("_kurt"))
    pcts = percentile_columns(long, "value", PERCENTILES, by=["column_name"])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    j = F.broadcast(names).join(moments, "column_name", "left").join(pcts, "column_name", "left")
    degenerate = F.coalesce(F.col("_sdp"), F.lit(0.0)) == 0
    skew = F.when(degenerate, F.lit(None)).otherwise(F.col("_skew"))
    kurt = F.when(degenerate, F.lit(None)).otherwise(F.col("_kurt"))
    return j.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std",
                    "min", "max", *PERCENTILES.keys(), skew.alias("skewness"), kurt.alias("kurtosis"),
                    (F.abs(skew) > 1).alias("is_skewed"), (kurt > 3).alias("heavy_tailed"))


def _distribution_sql() -> str:
    parts = []
    for c in DISTRIBUTION_COLUMNS:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        pct = ", ".join(f"quantile_cont(v, {p}) AS {k}" for k, p in PERCENTILES.items())
        parts.append(f"""
  SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
         {pct},
         CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN NULL
              ELSE avg(power(v - m, 3)) / power(stddev_pop(v), 3) END AS skewness,
         CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN NULL ELSE kurtosis_pop(v) END AS kurtosis
  FROM (SELECT {v} AS v, avg({v}) OVER () AS m FROM accounts) t""")
    union = " UNION ALL".join(parts)
    return f"WITH d AS ({union}) SELECT *, abs(skewness) > 1 AS is_skewed, kurtosis > 3 AS heavy_tailed FROM d"


DISTRIBUTION_JOB_SQL = _distribution_sql()


def histogram(df: DataFrame, column: str = "lifetime_value", bins: int = 50) -> DataFrame:
    """Equal-width bins over non-null values, the last bin closed; empty bins count 0."""
    values = df.select(nan_to_null(F.col(column).cast("double")).alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(stats)
    grid = grid.withColumn("low", F.col("_lo") + (F.col("bin") - 1) * width).withColumn(
        "high", F.col("_lo") + F.col("bin") * width)
    # Bin by arithmetic, then correct by one where floating rounding put a value
    # across the boundary as stated by the low/high columns.
    v = values.crossJoin(F.broadcast(stats))
    w = width
    guess = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - F.col("_lo")) / w) + 1, F.lit(bins)))
    v = v.withColumn("_b", guess.cast("int"))
    lo_b = F.col("_lo") + (F.col("_b") - 1) * w
    hi_b = F.col("_lo") + F.col("_b") * w
    v = v.withColumn("_b", F.when((w > 0) & (F.col("v") < lo_b) & (F.col("_b") > 1), F.col("_b") - 1)
                     .when((w > 0) & (F.col("v") >= hi_b) & (F.col("_b") < bins), F.col("_b") + 1)
                     .otherwise(F.col("_b")))
    counts = v.groupBy(F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    out = grid.join(counts, "bin", "left").where(F.col("_lo").isNotNull())
    return out.select("bin", "low", "high", F.coalesce("_n", F.lit(0)).cast("bigint").alias("count"))


HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(lifetime_value AS DOUBLE) AS v FROM accounts WHERE lifetime_value IS NOT NULL AND NOT isnan(lifetime_value)),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM v),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS low, lo + i * w AS high, w, hi FROM s, range(1, 51) t(i)
      WHERE lo IS NOT NULL)
SELECT g.bin, g.low, g.high,
       (SELECT count(*) FROM v WHERE (g.w = 0 AND g.bin = 1)
            OR (g.w > 0 AND v.v >= g.low AND (v.v < g.high OR (g.bin = 50 AND v.v <= g.hi)))) AS count
FROM g
"""


MOMENTS = 16  # terms of the series for a box of values; the rest is below 1e-13


def kernel_sums(centres: np.ndarray, moments: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Sum of Gaussian kernels at each grid point for boxes of values, all in bandwidths.

    A kernel around a value near a centre is a series in their distance, with Hermite polynomials as
    terms. So a box needs only the sums of the powers of these distances (`moments`), not its values.
    """
    away = np.clip(grid[None, :] - centres[:, None], -40, 40)  # beyond that, a kernel is 0
    before, term, found = np.zeros_like(away), np.exp(-0.5 * away * away), np.zeros(len(grid))
    for k in range(moments.shape[1]):
        found += moments[:, k] / math.factorial(k) @ term
        before, term = term, away * term - k * before
    return found


def density_estimate(df: DataFrame, column: str = "lifetime_value", points: int = 1000) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott's bandwidth ``s * n^(-1/5)``.

    Values are first summed up in boxes half a bandwidth wide, so the cost of the kernels grows with the
    number of boxes and not with that of the rows. Only four scalars (n, s, min, max) are read on the
    driver to lay out the grid.
    """
    values = df.select(nan_to_null(F.col(column).cast("double")).alias("v")).where(F.col("v").isNotNull())
    st = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                    F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "point int, x double, density double"
    if st["n"] < 2 or not st["s"]:
        return df.sparkSession.createDataFrame([], schema)
    n, s, lo, hi = int(st["n"]), float(st["s"]), float(st["lo"]), float(st["hi"])
    h, start, step = s * n ** (-0.2), lo - (hi - lo) / 2, 2 * (hi - lo) / (points - 1)
    grid = (start - lo + step * np.arange(points)) / h
    place = (F.col("v") - lo) / h
    placed = values.select(place.alias("place"), F.floor(place * 2).alias("box"))
    near = F.col("place") - (F.col("box") + 0.5) / 2
    boxes = placed.groupBy("box").agg(*[F.sum(F.pow(near, F.lit(k))).alias(f"m{k}") for k in range(MOMENTS)])

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(points)
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.iloc[i:i + 1024].to_numpy(dtype=float)
                found += kernel_sums((part[:, 0] + 0.5) / 2, part[:, 1:], grid)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32), "kernels": found})

    sums = boxes.mapInPandas(partial_sums, "point int, kernels double").groupBy("point").agg(F.sum("kernels").alias("kernels"))
    return sums.select("point", (start + (F.col("point") - 1) * step).alias("x"),
                       (F.col("kernels") / (n * h * math.sqrt(2 * math.pi))).alias("density"))


DENSITY_ESTIMATE_SQL = """
WITH v AS (SELECT CAST(lifetime_value AS DOUBLE) AS v FROM accounts WHERE lifetime_value IS NOT NULL AND NOT isnan(lifetime_value)),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT sd * pow(n, -0.2) AS h, lo - (hi - lo) / 2 AS g0, (2 * (hi - lo)) / 999.0 AS step, n FROM s
      WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, g0 + (i - 1) * step AS x, h, n FROM p, range(1, 1001) t(i))
SELECT point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h
"""


def iqr_bounds(df: DataFrame, column: str, factor: float = 1.5) -> DataFrame:
    """One row: Q1, Q3 and the lower and upper IQR bounds of ``column``."""
    values = df.select(nan_to_null(F.col(column).cast("double")).alias("v"))
    q = percentile_columns(values, "v", {"_q1": 0.25, "_q3": 0.75})
    iqr = F.col("_q3") - F.col("_q1")
    return q.select("_q1", "_q3", (F.col("_q1") - factor * iqr).alias("lower_bound"),
                    (F.col("_q3") + factor * iqr).alias("upper_bound"))


def value_tail_comparison(df: DataFrame, column: str = "lifetime_value") -> DataFrame:
    """Count, mean and median of values above Q3 and below Q1."""
    values = df.select(nan_to_null(F.col(column).cast("double")).alias("v")).where(F.col("v").isNotNull())
    # As literals, the quartiles are found once and filter the scans of the tails.
    low, high = iqr_bounds(df, column).select("_q1", "_q3").first() or (None, None)
    tagged = values.withColumn("tail", F.when(F.col("v") > F.lit(high), "upper").when(F.col("v") < F.lit(low), "lower"))
    tails = tagged.where(F.col("tail").isNotNull())
    agg = tails.groupBy("tail").agg(F.count(F.lit(1)).alias("values"), F.avg("v").alias("mean"))
    med = exact_percentiles(tails, "v", [0.5], by=["tail"]).select("tail", F.col("value").alias("median"))
    names = df.sparkSession.createDataFrame([("upper",), ("lower",)], "tail string")
    return (F.broadcast(names).join(agg, "tail", "left").join(med, "tail", "left")
            .select("tail", F.coalesce("values", F.lit(0)).cast("bigint").alias("values"), "mean", "median"))


VALUE_TAIL_COMPARISON_SQL = """
WITH v AS (SELECT CAST(lifetime_value AS DOUBLE) AS v FROM accounts WHERE lifetime_value IS NOT NULL AND NOT isnan(lifetime_value)),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v),
t AS (SELECT CASE WHEN v > q3 THEN 'upper' WHEN v < q1 THEN 'lower' END AS tail, v FROM v, q)
SELECT n.tail, count(t.v) AS values, avg(t.v) AS mean, quantile_cont(t.v, 0.5) AS median
FROM (SELECT 'upper' AS tail UNION ALL SELECT 'lower') n LEFT JOIN t ON t.tail = n.tail GROUP BY n.tail
"""


# --------------------------------------------------------------------------- scaling and outliers
def normalize_amounts(orders: DataFrame, column: str = "order_amount", id_col: str = "order_id") -> DataFrame:
    """Min-max scaling, signed z-score (population deviation) and descending average rank."""
    rows = orders.select(id_col, nan_to_null(F.col(column)).alias(column))
    stats = rows.agg(F.min(column).alias("_min"), F.max(column).alias("_max"), F.avg(column).alias("_mu"),
                     F.stddev_pop(column).alias("_sd"))
    ranked = average_rank(rows, column, "amount_rank", descending=True)
    j = attach_stats(ranked, stats)
    x = F.col(column)
    minmax = F.when(F.col("_max") == F.col("_min"), F.lit(None)).otherwise(
        (x - F.col("_min")) / (F.col("_max") - F.col("_min")))
    z = F.when(F.col("_sd") == 0, F.lit(None)).otherwise((x - F.col("_mu")) / F.col("_sd"))
    return j.select(id_col, column, minmax.alias("minmax"), z.alias("zscore"), "amount_rank")


NORMALIZATION_JOB_SQL = """
WITH s AS (SELECT min(order_amount) AS mn, max(order_amount) AS mx, avg(order_amount) AS mu,
                  stddev_pop(order_amount) AS sd FROM order_headers),
c AS (SELECT order_amount, count(*) AS n FROM order_headers WHERE order_amount IS NOT NULL GROUP BY 1),
p AS (SELECT order_amount, sum(n) OVER (ORDER BY order_amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS before, n FROM c)
SELECT o.order_id, o.order_amount,
       CASE WHEN s.mx = s.mn THEN NULL ELSE (o.order_amount - s.mn) / (s.mx - s.mn) END AS minmax,
       CASE WHEN s.sd = 0 THEN NULL ELSE (o.order_amount - s.mu) / s.sd END AS zscore,
       p.before + 1 + (p.n - 1) / 2.0 AS amount_rank
FROM order_headers o CROSS JOIN s LEFT JOIN p ON o.order_amount = p.order_amount
"""


def zscore_outliers(orders: DataFrame, column: str = "order_amount", id_col: str = "order_id",
                    threshold: float = 3.0) -> DataFrame:
    rows = orders.select(id_col, nan_to_null(F.col(column)).alias(column))
    stats = rows.agg(F.avg(column).alias("_mu"), F.stddev_pop(column).alias("_sd"))
    j = attach_stats(rows, stats)
    z = F.when(F.col("_sd") == 0, F.lit(None)).otherwise(F.abs(F.col(column) - F.col("_mu")) / F.col("_sd"))
    return j.select(id_col, column, z.alias("z")).withColumn("is_outlier", F.coalesce(F.col("z") > threshold, F.lit(False)))


ZSCORE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(order_amount) AS mu, stddev_pop(order_amount) AS sd FROM order_headers)
SELECT order_id, order_amount, CASE WHEN sd = 0 THEN NULL ELSE abs(order_amount - mu) / sd END AS z,
       coalesce(CASE WHEN sd = 0 THEN NULL ELSE abs(order_amount - mu) / sd END > 3, false) AS is_outlier
FROM order_headers, s
"""


def flag_outliers(accounts: DataFrame, column: str = "lifetime_value", z_limit: float = 3.0) -> DataFrame:
    """IQR flag, population z flag and their OR per CRM row."""
    b = iqr_bounds(accounts, column).select("lower_bound", "upper_bound")
    v = nan_to_null(F.col(column).cast("double"))
    stats = accounts.agg(F.avg(v).alias("_mu"), F.stddev_pop(v).alias("_sd"))
    j = accounts.select("customer_id", "updated_at", F.col(column).alias(column)).crossJoin(F.broadcast(b)).crossJoin(
        F.broadcast(stats))
    x = nan_to_null(F.col(column))
    iqr = F.coalesce((x < F.col("lower_bound")) | (x > F.col("upper_bound")), F.lit(False))
    z = F.coalesce(F.when(F.col("_sd") > 0, F.abs(x - F.col("_mu")) / F.col("_sd")) > z_limit, F.lit(False))
    return j.select("customer_id", "updated_at", column, iqr.alias("is_outlier_iqr"), z.alias("is_outlier_z"),
                    (iqr | z).cast("int").alias("is_outlier"))


FLAG_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(lifetime_value, 0.25) AS q1, quantile_cont(lifetime_value, 0.75) AS q3,
                  avg(lifetime_value) AS mu, stddev_pop(lifetime_value) AS sd FROM accounts),
f AS (SELECT customer_id, updated_at, lifetime_value,
             coalesce(lifetime_value < q1 - 1.5 * (q3 - q1) OR lifetime_value > q3 + 1.5 * (q3 - q1), false) AS is_outlier_iqr,
             coalesce(CASE WHEN sd > 0 THEN abs(lifetime_value - mu) / sd END > 3, false) AS is_outlier_z
      FROM accounts, q)
SELECT *, CAST(is_outlier_iqr OR is_outlier_z AS INTEGER) AS is_outlier FROM f
"""


def clip_keep_null(x: Column, lo: Column, hi: Column) -> Column:
    """Clip to [lo, hi]; a null value stays null (``greatest`` alone would return the bound)."""
    return F.when(x.isNull(), F.lit(None)).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def outlier_treatment(accounts: DataFrame, cap_column: str = "lifetime_value", remove_column: str = "age",
                      run_date=None) -> tuple[DataFrame, DataFrame]:
    """Cap one column at its IQR bounds and drop rows outlying on another; returns (treated, log)."""
    q = column_quantiles(accounts, [cap_column, remove_column], {"q1": 0.25, "q3": 0.75})

    def bounds(c: str, lo: str, hi: str) -> list[Column]:
        iqr = F.col(f"q3_{c}") - F.col(f"q1_{c}")
        return [(F.col(f"q1_{c}") - 1.5 * iqr).alias(lo), (F.col(f"q3_{c}") + 1.5 * iqr).alias(hi)]

    both = q.select(*bounds(cap_column, "_cl", "_cu"), *bounds(remove_column, "_rl", "_ru"))
    j = accounts.crossJoin(F.broadcast(both))
    cap_x = nan_to_null(F.col(cap_column).cast("double"))
    rem_x = F.col(remove_column).cast("double")
    cap_out = (cap_x < F.col("_cl")) | (cap_x > F.col("_cu"))
    rem_out = (rem_x < F.col("_rl")) | (rem_x > F.col("_ru"))
    treated = (j.withColumn(f"{cap_column}_capped", clip_keep_null(cap_x, F.col("_cl"), F.col("_cu")))
               .where(~F.coalesce(rem_out, F.lit(False))).drop("_cl", "_cu", "_rl", "_ru"))
    counts = j.agg(F.count_if(F.coalesce(cap_out, F.lit(False))).alias("_cap_n"),
                   F.count_if(F.coalesce(rem_out, F.lit(False))).alias("_rem_n"))
    day = F.to_date(F.lit(str(run_date))) if run_date is not None else F.current_date()
    def entry(name: str, action: str, lo: str, hi: str, n: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit("IQR").alias("method"), F.lit(action).alias("action"),
                        F.col(lo).alias("lower_bound"), F.col(hi).alias("upper_bound"),
                        F.col(n).alias("affected_rows"))

    log =(both.crossJoin(counts).select(F.explode(F.array(
        entry(cap_column, "cap", "_cl", "_cu", "_cap_n"), entry(remove_column, "remove", "_rl", "_ru", "_rem_n"),
    )).alias("l")).select("l.*").withColumn("run_date", day))
    return treated, log


OUTLIER_JOB_SQL = """
WITH b AS (SELECT quantile_cont(lifetime_value, 0.25) AS l1, quantile_cont(lifetime_value, 0.75) AS l3,
                  quantile_cont(CAST(age AS DOUBLE), 0.25) AS a1, quantile_cont(CAST(age AS DOUBLE), 0.75) AS a3 FROM accounts),
k AS (SELECT l1 - 1.5 * (l3 - l1) AS cl, l3 + 1.5 * (l3 - l1) AS cu, a1 - 1.5 * (a3 - a1) AS rl, a3 + 1.5 * (a3 - a1) AS ru FROM b)
SELECT 'lifetime_value' AS column_name, 'IQR' AS method, 'cap' AS action, cl AS lower_bound, cu AS upper_bound,
       (SELECT count(*) FROM accounts WHERE lifetime_value < cl OR lifetime_value > cu) AS affected_rows,
       DATE '2025-01-01' AS run_date FROM k
UNION ALL
SELECT 'age', 'IQR', 'remove', rl, ru, (SELECT count(*) FROM accounts WHERE age < rl OR age > ru), DATE '2025-01-01' FROM k
"""


# --------------------------------------------------------------------------- approximate aggregates
def approx_amount_percentiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per trimmed segment, approximate p25/p50/p75/p99 (rank error about 1/accuracy of the count)."""
    rows = purchases.select(strip_ws("customer_type").alias("segment"), nan_to_null("amount").alias("amount")).where(
        F.col("amount").isNotNull())
    p = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = rows.groupBy("segment").agg(p.alias("_p"))
    return agg.select("segment", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def approx_monthly_active_users(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per calendar month."""
    rows = purchases.where(is_paid("payment_status") & F.col("customer_id").isNotNull()
                           & F.col("transaction_date").isNotNull())
    return rows.groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_users"))


# --------------------------------------------------------------------------- table bindings
def run_customer_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_features(t.accounts, t.order_headers)


def run_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rfm_scores(customer_features(t.accounts, t.order_headers))


def run_spend_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spend_quartiles(customer_features(t.accounts, t.order_headers))


def run_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_pairs(Tables(spark, tables_dir).accounts)


def run_drop_redundant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_redundant_features(Tables(spark, tables_dir).accounts)


def run_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution_stats(Tables(spark, tables_dir).accounts)


def run_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(Tables(spark, tables_dir).accounts)


def run_density_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density_estimate(Tables(spark, tables_dir).accounts)


def run_value_tail_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_tail_comparison(Tables(spark, tables_dir).accounts)


def run_normalization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_amounts(Tables(spark, tables_dir).order_headers)


def run_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zscore_outliers(Tables(spark, tables_dir).order_headers)


def run_flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_outliers(Tables(spark, tables_dir).accounts)


def run_outlier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = outlier_treatment(Tables(spark, tables_dir).accounts, run_date="2025-01-01")
    return log


def run_approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_percentiles(Tables(spark, tables_dir).purchases)


def run_approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_active_users(Tables(spark, tables_dir).purchases)


def run_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_correlations(Tables(spark, tables_dir).accounts)
