"""Profiling, row rules, deduplication and repair of missing values.

Wide profiles are computed in long form: one unpivot, then grouped counts.
Top values per column use a two-stage top-k (per shuffle partition, then per
column over at most k rows from each partition), so a high-cardinality column
such as a transaction id never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import col, nan_to_null, null_cell_count
from kpiforge.functions.distributed import attach_stats, column_quantiles, join_null_safe, percentile_columns
from kpiforge.sources.tables import Tables


def _is_missing(name: str, dtype: str) -> Column:
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if dtype in ("double", "float") else c.isNull()


def top_values(df: DataFrame, columns: list[str], k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Per column: the k most frequent non-null values (ties by value) and the distinct count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]))
        .alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value")]
    local = counts.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("column_name", "_pid").orderBy(*order)))
    candidates = local.where(F.col("_rn") <= k).drop("_pid", "_rn")
    top = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).where(
        F.col("rank") <= k)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    return top, distinct


def profile_report(df: DataFrame, numeric: list[str] | None = None, ignore_for_duplicates: list[str] = ("customer_id",),
                   k: int = 5, texts: bool = True) -> DataFrame:
    """Long-form profile: (column_name, stat, label, value); without ``texts``, no text values are counted."""
    dtypes = dict(df.dtypes)
    columns = df.columns
    numeric = ["amount"] if numeric is None else numeric
    strings = [c for c in columns if texts and dtypes[c] == "string"]

    nulls = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(_is_missing(c, dtypes[c])).alias(c) for c in columns])
    null_long = nulls.unpivot(["_rows"], columns, "column_name", "_n")
    null_rows = null_long.select("column_name", F.explode(F.array(
        F.struct(F.lit("null_count").alias("stat"), F.col("_n").cast("double").alias("value")),
        F.struct(F.lit("null_pct").alias("stat"),
                 F.round(F.try_divide(F.col("_n") * 100.0, F.col("_rows")), 2).cast("double").alias("value")))).alias("s")
    ).select("column_name", "s.stat", F.lit(None).cast("string").alias("label"), "s.value")

    parts = [null_rows]
    for c in numeric:
        v = nan_to_null(F.col(c).cast("double"))
        vals = df.select(v.alias("v"))
        m = vals.agg(F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
                     F.stddev_samp("v").alias("std"))
        med = percentile_columns(vals, "v", {"median": 0.5})
        stats = m.crossJoin(med)
        names = ["min", "max", "mean", "median", "std"]
        parts.append(stats.select(*[F.round(F.col(n), 2).alias(n) for n in names])
                     .unpivot([], names, "stat", "value")
                     .select(F.lit(c).alias("column_name"), "stat", F.lit(None).cast("string").alias("label"), "value"))

    if strings:
        top, distinct = top_values(df, strings, k)
        parts.append(distinct.select("column_name", F.lit("distinct").alias("stat"),
                                     F.lit(None).cast("string").alias("label"), F.col("distinct").cast("double").alias("value")))
        parts.append(top.select("column_name", F.concat(F.lit("top_"), F.col("rank").cast("string")).alias("stat"),
                                F.col("value").alias("label"), F.col("n").cast("double").alias("value")))

    others = [c for c in columns if c not in ignore_for_duplicates]
    distinct_rows = df.select(*[F.col(f"`{c}`") for c in others]).distinct().agg(F.count(F.lit(1)).alias("_d"))
    table = nulls.select("_rows").crossJoin(distinct_rows).select(
        F.col("_rows").cast("double").alias("records"), F.lit(float(len(columns))).alias("columns"),
        (F.col("_rows") - F.col("_d")).cast("double").alias("duplicate_rows"),
        F.round(F.try_divide((F.col("_rows") - F.col("_d")) * 100.0, F.col("_rows")), 2).alias("duplicate_pct"))
    parts.append(table.unpivot([], ["records", "columns", "duplicate_rows", "duplicate_pct"], "stat", "value").select(
        F.lit("*").alias("column_name"), "stat", F.lit(None).cast("string").alias("label"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PURCHASE_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "amount", "customer_type", "product",
                    "product_id", "payment_status", "payment_method", "region", "device_type", "error_message",
                    "ingested_at"]
PURCHASE_STRINGS = ["transaction_id", "customer_type", "product", "payment_status", "payment_method", "region",
                    "device_type", "error_message"]


def _profile_sql() -> str:
    miss = {c: (f"({c} IS NULL OR isnan({c}))" if c == "amount" else f"{c} IS NULL") for c in PURCHASE_COLUMNS}
    null_parts = []
    for c in PURCHASE_COLUMNS:
        null_parts.append(f"SELECT '{c}' AS column_name, 'null_count' AS stat, NULL AS label, "
                          f"CAST(count(*) FILTER (WHERE {miss[c]}) AS DOUBLE) AS value FROM purchases")
        null_parts.append(f"SELECT '{c}', 'null_pct', NULL, round(100.0 * count(*) FILTER (WHERE {miss[c]}) / count(*), 2) "
                          f"FROM purchases")
    amt = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
    num = [f"SELECT 'amount', '{s}', NULL, round({f}({amt}), 2) FROM purchases"
           for s, f in [("min", "min"), ("max", "max"), ("mean", "avg"), ("std", "stddev_samp")]]
    num.append(f"SELECT 'amount', 'median', NULL, round(quantile_cont({amt}, 0.5), 2) FROM purchases")
    longs = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM purchases"
                               for c in PURCHASE_STRINGS)
    others = ", ".join(c for c in PURCHASE_COLUMNS if c != "customer_id")
    return f"""
WITH l AS ({longs}),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c),
t AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT {others} FROM purchases)) AS d FROM purchases)
{' UNION ALL '.join(null_parts)}
UNION ALL {' UNION ALL '.join(num)}
UNION ALL SELECT column_name, 'distinct', NULL, CAST(count(*) AS DOUBLE) FROM c GROUP BY column_name
UNION ALL SELECT column_name, 'top_' || CAST(rk AS VARCHAR), value, CAST(n AS DOUBLE) FROM r WHERE rk <= 5
UNION ALL SELECT '*', 'records', NULL, CAST(n AS DOUBLE) FROM t
UNION ALL SELECT '*', 'columns', NULL, 13.0 FROM t
UNION ALL SELECT '*', 'duplicate_rows', NULL, CAST(n - d AS DOUBLE) FROM t
UNION ALL SELECT '*', 'duplicate_pct', NULL, round(100.0 * (n - d) / n, 2) FROM t
"""


PROFILE_REPORT_JOB_SQL = _profile_sql()


def quality_issues(profile: DataFrame, df: DataFrame, null_limit: float = 30.0, duplicate_limit: float = 5.0,
                   amount_like: str = "amount") -> DataFrame:
    """HIGH for many nulls or duplicates; MEDIUM for negative values in amount-like columns."""
    nulls = profile.where((F.col("stat") == "null_pct") & (F.col("value") > null_limit)).select(
        "column_name", F.lit("nulls").alias("kind"), F.lit("HIGH").alias("severity"), "value")
    dups = profile.where((F.col("column_name") == "*") & (F.col("stat") == "duplicate_pct")
                         & (F.col("value") > duplicate_limit)).select(
        "column_name", F.lit("duplicates").alias("kind"), F.lit("HIGH").alias("severity"), "value")
    dtypes = dict(df.dtypes)
    numeric = [c for c in df.columns if amount_like in c.lower()
               and (dtypes[c] in ("double", "float", "int", "bigint") or dtypes[c].startswith("decimal"))]
    out = nulls.unionByName(dups)
    if numeric:
        neg = df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in numeric]).unpivot([], numeric, "column_name", "_n")
        out = out.unionByName(neg.where(F.col("_n") > 0).select(
            "column_name", F.lit("negative").alias("kind"), F.lit("MEDIUM").alias("severity"),
            F.col("_n").cast("double").alias("value")))
    return out


QUALITY_ISSUES_SQL = f"""
WITH p AS ({PROFILE_REPORT_JOB_SQL})
SELECT column_name, 'nulls' AS kind, 'HIGH' AS severity, value FROM p WHERE stat = 'null_pct' AND value > 30
UNION ALL SELECT column_name, 'duplicates', 'HIGH', value FROM p WHERE column_name = '*' AND stat = 'duplicate_pct' AND value > 5
UNION ALL SELECT 'amount', 'negative', 'MEDIUM', CAST(count(*) AS DOUBLE) FROM purchases WHERE amount < 0 HAVING count(*) > 0
"""


# --------------------------------------------------------------------------- row rules
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else null."""
    return F.when(col(c).rlike(ISO_DATE), F.try_to_date(col(c), "yyyy-MM-dd"))


def crm_rules(run_date) -> dict[str, Column]:
    """Row rules on CRM records; a null or unparsable value fails."""
    birth = iso_date("birth_date")
    start, end = iso_date("contract_start"), iso_date("contract_end")
    day = F.to_date(F.lit(str(run_date)))
    rules = {
        "age_valid": F.col("age").between(0, 150),
        "birth_date_valid": birth.between(F.to_date(F.lit("1920-01-01")), day),
        "customer_id_present": F.col("customer_id").isNotNull(),
        "email_present": F.col("email").isNotNull(),
        "email_format": F.col("email").contains("@"),
        "phone_format": F.col("phone").rlike(r"^[0-9]{10}\z"),
        "contract_dates_valid": end >= start,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def apply_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add one boolean column per rule and ``passes_all_checks``."""
    out = df
    for name, rule in rules.items():
        out = out.withColumn(name, rule)
    every = None
    for name in rules:
        every = F.col(name) if every is None else (every & F.col(name))
    return out.withColumn("passes_all_checks", every)


def rule_report(flagged: DataFrame, rule_names: list[str]) -> DataFrame:
    """Passed, failed and success % per rule and for all rules together."""
    names = rule_names + ["all_rules"]
    cols = {**{n: F.col(n) for n in rule_names}, "all_rules": F.col("passes_all_checks")}
    agg = flagged.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(n) for n, c in cols.items()])
    long = agg.unpivot(["_rows"], names, "rule", "passed")
    return long.select("rule", "passed", (F.col("_rows") - F.col("passed")).alias("failed"),
                       F.coalesce(F.round(F.try_divide(F.col("passed") * 100.0, F.col("_rows")), 2), F.lit(0.0))
                       .alias("success_pct"))


def validate_crm(accounts: DataFrame, run_date="2025-01-01") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (clean rows, quarantined rows with rule flags, report)."""
    rules = crm_rules(run_date)
    flagged = apply_rules(accounts, rules)
    clean = flagged.where(F.col("passes_all_checks")).select(*accounts.columns)
    quarantine = flagged.where(~F.col("passes_all_checks"))
    return clean, quarantine, rule_report(flagged, list(rules))


def _duck_iso(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


VALIDATION_RULES_JOB_SQL = f"""
WITH f AS (SELECT
  coalesce(age BETWEEN 0 AND 150, false) AS age_valid,
  coalesce({_duck_iso('birth_date')} BETWEEN DATE '1920-01-01' AND DATE '2025-01-01', false) AS birth_date_valid,
  customer_id IS NOT NULL AS customer_id_present, email IS NOT NULL AS email_present,
  coalesce(contains(email, '@'), false) AS email_format,
  coalesce(regexp_full_match(phone, '[0-9]{{10}}'), false) AS phone_format,
  coalesce({_duck_iso('contract_end')} >= {_duck_iso('contract_start')}, false) AS contract_dates_valid
  FROM accounts),
g AS (SELECT *, age_valid AND birth_date_valid AND customer_id_present AND email_present AND email_format
               AND phone_format AND contract_dates_valid AS all_rules FROM f),
u AS (UNPIVOT g ON age_valid, birth_date_valid, customer_id_present, email_present, email_format, phone_format,
      contract_dates_valid, all_rules INTO NAME rule VALUE ok)
SELECT rule, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(round(100.0 * count(*) FILTER (WHERE ok) / count(*), 2), 0.0) AS success_pct
FROM u GROUP BY rule
"""


# --------------------------------------------------------------------------- duplicates
def _nulls(df: DataFrame) -> Column:
    return null_cell_count(df.columns, dict(df.dtypes))


def label_duplicates(purchases: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per distinct feed row with its copy count, null cells and rank within its key.

    Two shuffles in all: identical rows collapse in a map-side combined
    aggregate, then each key's few distinct rows are ranked (fewest nulls,
    latest ingested_at, greatest payment_status).  Everything the
    deduplication writes is derived from this one table.
    """
    cols = purchases.columns
    copies = purchases.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.withColumn("_nulls", _nulls(copies.select(*cols)))
    # The winner per key comes from a partial-aggregating max_by, so a key with
    # very many versions is combined map-side instead of windowed in one task.
    # Remaining ties are broken by the other columns (greatest first).
    rest = [F.col(f"`{c}`") for c in cols if c not in (key, "ingested_at", "payment_status")]
    order = F.struct(-F.col("_nulls"), F.col("ingested_at"), F.col("payment_status"), *rest)
    winners = (copies.groupBy(key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), order).alias("_w"))
               .select("_w.*").withColumn("_winner", F.lit(True)))
    labelled = join_null_safe(copies, winners, cols, "left")
    return labelled.withColumn("_rank", F.when(F.coalesce(F.col("_winner"), F.lit(False)), F.lit(1)).otherwise(
        F.lit(2))).drop("_winner")


def dedup_feed(purchases: DataFrame, labelled: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Drop exact copies, then keep one row per transaction id.

    Returns (deduplicated rows, removed rows with a reason, one-row summary).
    The kept row has the fewest null cells, then the latest ingested_at, then
    the greatest payment_status.  ``labelled`` may be a stored copy of
    :func:`label_duplicates` so that the three outputs share one computation.
    """
    cols = purchases.columns
    labelled = labelled if labelled is not None else label_duplicates(purchases)
    first = F.col("_rank") == 1
    kept = labelled.where(first).select(*cols)
    reasons = F.concat(F.array_repeat(F.lit("exact_duplicate"), (F.col("_copies") - 1).cast("int")),
                       F.when(first, F.array().cast("array<string>")).otherwise(F.array(F.lit("key_duplicate"))))
    removed = labelled.select(*cols, F.explode(reasons).alias("reason"))
    totals = labelled.agg(
        F.sum("_copies").alias("rows_before"), F.count_if(first).alias("rows_after"),
        F.sum(F.col("_nulls") * F.col("_copies")).alias("null_cells_before"),
        F.sum(F.when(first, F.col("_nulls"))).alias("null_cells_after"))
    summary = totals.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        F.round(F.try_divide((F.col("rows_before") - F.col("rows_after")) * 100.0, F.col("rows_before")), 2)
        .alias("removal_pct"),
        F.lit(len(cols)).alias("columns"), F.coalesce("null_cells_before", F.lit(0)).cast("bigint").alias("null_cells_before"),
        F.coalesce("null_cells_after", F.lit(0)).cast("bigint").alias("null_cells_after"))
    return kept, removed, summary


def _duck_null_cells() -> str:
    return " + ".join((f"CAST(({c} IS NULL OR isnan({c})) AS BIGINT)" if c == "amount" else f"CAST({c} IS NULL AS BIGINT)")
                      for c in PURCHASE_COLUMNS)


DEDUP_JOB_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchases),
k AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_duck_null_cells()}, ingested_at DESC,
                                   payment_status DESC NULLS LAST) AS rn FROM d),
kept AS (SELECT * EXCLUDE (rn) FROM k WHERE rn = 1)
SELECT (SELECT count(*) FROM purchases) AS rows_before, (SELECT count(*) FROM kept) AS rows_after,
       (SELECT count(*) FROM purchases) - (SELECT count(*) FROM kept) AS rows_removed,
       round(100.0 * ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM kept)) / (SELECT count(*) FROM purchases), 2) AS removal_pct,
       13 AS columns,
       (SELECT sum({_duck_null_cells()}) FROM purchases) AS null_cells_before,
       (SELECT sum({_duck_null_cells()}) FROM kept) AS null_cells_after
"""


def find_key_duplicates(purchases: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Every row whose key occurs more than once, with the key's rows and the row's exact copies."""
    cols = purchases.columns
    # Grouped counts joined back (not windows), so neither a hot key nor a
    # large group of identical rows is gathered into one task.
    per_key = purchases.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = purchases.join(per_key, key)
    exact = rows.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("exact_copies"))
    out = join_null_safe(rows, exact, cols, "inner")
    return out.select(key, "ingested_at", "payment_status", "copies", "exact_copies")


FIND_KEY_DUPLICATES_SQL = f"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies,
                  count(*) OVER (PARTITION BY {', '.join(PURCHASE_COLUMNS)}) AS exact_copies FROM purchases)
SELECT transaction_id, ingested_at, payment_status, copies, exact_copies FROM c WHERE copies > 1
"""


# --------------------------------------------------------------------------- missing values
def mode_value(df: DataFrame, column: str) -> DataFrame:
    """One row: the most frequent non-null value; the smallest wins a tie."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(f"_mode_{column}"))


def impute(accounts: DataFrame, critical: list[str] = ("customer_id", "email"),
           median_cols: list[str] = ("lifetime_value", "response_hours"),
           mode_cols: list[str] = ("customer_type", "country")) -> tuple[DataFrame, DataFrame]:
    """Drop rows missing critical fields, fill medians and modes; returns (repaired, audit)."""
    critical, median_cols, mode_cols = list(critical), list(median_cols), list(mode_cols)
    dtypes = dict(accounts.dtypes)
    kept = accounts.dropna(subset=critical)
    fills = column_quantiles(kept, median_cols, {"_median": 0.5})
    for c in mode_cols:
        fills = fills.crossJoin(mode_value(kept, c))
    # The fills are a handful of scalars: read them once and use them as
    # literals, so the repaired table and its audit do not recompute them.
    values = fills.first().asDict()
    repaired = kept
    for c in median_cols:
        repaired = repaired.withColumn(c, F.coalesce(nan_to_null(F.col(c)), F.lit(values[f"_median_{c}"]).cast(dtypes[c])))
    for c in mode_cols:
        repaired = repaired.withColumn(c, F.coalesce(F.col(c), F.lit(values[f"_mode_{c}"]).cast(dtypes[c])))
    repaired = repaired.select(*accounts.columns)
    fills = accounts.sparkSession.createDataFrame([tuple(values.values())], fills.schema)

    cols = accounts.columns
    before = accounts.agg(F.count(F.lit(1)).alias("_in"), *[F.count_if(_is_missing(c, dtypes[c])).alias(c) for c in cols])
    after = repaired.agg(F.count(F.lit(1)).alias("_out"), *[F.count_if(_is_missing(c, dtypes[c])).alias(c) for c in cols])
    b_long = before.unpivot(["_in"], cols, "column_name", "nulls_before")
    a_long = after.unpivot(["_out"], cols, "column_name", "nulls_after")
    fill_text = fills.select(
        *[F.col(f"_median_{c}").cast("string").alias(c) for c in median_cols],
        *[F.col(f"_mode_{c}").cast("string").alias(c) for c in mode_cols]).unpivot(
        [], median_cols + mode_cols, "column_name", "fill_value")
    strategy = F.when(F.col("column_name").isin(critical), "drop_rows")
    strategy = strategy.when(F.col("column_name").isin(median_cols), "median").when(
        F.col("column_name").isin(mode_cols), "mode").otherwise("none")
    audit = (b_long.join(a_long, "column_name").join(fill_text, "column_name", "left")
             .select("column_name", strategy.alias("strategy"), "nulls_before", "fill_value", "nulls_after",
                     F.coalesce(F.round(F.try_divide(F.col("nulls_after") * 100.0, F.col("_out")), 2), F.lit(0.0))
                     .alias("null_pct_after"),
                     (F.col("_in") - F.col("_out")).alias("rows_removed")))
    return repaired, audit


ACCOUNT_COLUMNS = ["customer_id", "customer_name", "customer_type", "industry", "country", "city", "email", "phone",
                   "birth_date", "age", "signup_date", "contract_start", "contract_end", "lifetime_value", "churned",
                   "support_tickets", "retention_days", "response_hours", "churn_risk", "marketing_opt_in",
                   "deleted_at", "updated_at"]


def _imputation_sql() -> str:
    dbl = {"lifetime_value", "response_hours"}
    miss = {c: (f"({c} IS NULL OR isnan({c}))" if c in dbl else f"{c} IS NULL") for c in ACCOUNT_COLUMNS}
    before = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss[c]}) AS n FROM accounts"
                                for c in ACCOUNT_COLUMNS)
    after_cols = []
    for c in ACCOUNT_COLUMNS:
        if c in dbl:
            after_cols.append(f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, (SELECT m_{c} FROM f)) AS {c}")
        elif c in ("customer_type", "country"):
            after_cols.append(f"coalesce({c}, (SELECT m_{c} FROM f)) AS {c}")
        else:
            after_cols.append(c)
    after = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss[c]}) AS n FROM r"
                               for c in ACCOUNT_COLUMNS)
    return f"""
WITH k AS (SELECT * FROM accounts WHERE customer_id IS NOT NULL AND email IS NOT NULL),
f AS (SELECT quantile_cont(CASE WHEN isnan(lifetime_value) THEN NULL ELSE lifetime_value END, 0.5) AS m_lifetime_value,
             quantile_cont(CASE WHEN isnan(response_hours) THEN NULL ELSE response_hours END, 0.5) AS m_response_hours,
             (SELECT customer_type FROM k WHERE customer_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_customer_type,
             (SELECT country FROM k WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_country FROM k),
r AS (SELECT {', '.join(after_cols)} FROM k),
b AS ({before}), a AS ({after}),
fv AS (SELECT 'lifetime_value' AS column_name, CAST(m_lifetime_value AS VARCHAR) AS fill_value FROM f UNION ALL
       SELECT 'response_hours', CAST(m_response_hours AS VARCHAR) FROM f UNION ALL
       SELECT 'customer_type', m_customer_type FROM f UNION ALL SELECT 'country', m_country FROM f)
SELECT b.column_name,
       CASE WHEN b.column_name IN ('customer_id', 'email') THEN 'drop_rows'
            WHEN b.column_name IN ('lifetime_value', 'response_hours') THEN 'median'
            WHEN b.column_name IN ('customer_type', 'country') THEN 'mode' ELSE 'none' END AS strategy,
       b.n AS nulls_before, fv.fill_value, a.n AS nulls_after,
       coalesce(round(100.0 * a.n / (SELECT count(*) FROM r), 2), 0.0) AS null_pct_after,
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM r) AS rows_removed
FROM b JOIN a USING (column_name) LEFT JOIN fv USING (column_name)
"""


IMPUTATION_JOB_SQL = _imputation_sql()


def throughput_features(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, fill counts and durations with medians, floor durations at 1 s, items per minute.

    Returns (rows, log) where the log counts duplicates removed and nulls filled.
    """
    distinct = orders.dropDuplicates()
    base = distinct.select("order_id", F.col("item_count").cast("double").alias("item_count"),
                           nan_to_null(F.col("pick_duration_seconds")).alias("pick_duration_seconds"))
    med = column_quantiles(base, ["item_count", "pick_duration_seconds"], {"_m": 0.5})
    j = attach_stats(base, med)
    items = F.coalesce(F.col("item_count"), F.col("_m_item_count"))
    dur = F.coalesce(F.col("pick_duration_seconds"), F.col("_m_pick_duration_seconds"))
    dur = F.when(dur < 1, F.lit(1.0)).otherwise(dur)
    rows = j.select("order_id", items.alias("item_count"), dur.alias("pick_duration_seconds")).withColumn(
        "items_per_minute", F.round(F.try_divide(F.col("item_count"), F.col("pick_duration_seconds") / 60.0), 2))
    log = (orders.agg(F.count(F.lit(1)).alias("_in")).crossJoin(
        base.agg(F.count(F.lit(1)).alias("_out"), F.count_if(F.col("item_count").isNull()).alias("item_count_filled"),
                 F.count_if(F.col("pick_duration_seconds").isNull()).alias("duration_filled")))
           .select((F.col("_in") - F.col("_out")).alias("duplicates_removed"), "item_count_filled", "duration_filled"))
    return rows, log


FULFILMENT_THROUGHPUT_JOB_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers),
m AS (SELECT quantile_cont(CAST(item_count AS DOUBLE), 0.5) AS mi,
             quantile_cont(CASE WHEN isnan(pick_duration_seconds) THEN NULL ELSE pick_duration_seconds END, 0.5) AS md FROM d),
f AS (SELECT order_id, coalesce(CAST(item_count AS DOUBLE), mi) AS item_count,
             coalesce(CASE WHEN isnan(pick_duration_seconds) THEN NULL ELSE pick_duration_seconds END, md) AS dur FROM d, m)
SELECT order_id, item_count, CASE WHEN dur < 1 THEN 1.0 ELSE dur END AS pick_duration_seconds,
       round(item_count / ((CASE WHEN dur < 1 THEN 1.0 ELSE dur END) / 60.0), 2) AS items_per_minute FROM f
"""


# --------------------------------------------------------------------------- general repairs
def drop_null_rows(df: DataFrame, critical: list[str]) -> DataFrame:
    """Rows with a value in every critical column."""
    return df.dropna(subset=list(critical))


def impute_mean_median(df: DataFrame, columns: list[str], strategy: str = "median") -> DataFrame:
    """Fill numeric nulls (and NaN) with each column's exact median, or its mean."""
    if strategy == "median":
        fills = None
        for c in columns:
            m = percentile_columns(df.select(nan_to_null(F.col(c).cast("double")).alias(c)), c, {f"_fill_{c}": 0.5})
            fills = m if fills is None else fills.crossJoin(m)
    elif strategy == "mean":
        fills = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"_fill_{c}") for c in columns])
    else:
        raise ValueError(f"unknown strategy {strategy}")
    out = attach_stats(df, fills)
    dtypes = dict(df.dtypes)
    for c in columns:
        out = out.withColumn(c, F.coalesce(nan_to_null(F.col(c)), F.col(f"_fill_{c}").cast(dtypes[c])))
    return out.drop(*[f"_fill_{c}" for c in columns])


def find_exact_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row of each group of identical rows (nulls equal), and the count of surplus copies."""
    cols = df.columns
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1)
    rows = groups.select(*cols, "copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_r")
                         ).drop("_r")
    surplus = groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus_copies"))
    return rows, surplus


def drop_exact_duplicates(df: DataFrame, keep: str = "first", order_by: list[str] | None = None) -> DataFrame:
    """One row per identical group (``first``/``last`` by ``order_by``), or no row of a repeated group (``none``)."""
    cols = df.columns
    if keep == "none":
        counts = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
        return counts.where(F.col("_n") == 1).drop("_n")
    if not order_by:
        return df.dropDuplicates()
    # Identical rows tie on every column, so which copy survives changes only
    # row identity columns outside the comparison, listed in ``order_by``.
    data = [c for c in cols if c not in order_by]
    pick = F.max_by if keep == "last" else F.min_by
    packed = df.groupBy(*[F.col(f"`{c}`") for c in data]).agg(
        pick(F.struct(*[F.col(c) for c in order_by]), F.struct(*[F.col(c) for c in order_by])).alias("_o"))
    return packed.select(*data, "_o.*").select(*cols)


def drop_key_duplicates(df: DataFrame, keys: list[str], keep: str = "most_complete",
                        order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the fewest nulls (earliest by ``order_by`` on a tie), the first or the last.

    A null key is a group like any other.
    """
    order_by = list(order_by or [])
    nulls = null_cell_count(df.columns, dict(df.dtypes))
    if keep == "most_complete":
        order, pick = [nulls, *[F.col(c) for c in order_by]], F.min_by
    elif keep == "first":
        order, pick = [F.col(c) for c in order_by], F.min_by
    elif keep == "last":
        order, pick = [F.col(c) for c in order_by], F.max_by
    else:
        raise ValueError(f"unknown keep strategy {keep}")
    if not order:
        order = [F.lit(0)]
    packed = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), F.struct(*order).alias("_ord"))
    return packed.groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(pick("_row", "_ord").alias("_row")).select(
        "_row.*")


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, null count and null % (NaN counts as null), with table size."""
    dtypes = dict(df.dtypes)
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(c, dtypes[c])).alias(c) for c in cols])
    long = agg.unpivot(["_rows"], cols, "column_name", "null_count")
    types = df.sparkSession.createDataFrame([(c, dtypes[c], i) for i, c in enumerate(cols)],
                                            "column_name string, data_type string, position int")
    return (F.broadcast(types).join(long, "column_name")
            .select("column_name", "data_type", (F.col("_rows") - F.col("null_count")).alias("non_null_count"),
                    "null_count", F.coalesce(F.round(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 2),
                                             F.lit(0.0)).alias("null_pct"),
                    F.col("_rows").alias("table_rows"), F.lit(len(cols)).alias("table_columns"), "position")
            .orderBy("position").drop("position"))


def _column_summary_sql() -> str:
    parts = []
    for i, c in enumerate(PURCHASE_COLUMNS):
        miss = f"({c} IS NULL OR isnan({c}))" if c == "amount" else f"{c} IS NULL"
        typ = {"customer_id": "bigint", "product_id": "bigint", "amount": "double", "transaction_date": "timestamp_ntz",
               "ingested_at": "timestamp_ntz"}.get(c, "string")
        parts.append(f"SELECT '{c}' AS column_name, '{typ}' AS data_type, count(*) - count(*) FILTER (WHERE {miss}) AS "
                     f"non_null_count, count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"coalesce(round(100.0 * count(*) FILTER (WHERE {miss}) / count(*), 2), 0.0) AS null_pct, "
                     f"count(*) AS table_rows, 13 AS table_columns FROM purchases")
    return " UNION ALL ".join(parts)


COLUMN_SUMMARY_SQL = _column_summary_sql()


FIND_EXACT_DUPLICATES_SQL = f"""
SELECT {', '.join(PURCHASE_COLUMNS)}, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY {', '.join(PURCHASE_COLUMNS)}) AS copies FROM purchases) WHERE copies > 1
"""


def run_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_summary(Tables(spark, tables_dir).purchases)


def run_find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_exact_duplicates(Tables(spark, tables_dir).purchases)[0]


# --------------------------------------------------------------------------- table bindings
def run_profile_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_report(Tables(spark, tables_dir).purchases)


def run_quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Tables(spark, tables_dir).purchases
    return quality_issues(profile_report(p, numeric=[], texts=False), p)


def run_validation_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_crm(Tables(spark, tables_dir).accounts)[2]


def run_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_feed(Tables(spark, tables_dir).purchases)[2]


def run_find_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_key_duplicates(Tables(spark, tables_dir).purchases)


def run_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute(Tables(spark, tables_dir).accounts)[1]


def run_fulfilment_throughput_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput_features(Tables(spark, tables_dir).order_headers)[0]
