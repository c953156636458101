"""Transaction KPIs, period comparisons, targets, alerts and dashboard figures.

KPIs over trailing windows are computed from one filtered scan: a
per-customer aggregate carries window-membership flags, and one global
aggregate turns the flags into counts.  Rule tables (targets, alert limits)
are tiny and joined to the metric rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import is_paid, nan_to_null, null_cell_count, safe_div, strip_ws
from kpiforge.operators.sql_metrics import _ts, resolve_as_of
from kpiforge.sources.tables import Tables

DAY = "INTERVAL 1 DAY"

# DuckDB fragments shared by the SQL statements below.
_D_PAID = "lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'success'"
_D_AMT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
_D_ASOF = "(SELECT max(transaction_date) FROM purchases)"


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def feed(purchases: DataFrame) -> DataFrame:
    """The payment feed with NaN amounts as null and a paid flag."""
    return purchases.withColumn("amount", nan_to_null("amount")).withColumn("_paid", is_paid("payment_status"))


def _in(c: str, lo: Column, hi: Column, lo_open: bool, hi_open: bool = False) -> Column:
    x = F.col(c)
    left = x > lo if lo_open else x >= lo
    right = x < hi if hi_open else x <= hi
    return left & right


def _window_kpis(rows: DataFrame, ref: Column, days: int, tag: str) -> list[Column]:
    """Aggregates for one reference time: revenue, aov, satisfaction over (ref-days, ref]."""
    in_win = _in("transaction_date", ref - _days(days), ref, lo_open=True)
    paid_win = in_win & F.col("_paid")
    return [
        F.coalesce(F.sum(F.when(paid_win, F.col("amount"))), F.lit(0.0)).alias(f"revenue_{tag}"),
        F.coalesce(F.avg(F.when(paid_win, F.col("amount"))), F.lit(0.0)).alias(f"aov_{tag}"),
        F.coalesce(F.round(safe_div(F.count_if(paid_win) * 5.0, F.count_if(in_win)), 2), F.lit(0.0))
        .alias(f"satisfaction_{tag}"),
    ]


def _customer_kpis(rows: DataFrame, ref: Column, days: int, tag: str) -> tuple[list[Column], list[Column]]:
    """Per-customer window flags and the global counts built from them."""
    recent = _in("transaction_date", ref - _days(days), ref, lo_open=False)
    before = _in("transaction_date", ref - _days(2 * days), ref - _days(days), lo_open=False, hi_open=True)
    flags = [F.bool_or(recent & F.col("_paid")).alias(f"_recent_{tag}"),
             F.bool_or(before & F.col("_paid")).alias(f"_before_{tag}")]
    prev = F.col(f"_before_{tag}")
    lost = prev & ~F.col(f"_recent_{tag}")
    counts = [F.count_if(F.col(f"_recent_{tag}")).cast("double").alias(f"active_users_{tag}"),
              F.coalesce(F.try_divide(F.count_if(lost) * 100.0, F.count_if(prev)), F.lit(0.0))
              .alias(f"churn_rate_{tag}")]
    return flags, counts


KPI_NAMES = ["revenue", "active_users", "aov", "churn_rate", "satisfaction"]


def kpi_period_values(purchases: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """One row holding each KPI at ``as_of`` (suffix _cur) and ``days`` earlier (_pri)."""
    rows = feed(purchases).where(F.col("transaction_date").isNotNull())
    as_of = resolve_as_of(rows, "transaction_date", as_of)
    cur = _ts(as_of)
    pri = cur - _days(days)
    scope = rows.where(_in("transaction_date", cur - _days(3 * days), cur, lo_open=False))
    globals_ = scope.agg(*_window_kpis(scope, cur, days, "cur"), *_window_kpis(scope, pri, days, "pri"))
    f_cur, c_cur = _customer_kpis(scope, cur, days, "cur")
    f_pri, c_pri = _customer_kpis(scope, pri, days, "pri")
    per_customer = (scope.where(F.col("customer_id").isNotNull() & F.col("_paid"))
                    .groupBy("customer_id").agg(*f_cur, *f_pri))
    customers = per_customer.agg(*c_cur, *c_pri)
    return globals_.crossJoin(customers)


def trend_labels(change: Column, metric: Column) -> tuple[Column, Column]:
    """direction (2% dead band) and status; lower churn is good."""
    direction = F.when(change > 2, "up").when(change < -2, "down").otherwise("flat")
    good, bad = F.lit("On Track"), F.lit("Alert")
    inverted = metric == F.lit("churn_rate")
    status = (F.when(direction == "flat", F.lit("Flat"))
              .when(direction == "up", F.when(inverted, bad).otherwise(good))
              .otherwise(F.when(inverted, good).otherwise(bad)))
    return direction, status


def kpi_cards(purchases: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Five trailing-window KPIs now and one window earlier, with change and status."""
    wide = kpi_period_values(purchases, as_of, days)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_cur").cast("double").alias("current"),
                 F.col(f"{m}_pri").cast("double").alias("prior")) for m in KPI_NAMES])).alias("k")).select("k.*")
    change = F.when(F.col("prior") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("current") - F.col("prior")) / F.col("prior") * 100.0, 1))
    out = stacked.withColumn("change_pct", change)
    direction, status = trend_labels(F.col("change_pct"), F.col("metric"))
    return out.withColumn("direction", direction).withColumn("status", status)


def _duck_window(ref: str, tag: str) -> str:
    win = f"transaction_date > {ref} - INTERVAL 30 DAY AND transaction_date <= {ref}"
    return f"""
  coalesce(sum(amt) FILTER (WHERE paid AND {win}), 0.0) AS revenue_{tag},
  coalesce(avg(amt) FILTER (WHERE paid AND {win}), 0.0) AS aov_{tag},
  coalesce(round(5.0 * count(*) FILTER (WHERE paid AND {win}) / nullif(count(*) FILTER (WHERE {win}), 0), 2), 0.0)
    AS satisfaction_{tag}"""


def _duck_customers(ref: str, tag: str) -> str:
    recent = f"transaction_date >= {ref} - INTERVAL 30 DAY AND transaction_date <= {ref}"
    before = f"transaction_date >= {ref} - INTERVAL 60 DAY AND transaction_date < {ref} - INTERVAL 30 DAY"
    return f"""
c_{tag} AS (SELECT customer_id, bool_or(paid AND {recent}) AS r, bool_or(paid AND {before}) AS b
            FROM f WHERE customer_id IS NOT NULL AND paid GROUP BY 1),
k_{tag} AS (SELECT CAST(count(*) FILTER (WHERE r) AS DOUBLE) AS active_users_{tag},
                   coalesce(100.0 * count(*) FILTER (WHERE b AND NOT r) / nullif(count(*) FILTER (WHERE b), 0), 0.0)
                   AS churn_rate_{tag} FROM c_{tag})"""


KPI_CARDS_JOB_SQL = f"""
WITH f AS (SELECT customer_id, transaction_date, {_D_AMT} AS amt, coalesce({_D_PAID}, false) AS paid
           FROM purchases WHERE transaction_date IS NOT NULL),
g AS (SELECT {_duck_window(_D_ASOF, 'cur')}, {_duck_window(_D_ASOF + " - INTERVAL 30 DAY", 'pri')} FROM f),
{_duck_customers(_D_ASOF, 'cur')},
{_duck_customers(_D_ASOF + " - INTERVAL 30 DAY", 'pri')},
w AS (SELECT * FROM g, k_cur, k_pri),
s AS (
  SELECT 'revenue' AS metric, revenue_cur AS current, revenue_pri AS prior FROM w UNION ALL
  SELECT 'active_users', active_users_cur, active_users_pri FROM w UNION ALL
  SELECT 'aov', aov_cur, aov_pri FROM w UNION ALL
  SELECT 'churn_rate', churn_rate_cur, churn_rate_pri FROM w UNION ALL
  SELECT 'satisfaction', satisfaction_cur, satisfaction_pri FROM w),
c AS (SELECT *, CASE WHEN prior = 0 THEN 0.0 ELSE round((current - prior) / prior * 100.0, 1) END AS change_pct FROM s),
d AS (SELECT *, CASE WHEN change_pct > 2 THEN 'up' WHEN change_pct < -2 THEN 'down' ELSE 'flat' END AS direction FROM c)
SELECT metric, current, prior, change_pct, direction,
       CASE WHEN direction = 'flat' THEN 'Flat'
            WHEN direction = 'up' THEN CASE WHEN metric = 'churn_rate' THEN 'Alert' ELSE 'On Track' END
            ELSE CASE WHEN metric = 'churn_rate' THEN 'On Track' ELSE 'Alert' END END AS status
FROM d
"""


# --------------------------------------------------------------------------- KPI targets
def transaction_kpis(purchases: DataFrame, as_of=None, days: int = 30, total_spend: float = 75000.0) -> DataFrame:
    """The five transaction KPIs at ``as_of`` as long (metric, value) rows."""
    rows = feed(purchases)
    as_of = resolve_as_of(rows, "transaction_date", as_of)
    end = _ts(as_of)
    recent = _in("transaction_date", end - _days(days), end, lo_open=False)
    before = _in("transaction_date", end - _days(2 * days), end - _days(days), lo_open=False, hi_open=True)
    totals = rows.agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_paid").alias("_paid_rows"),
                      F.sum(F.when(F.col("_paid"), F.col("amount"))).alias("_paid_sum"))
    per_customer = (rows.where(F.col("_paid") & F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.bool_or(recent).alias("_r"), F.bool_or(before).alias("_b"),
                         F.min("transaction_date").alias("_first")))
    first_in = _in("_first", end - _days(days), end, lo_open=False)
    customers = per_customer.agg(
        F.count(F.lit(1)).alias("_payers"),
        F.count_if(F.coalesce(F.col("_r"), F.lit(False))).alias("_mau"),
        F.count_if(F.coalesce(F.col("_b"), F.lit(False))).alias("_prev"),
        F.count_if(F.coalesce(F.col("_b") & ~F.coalesce(F.col("_r"), F.lit(False)), F.lit(False))).alias("_lost"),
        F.count_if(F.coalesce(first_in, F.lit(False))).alias("_new"))
    w = totals.crossJoin(customers)
    values = w.select(
        F.col("_mau").cast("double").alias("mau"),
        F.coalesce(F.try_divide(F.coalesce(F.col("_paid_sum"), F.lit(0.0)), F.col("_payers")), F.lit(0.0))
        .alias("revenue_per_customer"),
        F.coalesce(F.try_divide(F.col("_lost").cast("double"), F.col("_prev")), F.lit(0.0)).alias("churn_rate"),
        F.coalesce(F.try_divide(F.col("_paid_rows").cast("double"), F.col("_rows")), F.lit(1.0))
        .alias("payment_success_rate"),
        F.coalesce(F.try_divide(F.lit(float(total_spend)), F.col("_new")), F.lit(0.0))
        .alias("customer_acquisition_cost"))
    names = ["mau", "revenue_per_customer", "churn_rate", "payment_success_rate", "customer_acquisition_cost"]
    return values.unpivot([], names, "metric", "value")


def kpi_target_check(kpis: DataFrame, rules: DataFrame) -> DataFrame:
    """PASS when low <= value <= high, else ALERT; metrics without a target are absent."""
    targets = rules.where(F.col("rule_set") == "target").select(
        "metric", F.col("low_value").alias("low"), F.col("high_value").alias("high"))
    joined = kpis.join(F.broadcast(targets), "metric")
    ok = (F.col("value") >= F.col("low")) & (F.col("value") <= F.col("high"))
    return joined.withColumn("status", F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise("ALERT"))


KPI_TARGET_VALIDATION_SQL = f"""
WITH f AS (SELECT customer_id, transaction_date, {_D_AMT} AS amt, coalesce({_D_PAID}, false) AS paid FROM purchases),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE paid) AS np, sum(amt) FILTER (WHERE paid) AS ps FROM f),
c AS (SELECT customer_id,
        bool_or(transaction_date >= {_D_ASOF} - INTERVAL 30 DAY AND transaction_date <= {_D_ASOF}) AS r,
        bool_or(transaction_date >= {_D_ASOF} - INTERVAL 60 DAY AND transaction_date < {_D_ASOF} - INTERVAL 30 DAY) AS b,
        min(transaction_date) AS first FROM f WHERE paid AND customer_id IS NOT NULL GROUP BY 1),
k AS (SELECT count(*) AS payers, count(*) FILTER (WHERE coalesce(r, false)) AS mau,
        count(*) FILTER (WHERE coalesce(b, false)) AS prev,
        count(*) FILTER (WHERE coalesce(b, false) AND NOT coalesce(r, false)) AS lost,
        count(*) FILTER (WHERE first >= {_D_ASOF} - INTERVAL 30 DAY AND first <= {_D_ASOF}) AS new FROM c),
v AS (
  SELECT 'mau' AS metric, CAST(mau AS DOUBLE) AS value FROM k UNION ALL
  SELECT 'revenue_per_customer', coalesce(coalesce(ps, 0.0) / nullif(payers, 0), 0.0) FROM t, k UNION ALL
  SELECT 'churn_rate', coalesce(CAST(lost AS DOUBLE) / nullif(prev, 0), 0.0) FROM k UNION ALL
  SELECT 'payment_success_rate', coalesce(CAST(np AS DOUBLE) / nullif(n, 0), 1.0) FROM t UNION ALL
  SELECT 'customer_acquisition_cost', coalesce(75000.0 / nullif(new, 0), 0.0) FROM k)
SELECT v.metric, v.value, r.low_value AS low, r.high_value AS high,
       CASE WHEN v.value >= r.low_value AND v.value <= r.high_value THEN 'PASS' ELSE 'ALERT' END AS status
FROM v JOIN metric_rules r ON r.metric = v.metric AND r.rule_set = 'target'
"""


# --------------------------------------------------------------------------- dashboard figures
FEED_COLUMNS = 13


def slice_filter(purchases: DataFrame, start=None, end=None, segments=None,
                 min_amount=None, max_amount=None) -> DataFrame:
    """Rows in inclusive dates (end to the end of its day), segment list and amount range.

    Null values fail any filter that is given; unset filters keep every row.
    """
    rows = purchases.withColumn("amount", nan_to_null("amount"))
    if start is not None:
        rows = rows.where(F.col("transaction_date") >= F.to_date(F.lit(str(start))).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("transaction_date") < F.date_add(F.to_date(F.lit(str(end))), 1).cast("timestamp_ntz"))
    if segments is not None:
        rows = rows.where(F.coalesce(strip_ws("customer_type").isin(list(segments)), F.lit(False)))
    if min_amount is not None:
        rows = rows.where(F.col("amount") >= float(min_amount))
    if max_amount is not None:
        rows = rows.where(F.col("amount") <= float(max_amount))
    return rows


def overview_figures(rows: DataFrame) -> DataFrame:
    """Headline figures of a slice as one wide row (no row when the slice is empty)."""
    dtypes = dict(rows.dtypes)
    cols = [c for c in rows.columns]
    cells = null_cell_count(cols, dtypes)
    paid = is_paid("payment_status")
    agg = rows.agg(
        F.sum("amount").alias("total_revenue"), F.avg("amount").alias("mean_amount"),
        F.count(F.lit(1)).alias("records"), F.countDistinct("customer_id").alias("customers"),
        F.max(F.when(paid, F.col("amount"))).alias("peak_transaction"),
        F.count_if(paid).alias("paid_count"), F.sum(cells).alias("_null_cells"))
    agg = agg.where(F.col("records") > 0)
    npct = F.round(F.col("_null_cells") * 100.0 / (F.col("records") * F.lit(len(cols))), 2)
    return agg.withColumn("null_percentage", npct).withColumn("quality_score", F.lit(100.0) - F.col("null_percentage"))


SNAPSHOT_METRICS = ["total_revenue", "mean_amount", "records", "customers", "peak_transaction", "paid_count",
                    "null_percentage", "quality_score"]


def dashboard_snapshot(purchases: DataFrame, start=None, end=None, segments=None,
                       min_amount=None, max_amount=None) -> DataFrame:
    figures = overview_figures(slice_filter(purchases, start, end, segments, min_amount, max_amount))
    wide = figures.select(*[F.col(m).cast("double").alias(m) for m in SNAPSHOT_METRICS])
    return wide.unpivot([], SNAPSHOT_METRICS, "metric", "value")


def _duck_null_cells() -> str:
    cols = ["transaction_id", "customer_id", "transaction_date", "customer_type", "product", "product_id",
            "payment_status", "payment_method", "region", "device_type", "error_message", "ingested_at"]
    parts = [f"CAST({c} IS NULL AS INTEGER)" for c in cols]
    parts.append("CAST(amount IS NULL OR isnan(amount) AS INTEGER)")
    return " + ".join(parts)


DASHBOARD_SNAPSHOT_SQL = f"""
WITH s AS (SELECT * FROM purchases
           WHERE transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2025-01-01'),
a AS (SELECT sum({_D_AMT}) AS total_revenue, avg({_D_AMT}) AS mean_amount, count(*) AS records,
             count(DISTINCT customer_id) AS customers,
             max(CASE WHEN coalesce({_D_PAID}, false) THEN {_D_AMT} END) AS peak_transaction,
             count(*) FILTER (WHERE coalesce({_D_PAID}, false)) AS paid_count,
             round(sum({_duck_null_cells()}) * 100.0 / (count(*) * 13), 2) AS null_percentage FROM s)
SELECT * FROM (
  SELECT 'total_revenue' AS metric, CAST(total_revenue AS DOUBLE) AS value FROM a UNION ALL
  SELECT 'mean_amount', mean_amount FROM a UNION ALL
  SELECT 'records', records FROM a UNION ALL
  SELECT 'customers', customers FROM a UNION ALL
  SELECT 'peak_transaction', peak_transaction FROM a UNION ALL
  SELECT 'paid_count', paid_count FROM a UNION ALL
  SELECT 'null_percentage', null_percentage FROM a UNION ALL
  SELECT 'quality_score', 100.0 - null_percentage FROM a) WHERE (SELECT records FROM a) > 0
"""


def threshold_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert rules fire strictly above or below their limit; metrics without a value are skipped."""
    alert_rules = rules.where(F.col("rule_set") == "alert").select(
        "metric", "direction", F.col("low_value").alias("threshold"), "severity", "message")
    joined = metrics.where(F.col("value").isNotNull()).join(F.broadcast(alert_rules), "metric")
    fires = (((F.col("direction") == "above") & (F.col("value") > F.col("threshold")))
             | ((F.col("direction") == "below") & (F.col("value") < F.col("threshold"))))
    return joined.where(fires).select("metric", "value", "threshold", "severity", "message")


def alert_metrics(purchases: DataFrame, as_of=None) -> DataFrame:
    """churn_rate (percent), avg_order_value and null_percentage as (metric, value) rows."""
    cards = kpi_cards(purchases, as_of).where(F.col("metric").isin("churn_rate", "aov")).select(
        F.when(F.col("metric") == "aov", F.lit("avg_order_value")).otherwise(F.col("metric")).alias("metric"),
        F.col("current").alias("value"))
    nulls = dashboard_snapshot(purchases).where(F.col("metric") == "null_percentage")
    return cards.unionByName(nulls)


THRESHOLD_ALERTS_SQL = f"""
WITH k AS ({KPI_CARDS_JOB_SQL}),
n AS (SELECT round(sum({_duck_null_cells()}) * 100.0 / (count(*) * 13), 2) AS v FROM purchases),
m AS (SELECT CASE WHEN metric = 'aov' THEN 'avg_order_value' ELSE metric END AS metric, current AS value
      FROM k WHERE metric IN ('churn_rate', 'aov')
      UNION ALL SELECT 'null_percentage', v FROM n)
SELECT m.metric, m.value, r.low_value AS threshold, r.severity, r.message
FROM m JOIN metric_rules r ON r.metric = m.metric AND r.rule_set = 'alert'
WHERE m.value IS NOT NULL AND ((r.direction = 'above' AND m.value > r.low_value)
                               OR (r.direction = 'below' AND m.value < r.low_value))
"""


def revenue_decomposition(purchases: DataFrame) -> DataFrame:
    """Paid revenue in total, per segment (share of total) and per segment and product (share of segment)."""
    rows = feed(purchases).where(F.col("_paid") & F.col("amount").isNotNull()).select(
        strip_ws("customer_type").alias("segment"), "product", "amount")
    cube = rows.rollup("segment", "product").agg(F.sum("amount").alias("revenue"),
                                                 F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "segment").otherwise("product")
    cube = cube.withColumn("level", level)
    total = cube.where(F.col("level") == "total").select(F.col("revenue").alias("_total"))
    seg = cube.where(F.col("level") == "segment").select(F.col("segment").alias("_s"), F.col("revenue").alias("_seg"))
    # The total is one row; the per-segment table is left to Spark's size-based join choice.
    joined = cube.crossJoin(F.broadcast(total)).join(seg, F.col("segment").eqNullSafe(F.col("_s")), "left")
    share = (F.when(F.col("level") == "total", F.lit(100.0))
             .when(F.col("level") == "segment", F.round(safe_div(F.col("revenue") * 100.0, "_total"), 2))
             .otherwise(F.round(safe_div(F.col("revenue") * 100.0, "_seg"), 2)))
    return joined.select("level", "segment", "product", "revenue", share.alias("share_pct"))


REVENUE_DECOMPOSITION_SQL = f"""
WITH r AS (SELECT regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g') AS segment, product, {_D_AMT} AS amount
           FROM purchases WHERE coalesce({_D_PAID}, false) AND {_D_AMT} IS NOT NULL),
t AS (SELECT sum(amount) AS revenue FROM r),
s AS (SELECT segment, sum(amount) AS revenue FROM r GROUP BY 1),
p AS (SELECT segment, product, sum(amount) AS revenue FROM r GROUP BY 1, 2)
SELECT 'total' AS level, NULL AS segment, NULL AS product, revenue, 100.0 AS share_pct FROM t
UNION ALL SELECT 'segment', s.segment, NULL, s.revenue, round(100.0 * s.revenue / t.revenue, 2) FROM s, t
UNION ALL SELECT 'product', p.segment, p.product, p.revenue, round(100.0 * p.revenue / s.revenue, 2)
FROM p JOIN s ON p.segment IS NOT DISTINCT FROM s.segment
"""


def dimension_breakdown(purchases: DataFrame, as_of=None, days: int = 30, dimension: str = "customer_type") -> DataFrame:
    rows = feed(purchases)
    as_of = resolve_as_of(rows, "transaction_date", as_of)
    end = _ts(as_of)
    win = rows.where(F.col("_paid") & _in("transaction_date", end - _days(days), end, lo_open=True))
    agg = win.groupBy(strip_ws(dimension).alias("dimension_value")).agg(
        F.sum("amount").alias("revenue"), F.avg("amount").alias("mean_amount"),
        F.count(F.lit(1)).alias("transactions"))
    return agg.withColumn("share_pct", F.round(safe_div(F.col("revenue") * 100.0,
                                                        F.sum("revenue").over(Window.partitionBy())), 2))


DIMENSION_BREAKDOWN_SQL = f"""
WITH w AS (SELECT regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g') AS dimension_value, {_D_AMT} AS amount
           FROM purchases WHERE coalesce({_D_PAID}, false)
             AND transaction_date > {_D_ASOF} - INTERVAL 30 DAY AND transaction_date <= {_D_ASOF}),
g AS (SELECT dimension_value, sum(amount) AS revenue, avg(amount) AS mean_amount, count(*) AS transactions
      FROM w GROUP BY 1)
SELECT *, round(100.0 * revenue / sum(revenue) OVER (), 2) AS share_pct FROM g
"""


def report_summary(purchases: DataFrame) -> DataFrame:
    rows = purchases.withColumn("amount", nan_to_null("amount"))
    figures = rows.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"),
                       F.countDistinct("customer_id").alias("customers"),
                       F.coalesce(F.avg("amount"), F.lit(0.0)).alias("mean_order"))
    seg = (rows.where(F.col("customer_type").isNotNull()).groupBy(strip_ws("customer_type").alias("_seg"))
           .agg(F.sum("amount").alias("_rev")).where(F.col("_rev").isNotNull()))
    top = seg.agg(F.min_by("_seg", F.struct(-F.col("_rev"), F.col("_seg"))).alias("_top"))
    return figures.crossJoin(top).select("total_revenue", "customers", "mean_order",
                                         F.coalesce(F.col("_top"), F.lit("N/A")).alias("top_segment"))


def render_report(summary: DataFrame, report_date: str) -> DataFrame:
    """The daily report text built from :func:`report_summary` figures."""
    text = F.format_string(
        "Daily sales report %s\nTotal revenue: %,.2f\nCustomers: %d\nMean order: %,.2f\nTop segment: %s",
        F.lit(report_date), F.col("total_revenue"), F.col("customers"), F.col("mean_order"), F.col("top_segment"))
    return summary.select(text.alias("report_text"))


REPORT_SUMMARY_SQL = f"""
WITH r AS (SELECT customer_id, customer_type, {_D_AMT} AS amount FROM purchases),
f AS (SELECT coalesce(sum(amount), 0.0) AS total_revenue, count(DISTINCT customer_id) AS customers,
             coalesce(avg(amount), 0.0) AS mean_order FROM r),
s AS (SELECT regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g') AS seg, sum(amount) AS rev FROM r
      WHERE customer_type IS NOT NULL GROUP BY 1 HAVING sum(amount) IS NOT NULL),
t AS (SELECT seg FROM s ORDER BY rev DESC, seg LIMIT 1)
SELECT total_revenue, customers, mean_order, coalesce((SELECT seg FROM t), 'N/A') AS top_segment FROM f
"""


def filter_domains(purchases: DataFrame) -> DataFrame:
    """Values on offer for dashboard filters (segment and status domains are small)."""
    amt = nan_to_null("amount")
    return purchases.agg(
        F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"),
        F.min(amt).alias("min_amount"), F.max(amt).alias("max_amount"),
        F.sort_array(F.collect_set("customer_type")).alias("segments"),
        F.sort_array(F.collect_set("payment_status")).alias("statuses"))


FILTER_DOMAINS_SQL = f"""
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       min({_D_AMT}) AS min_amount, max({_D_AMT}) AS max_amount,
       list_sort(list(DISTINCT customer_type) FILTER (WHERE customer_type IS NOT NULL)) AS segments,
       list_sort(list(DISTINCT payment_status) FILTER (WHERE payment_status IS NOT NULL)) AS statuses
FROM purchases
"""


def churn_risk_summary(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("churn_risk", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_value").alias("total_lifetime_value"),
        F.avg("response_hours").alias("avg_response_hours"))


CHURN_RISK_SUMMARY_SQL = """
SELECT churn_risk, customer_type, count(*) AS customers, sum(lifetime_value) AS total_lifetime_value,
       avg(response_hours) AS avg_response_hours
FROM accounts GROUP BY 1, 2
"""


def segment_product_revenue(purchases: DataFrame) -> DataFrame:
    """Long form of the customer type by product matrix of paid revenue."""
    rows = feed(purchases).where(F.col("_paid") & F.col("customer_type").isNotNull() & F.col("product").isNotNull())
    return rows.groupBy(strip_ws("customer_type").alias("customer_type"), "product").agg(
        F.sum("amount").alias("revenue"), F.countDistinct("customer_id").alias("customers"))


def segment_product_matrix(long: DataFrame) -> DataFrame:
    """Wide form for display: one column per product, absent cells null."""
    products = [r[0] for r in long.select("product").distinct().orderBy("product").collect()]
    return long.groupBy("customer_type").pivot("product", products).agg(F.first("revenue"))


SEGMENT_PRODUCT_PIVOT_SQL = f"""
SELECT regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g') AS customer_type, product,
       sum({_D_AMT}) AS revenue, count(DISTINCT customer_id) AS customers
FROM purchases WHERE coalesce({_D_PAID}, false) AND customer_type IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2
"""


def daily_trend(purchases: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Paid revenue and paying customers for each of the last ``days`` dates, zero-filled."""
    rows = feed(purchases)
    as_of = resolve_as_of(rows, "transaction_date", as_of)
    d = F.to_date(_ts(as_of))
    spark = purchases.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.date_sub(d, days - 1), d)).alias("date"))
    lo = F.date_sub(d, days - 1).cast("timestamp_ntz")
    hi = F.date_add(d, 1).cast("timestamp_ntz")
    daily = (rows.where(F.col("_paid") & (F.col("transaction_date") >= lo) & (F.col("transaction_date") < hi))
             .groupBy(F.to_date("transaction_date").alias("date"))
             .agg(F.sum("amount").alias("_rev"), F.countDistinct("customer_id").alias("_cust")))
    return calendar.join(daily, "date", "left").select(
        "date", F.coalesce("_rev", F.lit(0.0)).alias("paid_revenue"),
        F.coalesce("_cust", F.lit(0)).cast("bigint").alias("paid_customers"))


DAILY_TREND_SQL = f"""
WITH c AS (SELECT CAST(unnest(generate_series(CAST({_D_ASOF} AS DATE) - INTERVAL 29 DAY,
                                              CAST({_D_ASOF} AS DATE), INTERVAL 1 DAY)) AS DATE) AS date),
d AS (SELECT CAST(transaction_date AS DATE) AS date, sum({_D_AMT}) AS rev, count(DISTINCT customer_id) AS cust
      FROM purchases WHERE coalesce({_D_PAID}, false) GROUP BY 1)
SELECT c.date, coalesce(d.rev, 0.0) AS paid_revenue, coalesce(d.cust, 0) AS paid_customers
FROM c LEFT JOIN d USING (date)
"""


def record_explorer(rows: DataFrame, columns: list[str], order_col: str, total: DataFrame | None = None,
                    preview: int = 100) -> DataFrame:
    """The chosen columns, newest first, as a first-``preview`` page with matched and total counts.

    The page size is the feature (a preview); counts cover every matched row.
    """
    counts = rows.agg(F.count(F.lit(1)).alias("matched_rows"))
    totals = (total if total is not None else rows).agg(F.count(F.lit(1)).alias("total_rows"))
    page = rows.select(*columns).orderBy(F.col(order_col).desc_nulls_last(),
                                         *[F.col(c).asc_nulls_last() for c in columns if c != order_col]).limit(preview)
    return page.crossJoin(F.broadcast(counts)).crossJoin(F.broadcast(totals))


EXPLORER_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "customer_type", "amount", "payment_status"]

RECORD_EXPLORER_SQL = f"""
SELECT {', '.join(EXPLORER_COLUMNS)},
       (SELECT count(*) FROM purchases WHERE transaction_date >= TIMESTAMP '2024-01-01'
          AND transaction_date < TIMESTAMP '2025-01-01') AS matched_rows,
       (SELECT count(*) FROM purchases) AS total_rows
FROM purchases WHERE transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2025-01-01'
ORDER BY transaction_date DESC NULLS LAST, transaction_id, customer_id, customer_type, amount, payment_status LIMIT 100
"""


def run_record_explorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = Tables(spark, tables_dir).purchases
    rows = slice_filter(purchases, start="2024-01-01", end="2024-12-31")
    return record_explorer(rows, EXPLORER_COLUMNS, "transaction_date", total=purchases)


# --------------------------------------------------------------------------- table bindings
def run_kpi_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_cards(Tables(spark, tables_dir).purchases)


def run_kpi_target_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpi_target_check(transaction_kpis(t.purchases), t.metric_rules)


def run_dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_snapshot(Tables(spark, tables_dir).purchases, start="2024-01-01", end="2024-12-31")


def run_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return threshold_alerts(alert_metrics(t.purchases), t.metric_rules)


def run_revenue_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_decomposition(Tables(spark, tables_dir).purchases)


def run_dimension_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_breakdown(Tables(spark, tables_dir).purchases)


def run_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_summary(Tables(spark, tables_dir).purchases)


def run_filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_domains(Tables(spark, tables_dir).purchases)


def run_churn_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_risk_summary(Tables(spark, tables_dir).accounts)


def run_segment_product_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_product_revenue(Tables(spark, tables_dir).purchases)


def run_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trend(Tables(spark, tables_dir).purchases)
