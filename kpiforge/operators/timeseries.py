"""Calendar features, resampling, gap filling, rolling means and trends.

Fact rows are first aggregated to one row per period (day, week, month,
weekday-hour cell); windows then run over those short series, where an
unpartitioned window is cheap.  Per-row features that need a per-customer
figure join a grouped aggregate back instead of windowing over customers, so
a hot customer does not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import day_name, nan_to_null, safe_div, week_ending_sunday, weekday_monday0, \
    whole_days_between
from kpiforge.functions.fill import forward_fill
from kpiforge.sources.tables import Tables

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def calendar(spark: SparkSession, first: Column, last: Column, step: str = "1 day", name: str = "date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(first, last, F.expr(f"INTERVAL {step}"))).alias(name))


def daily_series(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Per calendar date with rows: revenue (sum of non-null values, 0 if none) and rows."""
    return (df.where(F.col(date_col).isNotNull())
            .groupBy(F.to_date(date_col).alias("date"))
            .agg(F.coalesce(F.sum(nan_to_null(value_col)), F.lit(0.0)).alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def fill_daily_gaps(daily: DataFrame) -> DataFrame:
    """Complete the calendar between the first and last dates; interpolate revenue, carry orders."""
    spark = daily.sparkSession
    bounds = daily.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    cal = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("date"))
    full = cal.join(daily, "date", "left").withColumn("is_gap", F.col("orders").isNull())
    back = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    known_date = F.when(~F.col("is_gap"), F.col("date"))
    full = (full.withColumn("_pv", F.last("revenue", ignorenulls=True).over(back))
            .withColumn("_pd", F.last(known_date, ignorenulls=True).over(back))
            .withColumn("_nv", F.first("revenue", ignorenulls=True).over(fwd))
            .withColumn("_nd", F.first(known_date, ignorenulls=True).over(fwd))
            .withColumn("_po", F.last("orders", ignorenulls=True).over(back)))
    frac = safe_div(F.datediff("date", "_pd"), F.datediff("_nd", "_pd"))
    interp = F.when(F.col("_nv").isNull(), F.col("_pv")).otherwise(
        F.col("_pv") + (F.col("_nv") - F.col("_pv")) * F.coalesce(frac, F.lit(0.0)))
    _ = spark
    return full.select("date", F.coalesce("revenue", interp).alias("revenue"),
                       F.coalesce("orders", "_po").cast("bigint").alias("orders"), "is_gap")


def rolling_metrics(daily_filled: DataFrame) -> DataFrame:
    """7- and 30-row trailing means (partial at the start) and running revenue."""
    w7 = Window.orderBy("date").rowsBetween(-6, 0)
    w30 = Window.orderBy("date").rowsBetween(-29, 0)
    run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily_filled.withColumn("rolling_7", F.avg("revenue").over(w7))
            .withColumn("rolling_30", F.avg("revenue").over(w30))
            .withColumn("cumulative_revenue", F.sum("revenue").over(run)))


def order_revenue_series(orders: DataFrame) -> DataFrame:
    """The enriched daily order revenue series."""
    return rolling_metrics(fill_daily_gaps(daily_series(orders, "order_date", "order_amount")))


_D_DAILY = """
  SELECT CAST(order_date AS DATE) AS date, coalesce(sum(order_amount), 0.0) AS revenue, count(*) AS orders
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1"""

ROLLING_METRICS_JOB_SQL = f"""
WITH d AS ({_D_DAILY}),
c AS (SELECT CAST(unnest(generate_series((SELECT min(date) FROM d), (SELECT max(date) FROM d), INTERVAL 1 DAY)) AS DATE) AS date),
j AS (SELECT c.date, d.revenue, d.orders, d.orders IS NULL AS is_gap FROM c LEFT JOIN d USING (date)),
k AS (SELECT *,
        last_value(revenue IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        last_value(CASE WHEN NOT is_gap THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
        first_value(revenue IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first_value(CASE WHEN NOT is_gap THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
        last_value(orders IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS po
      FROM j),
f AS (SELECT date,
        coalesce(revenue, CASE WHEN nv IS NULL THEN pv
                               ELSE pv + (nv - pv) * coalesce((date - pd) / nullif(nd - pd, 0), 0.0) END) AS revenue,
        coalesce(orders, po) AS orders, is_gap FROM k)
SELECT date, revenue, orders, is_gap,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30,
       sum(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM f
"""


def monthly_summary(series: DataFrame) -> DataFrame:
    """Side output: revenue and orders per month of the filled series."""
    return series.groupBy(F.last_day("date").alias("month_end")).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))


def trend_summary(series: DataFrame, last_days: int = 30) -> DataFrame:
    """Direction and size of the recent rolling-30 trend, and daily volatility."""
    newest = series.agg(F.max("date").alias("_max"))
    recent = series.crossJoin(F.broadcast(newest)).where(F.col("date") > F.date_sub("_max", last_days))
    ends = recent.agg(F.min_by("rolling_30", "date").alias("first_mean"),
                      F.max_by("rolling_30", "date").alias("last_mean"))
    vol = series.agg(F.stddev_samp("revenue").alias("volatility"))
    out = ends.crossJoin(vol)
    return out.select(
        F.when(F.col("last_mean") > F.col("first_mean"), "up").otherwise("down").alias("direction"),
        F.when(F.col("first_mean") == 0, F.lit(None)).otherwise(
            (F.col("last_mean") - F.col("first_mean")) * 100.0 / F.col("first_mean")).alias("change_pct"),
        "first_mean", "last_mean", "volatility")


TREND_SUMMARY_SQL = f"""
WITH s AS ({ROLLING_METRICS_JOB_SQL}),
r AS (SELECT * FROM s WHERE date > (SELECT max(date) FROM s) - INTERVAL 30 DAY),
e AS (SELECT arg_min(rolling_30, date) AS first_mean, arg_max(rolling_30, date) AS last_mean FROM r),
v AS (SELECT stddev_samp(revenue) AS volatility FROM s)
SELECT CASE WHEN last_mean > first_mean THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN first_mean = 0 THEN NULL ELSE (last_mean - first_mean) * 100.0 / first_mean END AS change_pct,
       first_mean, last_mean, volatility FROM e, v
"""


def weekly_resample(df: DataFrame, date_col: str = "order_date", value_col: str = "order_amount") -> DataFrame:
    """Per Monday-to-Sunday week labelled by its Sunday; empty weeks appear with zeros."""
    rows = df.where(F.col(date_col).isNotNull())
    weekly = rows.groupBy(week_ending_sunday(date_col).alias("week_end")).agg(
        F.sum(nan_to_null(value_col)).alias("_rev"), F.count(F.lit(1)).alias("_orders"),
        F.avg(nan_to_null(value_col)).alias("mean_amount"))
    bounds = weekly.agg(F.min("week_end").alias("_lo"), F.max("week_end").alias("_hi"))
    cal = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return cal.join(weekly, "week_end", "left").select(
        "week_end", F.coalesce("_rev", F.lit(0.0)).alias("revenue"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"), "mean_amount")


WEEKLY_RESAMPLE_SQL = """
WITH w AS (SELECT CAST(order_date AS DATE) + CAST((7 - isodow(order_date)) AS INTEGER) AS week_end,
                  sum(order_amount) AS rev, count(*) AS n, avg(order_amount) AS mean_amount
           FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series((SELECT min(week_end) FROM w), (SELECT max(week_end) FROM w), INTERVAL 7 DAY)) AS DATE) AS week_end)
SELECT c.week_end, coalesce(w.rev, 0.0) AS revenue, coalesce(w.n, 0) AS orders, w.mean_amount
FROM c LEFT JOIN w USING (week_end)
"""


def monthly_change(df: DataFrame, date_col: str = "order_date", value_col: str = "order_amount") -> DataFrame:
    """Monthly revenue labelled by the month's last day, with month-over-month change."""
    rows = df.where(F.col(date_col).isNotNull())
    monthly = rows.groupBy(F.last_day(date_col).alias("month_end")).agg(F.sum(nan_to_null(value_col)).alias("_rev"))
    bounds = monthly.agg(F.min("month_end").alias("_lo"), F.max("month_end").alias("_hi"))
    cal = bounds.select(F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("_first"))
    cal = cal.select(F.last_day("_first").alias("month_end"))
    series = cal.join(monthly, "month_end", "left").select("month_end", F.coalesce("_rev", F.lit(0.0)).alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month_end"))
    mom = F.when(prev == 0, F.lit(None)).otherwise((F.col("revenue") - prev) * 100.0 / prev)
    series = series.withColumn("mom_change_pct", mom)
    return (series.withColumn("growth", F.coalesce(F.col("mom_change_pct") > 0, F.lit(False)))
            .withColumn("decline", F.coalesce(F.col("mom_change_pct") < 0, F.lit(False))))


MONTHLY_CHANGE_SQL = """
WITH m AS (SELECT last_day(order_date) AS month_end, sum(order_amount) AS rev FROM order_headers
           WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', (SELECT min(month_end) FROM m)) AS DATE),
                                                 CAST(date_trunc('month', (SELECT max(month_end) FROM m)) AS DATE),
                                                 INTERVAL 1 MONTH)) AS DATE)) AS month_end),
s AS (SELECT c.month_end, coalesce(m.rev, 0.0) AS revenue FROM c LEFT JOIN m USING (month_end)),
p AS (SELECT *, lag(revenue) OVER (ORDER BY month_end) AS prev FROM s),
q AS (SELECT month_end, revenue, CASE WHEN prev = 0 THEN NULL ELSE (revenue - prev) * 100.0 / prev END AS mom_change_pct FROM p)
SELECT *, coalesce(mom_change_pct > 0, false) AS growth, coalesce(mom_change_pct < 0, false) AS decline FROM q
"""


def peak_periods(weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    """The week and the month with the most revenue; the earliest wins a tie."""
    def best(df: DataFrame, label: str, period: str) -> DataFrame:
        return df.agg(F.min_by(F.col(label), F.struct(-F.col("revenue"), F.col(label))).alias("label"),
                      F.max("revenue").alias("revenue")).select(F.lit(period).alias("period"), "label", "revenue")
    return best(weekly, "week_end", "week").unionByName(best(monthly, "month_end", "month"))


PEAK_PERIODS_SQL = f"""
WITH w AS ({WEEKLY_RESAMPLE_SQL}), m AS ({MONTHLY_CHANGE_SQL})
SELECT 'week' AS period, arg_min(week_end, struct_pack(a := -revenue, b := week_end)) AS label, max(revenue) AS revenue FROM w
UNION ALL
SELECT 'month', arg_min(month_end, struct_pack(a := -revenue, b := month_end)), max(revenue) FROM m
"""


def linear_trend(orders: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Least-squares line of daily revenue on day number, leaving out |z| > 3 days."""
    daily = daily_series(orders, "order_date", "order_amount")
    stats = daily.agg(F.min("date").alias("_first"), F.avg("revenue").alias("_mu"),
                      F.stddev_pop("revenue").alias("_sd"))
    d = daily.crossJoin(F.broadcast(stats))
    z = F.abs(F.col("revenue") - F.col("_mu")) / F.when(F.col("_sd") != 0, F.col("_sd"))
    kept = d.where(~F.coalesce(z > z_limit, F.lit(False))).withColumn("x", F.datediff("date", "_first").cast("double"))
    return kept.agg(F.regr_slope("revenue", "x").alias("slope"), F.regr_intercept("revenue", "x").alias("intercept"),
                    F.count(F.lit(1)).alias("days"))


LINEAR_TREND_SQL = f"""
WITH d AS ({_D_DAILY}),
s AS (SELECT min(date) AS first, avg(revenue) AS mu, stddev_pop(revenue) AS sd FROM d),
k AS (SELECT d.*, CAST(d.date - s.first AS DOUBLE) AS x FROM d, s
      WHERE NOT coalesce(abs(d.revenue - s.mu) / nullif(s.sd, 0) > 3, false))
SELECT regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept, count(*) AS days FROM k
"""


# --------------------------------------------------------------------------- calendar features
def datetime_features(purchases: DataFrame, inactive_days: int = 14) -> DataFrame:
    """Day name, Monday-based weekday, hour, ISO week and recency per transaction."""
    rows = purchases.where(F.col("transaction_date").isNotNull())
    as_of = rows.agg((F.max("transaction_date") + F.expr("INTERVAL 1 DAY")).alias("_as_of"))
    last_seen = (rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.max("transaction_date").alias("_last")))
    enriched = rows.crossJoin(F.broadcast(as_of)).join(last_seen, "customer_id", "left")
    cds = whole_days_between("_last", "_as_of")
    return enriched.select(
        "transaction_id", "transaction_date", day_name("transaction_date").alias("day_name"),
        weekday_monday0("transaction_date").alias("weekday"), F.hour("transaction_date").alias("hour"),
        F.weekofyear("transaction_date").alias("iso_week"),
        whole_days_between("transaction_date", "_as_of").alias("days_since"),
        cds.alias("customer_days_since"), (cds > inactive_days).alias("inactive"))


DATETIME_FEATURE_JOB_SQL = """
WITH r AS (SELECT * FROM purchases WHERE transaction_date IS NOT NULL),
a AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS as_of FROM r),
l AS (SELECT customer_id, max(transaction_date) AS last FROM r WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT r.transaction_id, r.transaction_date, dayname(r.transaction_date) AS day_name,
       CAST(isodow(r.transaction_date) - 1 AS INTEGER) AS weekday, CAST(hour(r.transaction_date) AS INTEGER) AS hour,
       CAST(weekofyear(r.transaction_date) AS INTEGER) AS iso_week,
       CAST(floor((epoch_us(a.as_of) - epoch_us(r.transaction_date)) / 86400000000) AS INTEGER) AS days_since,
       CAST(floor((epoch_us(a.as_of) - epoch_us(l.last)) / 86400000000) AS INTEGER) AS customer_days_since,
       floor((epoch_us(a.as_of) - epoch_us(l.last)) / 86400000000) > 14 AS inactive
FROM r CROSS JOIN a LEFT JOIN l ON r.customer_id = l.customer_id
"""


def temporal_volume(purchases: DataFrame) -> DataFrame:
    """Transaction counts by hour of day and by day of week, one long table."""
    rows = purchases.where(F.col("transaction_date").isNotNull())
    cells = rows.groupBy(F.hour("transaction_date").alias("_h"), day_name("transaction_date").alias("_d")).count()
    by_hour = cells.groupBy(F.lit("hour").alias("kind"), F.col("_h").cast("string").alias("bucket")).agg(
        F.sum("count").alias("transactions"))
    by_day = cells.groupBy(F.lit("day").alias("kind"), F.col("_d").alias("bucket")).agg(
        F.sum("count").alias("transactions"))
    return by_hour.unionByName(by_day)


TEMPORAL_VOLUME_SQL = """
SELECT 'hour' AS kind, CAST(hour(transaction_date) AS VARCHAR) AS bucket, count(*) AS transactions
FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'day', dayname(transaction_date), count(*) FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 2
"""


def day_hour_activity(purchases: DataFrame, top: int = 3) -> DataFrame:
    """Revenue, count and mean per weekday-hour cell with the top cells by count and by revenue."""
    rows = purchases.where(F.col("transaction_date").isNotNull())
    cells = rows.groupBy(day_name("transaction_date").alias("day_name"),
                         weekday_monday0("transaction_date").alias("_wd"),
                         F.hour("transaction_date").alias("hour")).agg(
        F.sum(nan_to_null("amount")).alias("revenue"), F.count(F.lit(1)).alias("transactions"),
        F.avg(nan_to_null("amount")).alias("mean_amount"))
    by_count = F.row_number().over(Window.orderBy(F.col("transactions").desc(), "_wd", "hour"))
    by_rev = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), "_wd", "hour"))
    cells = cells.withColumn("_c", by_count).withColumn("_r", by_rev)
    return cells.select("day_name", "hour", "revenue", "transactions", "mean_amount",
                        F.when(F.col("_c") <= top, F.col("_c")).cast("int").alias("top_by_count"),
                        F.when(F.col("_r") <= top, F.col("_r")).cast("int").alias("top_by_revenue"))


DAY_HOUR_ACTIVITY_SQL = """
WITH c AS (SELECT dayname(transaction_date) AS day_name, isodow(transaction_date) AS wd,
                  CAST(hour(transaction_date) AS INTEGER) AS hour,
                  sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS revenue, count(*) AS transactions,
                  avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_amount
           FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (ORDER BY transactions DESC, wd, hour) AS rc,
              row_number() OVER (ORDER BY revenue DESC NULLS LAST, wd, hour) AS rr FROM c)
SELECT day_name, hour, revenue, transactions, mean_amount,
       CAST(CASE WHEN rc <= 3 THEN rc END AS INTEGER) AS top_by_count,
       CAST(CASE WHEN rr <= 3 THEN rr END AS INTEGER) AS top_by_revenue FROM r
"""


def hour_day_pivot(purchases: DataFrame) -> DataFrame:
    """Hour by weekday matrix of revenue, zero where empty (the seven columns are fixed)."""
    rows = purchases.where(F.col("transaction_date").isNotNull()).select(
        F.hour("transaction_date").alias("hour"), day_name("transaction_date").alias("_d"),
        nan_to_null("amount").alias("amount"))
    wide = rows.groupBy("hour").pivot("_d", WEEKDAYS).agg(F.sum("amount"))
    return wide.select("hour", *[F.coalesce(F.col(d), F.lit(0.0)).alias(d) for d in WEEKDAYS])


HOUR_DAY_PIVOT_SQL = "SELECT CAST(hour(transaction_date) AS INTEGER) AS hour, " + ", ".join(
    f"coalesce(sum(CASE WHEN dayname(transaction_date) = '{d}' AND NOT isnan(amount) THEN amount END), 0.0) AS {d}"
    for d in WEEKDAYS) + " FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 1"


def impute_forward_fill(logins: DataFrame) -> DataFrame:
    """Each user's last known session length carried forward in login order."""
    rows = logins.select("login_id", "user_id", "login_at", "session_seconds")
    filled = forward_fill(rows, "session_seconds", ["login_at", "login_id"], "session_seconds_filled", by=["user_id"])
    return filled.select("login_id", "user_id", "login_at", "session_seconds_filled")


def monthly_resample(df: DataFrame, date_col: str = "order_date", value_col: str = "order_amount") -> DataFrame:
    """Sum, count and mean per calendar month labelled by its last day; empty months show 0, 0 and null."""
    rows = df.where(F.col(date_col).isNotNull())
    monthly = rows.groupBy(F.last_day(date_col).alias("month_end")).agg(
        F.sum(nan_to_null(value_col)).alias("_rev"), F.count(F.lit(1)).alias("_n"),
        F.avg(nan_to_null(value_col)).alias("mean_amount"))
    bounds = monthly.agg(F.min("month_end").alias("_lo"), F.max("month_end").alias("_hi"))
    cal = bounds.select(F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("_first"))
    cal = cal.select(F.last_day("_first").alias("month_end"))
    return cal.join(monthly, "month_end", "left").select(
        "month_end", F.coalesce("_rev", F.lit(0.0)).alias("revenue"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"), "mean_amount")


MONTHLY_RESAMPLE_SQL = """
WITH m AS (SELECT last_day(order_date) AS month_end, sum(order_amount) AS rev, count(*) AS n,
                  avg(order_amount) AS mean_amount FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', (SELECT min(month_end) FROM m)) AS DATE),
                                                 CAST(date_trunc('month', (SELECT max(month_end) FROM m)) AS DATE),
                                                 INTERVAL 1 MONTH)) AS DATE)) AS month_end)
SELECT c.month_end, coalesce(m.rev, 0.0) AS revenue, coalesce(m.n, 0) AS orders, m.mean_amount
FROM c LEFT JOIN m USING (month_end)
"""


def run_monthly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_resample(Tables(spark, tables_dir).order_headers)


# --------------------------------------------------------------------------- table bindings
def run_rolling_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_revenue_series(Tables(spark, tables_dir).order_headers)


def run_trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_summary(order_revenue_series(Tables(spark, tables_dir).order_headers))


def run_weekly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_resample(Tables(spark, tables_dir).order_headers)


def run_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_change(Tables(spark, tables_dir).order_headers)


def run_peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = Tables(spark, tables_dir).order_headers
    return peak_periods(weekly_resample(orders), monthly_change(orders))


def run_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_trend(Tables(spark, tables_dir).order_headers)


def run_datetime_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datetime_features(Tables(spark, tables_dir).purchases)


def run_temporal_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal_volume(Tables(spark, tables_dir).purchases)


def run_day_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_hour_activity(Tables(spark, tables_dir).purchases)


def run_hour_day_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_day_pivot(Tables(spark, tables_dir).purchases)


def run_impute_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_forward_fill(Tables(spark, tables_dir).logins)
