"""Anomaly detection on daily metrics and root-cause analysis of payment failures.

Daily and hourly figures are aggregates of the feed.  The root-cause chain
(problem day, then hour, then method) reads only its tiny decisions on the
driver (one day, at most 24 hourly rates) and turns each into a literal
range on ``transaction_date``, so later steps scan only the row groups of
the chosen day or hour.  The anomaly series work on the latest 30 days of a
daily aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import is_paid, nan_to_null, ts_lit
from kpiforge.sources.tables import Tables

DIMENSIONS = ["payment_method", "region", "device_type", "customer_type"]

_D_AMT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
_D_PAID = "coalesce(lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'success', false)"


def daily_feed_metrics(purchases: DataFrame) -> DataFrame:
    """Per transaction date: daily_revenue (non-null amounts, 0 if none) and transaction_count."""
    return (purchases.where(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("date"))
            .agg(F.coalesce(F.sum(nan_to_null("amount")), F.lit(0.0)).alias("daily_revenue"),
                 F.count(F.lit(1)).alias("transaction_count")))


def latest_dates(daily: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest dates of a daily series (a small top-k)."""
    return daily.orderBy(F.col("date").desc()).limit(n)


def severity(z: Column) -> Column:
    return (F.when(z > 3, "CRITICAL").when(z > 2, "HIGH").when(z > 1.5, "MEDIUM").otherwise("LOW"))


def zscore_anomalies(series: DataFrame, value_col: str, threshold: float = 2.0) -> DataFrame:
    """Absolute z against the series' own mean and sample deviation; z is 0 when the deviation is 0."""
    stats = series.agg(F.avg(value_col).alias("_mu"), F.stddev_samp(value_col).alias("_sd"))
    out = series.crossJoin(F.broadcast(stats))
    z = F.when(F.coalesce(F.col("_sd"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.abs(F.col(value_col) - F.col("_mu")) / F.col("_sd"))
    return out.withColumn("z", z).withColumn("is_anomaly", F.col("z") > threshold)


def anomaly_log(purchases: DataFrame, last: int = 30, metric: str = "daily_revenue") -> DataFrame:
    """Last ``last`` dates of a daily metric with expected range, z, severity and status OPEN."""
    recent = latest_dates(daily_feed_metrics(purchases), last)
    scored = zscore_anomalies(recent, metric)
    return scored.select(
        "date", F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"),
        (F.col("_mu") - 2 * F.col("_sd")).alias("expected_low"), (F.col("_mu") + 2 * F.col("_sd")).alias("expected_high"),
        "z", "is_anomaly", severity(F.col("z")).alias("severity"), F.lit("OPEN").alias("status"))


_D_DAILY = f"""
  SELECT CAST(transaction_date AS DATE) AS date, coalesce(sum({_D_AMT}), 0.0) AS daily_revenue,
         count(*) AS transaction_count
  FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 1"""

ANOMALY_MONITOR_JOB_SQL = f"""
WITH d AS ({_D_DAILY}),
r AS (SELECT * FROM d ORDER BY date DESC LIMIT 30),
s AS (SELECT avg(daily_revenue) AS mu, stddev_samp(daily_revenue) AS sd FROM r),
z AS (SELECT r.*, s.mu, s.sd,
             CASE WHEN coalesce(s.sd, 0) = 0 THEN 0.0 ELSE abs(r.daily_revenue - s.mu) / s.sd END AS z FROM r, s)
SELECT date, 'daily_revenue' AS metric, daily_revenue AS value, mu - 2 * sd AS expected_low, mu + 2 * sd AS expected_high,
       z, z > 2 AS is_anomaly,
       CASE WHEN z > 3 THEN 'CRITICAL' WHEN z > 2 THEN 'HIGH' WHEN z > 1.5 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       'OPEN' AS status FROM z
"""


def anomaly_band_series(purchases: DataFrame, last: int = 30, window: int = 7) -> DataFrame:
    """Last dates of revenue with a trailing mean (null until full) and a two-sigma band."""
    recent = latest_dates(daily_feed_metrics(purchases), last)
    scored = zscore_anomalies(recent, "daily_revenue")
    w = Window.orderBy("date").rowsBetween(-(window - 1), 0)
    rolling = F.when(F.count(F.lit(1)).over(w) >= window, F.avg("daily_revenue").over(w))
    return scored.select("date", "daily_revenue", rolling.alias("rolling_7"),
                         (F.col("_mu") - 2 * F.col("_sd")).alias("band_low"),
                         (F.col("_mu") + 2 * F.col("_sd")).alias("band_high"), "is_anomaly")


ANOMALY_BAND_SERIES_SQL = f"""
WITH d AS ({_D_DAILY}),
r AS (SELECT * FROM d ORDER BY date DESC LIMIT 30),
s AS (SELECT avg(daily_revenue) AS mu, stddev_samp(daily_revenue) AS sd FROM r)
SELECT date, daily_revenue,
       CASE WHEN count(*) OVER w >= 7 THEN avg(daily_revenue) OVER w END AS rolling_7,
       mu - 2 * sd AS band_low, mu + 2 * sd AS band_high,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE abs(daily_revenue - mu) / sd END > 2 AS is_anomaly
FROM r, s
WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def band_alerts(purchases: DataFrame, signups: DataFrame, rules: DataFrame) -> DataFrame:
    """Latest day's revenue, transactions and signups against the configured bands."""
    daily = daily_feed_metrics(purchases)
    latest = daily.orderBy(F.col("date").desc()).limit(1)
    signup_days = signups.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("signup_rate"))
    day = latest.join(signup_days, "date", "left").select(
        "date", F.col("daily_revenue").cast("double").alias("daily_revenue"),
        F.col("transaction_count").cast("double").alias("transaction_count"),
        F.coalesce("signup_rate", F.lit(0)).cast("double").alias("signup_rate"))
    metrics = day.unpivot(["date"], ["daily_revenue", "transaction_count", "signup_rate"], "metric", "value")
    bands = rules.where(F.col("rule_set") == "band").select("metric", "low_value", "high_value")
    j = metrics.join(F.broadcast(bands), "metric")
    alert = (F.when(F.col("value") < F.col("low_value"), "BELOW_MIN")
             .when(F.col("value") > F.col("high_value"), "ABOVE_MAX"))
    sev = F.when(alert == "BELOW_MIN", "HIGH").when(alert == "ABOVE_MAX", "MEDIUM")
    return j.select("date", "metric", "value", alert.alias("alert"), sev.alias("severity")).where(
        F.col("alert").isNotNull())


BAND_ALERTS_SQL = f"""
WITH d AS ({_D_DAILY}),
l AS (SELECT * FROM d ORDER BY date DESC LIMIT 1),
s AS (SELECT count(*) AS n FROM signups WHERE CAST(created_at AS DATE) = (SELECT date FROM l)),
m AS (SELECT date, 'daily_revenue' AS metric, CAST(daily_revenue AS DOUBLE) AS value FROM l UNION ALL
      SELECT date, 'transaction_count', transaction_count FROM l UNION ALL
      SELECT (SELECT date FROM l), 'signup_rate', n FROM s),
j AS (SELECT m.*, CASE WHEN m.value < r.low_value THEN 'BELOW_MIN' WHEN m.value > r.high_value THEN 'ABOVE_MAX' END AS alert
      FROM m JOIN metric_rules r ON r.metric = m.metric AND r.rule_set = 'band')
SELECT date, metric, value, alert, CASE alert WHEN 'BELOW_MIN' THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM j WHERE alert IS NOT NULL
"""


# --------------------------------------------------------------------------- root cause
def investigation_rows(purchases: DataFrame, start=None, end=None) -> DataFrame:
    """Feed rows with a date (optionally bounded), a success flag, date and hour."""
    rows = purchases.where(F.col("transaction_date").isNotNull())
    if start is not None:
        rows = rows.where(F.col("transaction_date") >= F.to_date(F.lit(str(start))).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("transaction_date") < F.date_add(F.to_date(F.lit(str(end))), 1).cast("timestamp_ntz"))
    return (rows.withColumn("_ok", is_paid("payment_status"))
            .withColumn("_day", F.to_date("transaction_date"))
            .withColumn("_hour", F.hour("transaction_date")))


def _rate(ok: str = "_ok") -> Column:
    return F.avg(F.col(ok).cast("double"))


WINDOW_SCHEMA = ("problem_day date, problem_hour int, hour_success_rate double, before_rate double, "
                 "after_rate double")


def locate_incident(rows: DataFrame) -> dict:
    """The problem day and hour as plain values.

    Each decision of the chain is tiny (one row per day, then at most 24
    hourly rates), so it is read on the driver and the next step filters the
    bare ``transaction_date`` column with literals: the Parquet scan then skips
    every row group outside the day or hour instead of joining all rows.
    """
    daily = rows.groupBy("_day").agg(_rate().alias("_r"))
    stats = daily.agg(F.avg("_r").alias("_mu"), F.stddev_samp("_r").alias("_sd"))
    pick = daily.crossJoin(F.broadcast(stats)).agg(
        F.min(F.when(F.col("_r") < F.col("_mu") - F.col("_sd"), F.col("_day"))).alias("_below"),
        F.min_by("_day", F.struct("_r", "_day")).alias("_worst")).first()
    day = pick["_below"] or pick["_worst"]
    info = {"problem_day": day, "problem_hour": None, "hour_success_rate": None, "before_rate": None,
            "after_rate": None}
    if day is None:
        return info
    hourly = {r["_hour"]: r["_r"] for r in day_rows(rows, day).groupBy("_hour").agg(_rate().alias("_r")).collect()}
    hour = min(hourly, key=lambda h: (hourly[h], h))
    info.update(problem_hour=int(hour), hour_success_rate=hourly[hour], before_rate=hourly.get(max(0, hour - 1)),
                after_rate=hourly.get(min(23, hour + 1)))
    return info


def _day_start(day) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def day_rows(rows: DataFrame, day) -> DataFrame:
    lo = _day_start(day)
    ts = F.col("transaction_date")
    return rows.where((ts >= ts_lit(lo)) & (ts < ts_lit(lo + dt.timedelta(days=1))))


def hour_bounds(info: dict) -> tuple[dt.datetime, dt.datetime] | None:
    if info["problem_day"] is None or info["problem_hour"] is None:
        return None
    lo = _day_start(info["problem_day"]) + dt.timedelta(hours=info["problem_hour"])
    return lo, lo + dt.timedelta(hours=1)


def window_rows(rows: DataFrame, info: dict) -> DataFrame:
    """Rows inside the problem day and hour (none when there is no incident)."""
    bounds = hour_bounds(info)
    if bounds is None:
        return rows.limit(0)
    ts = F.col("transaction_date")
    return rows.where((ts >= ts_lit(bounds[0])) & (ts < ts_lit(bounds[1])))


def problem_window(rows: DataFrame) -> DataFrame:
    """One row: problem_day, problem_hour, hour_success_rate, before_rate, after_rate."""
    info = locate_incident(rows)
    return rows.sparkSession.createDataFrame([tuple(info.values())], WINDOW_SCHEMA)


def affected_method(in_window: DataFrame, limit: float = 0.5) -> DataFrame:
    """One row: the alphabetically first payment method with a success rate under ``limit``."""
    rates = in_window.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(_rate().alias("_r"))
    return rates.agg(F.min(F.when(F.col("_r") < limit, F.col("payment_method"))).alias("affected_method"))


def top_error(in_window: DataFrame) -> DataFrame:
    """One row: the most frequent error among failures in the window and its share."""
    errs = (in_window.where(~F.col("_ok") & F.col("error_message").isNotNull())
            .groupBy("error_message").agg(F.count(F.lit(1)).alias("_n")))
    return errs.agg(F.min_by("error_message", F.struct(-F.col("_n"), F.col("error_message"))).alias("top_error"),
                    F.try_divide(F.max("_n").cast("double"), F.sum("_n")).alias("top_error_share"))


def root_cause(purchases: DataFrame, start=None, end=None, info: dict | None = None) -> DataFrame:
    """The incident summary: day, hour, its rate and neighbours, affected method and dominant error."""
    rows = investigation_rows(purchases, start, end)
    info = info or locate_incident(rows)
    window = rows.sparkSession.createDataFrame([tuple(info.values())], WINDOW_SCHEMA)
    inside = window_rows(rows, info)
    return window.crossJoin(affected_method(inside)).crossJoin(top_error(inside)).select(
        "problem_day", "problem_hour", "hour_success_rate", "before_rate", "after_rate", "affected_method",
        "top_error", "top_error_share")


_D_ROWS = f"""
  SELECT *, {_D_PAID} AS ok, CAST(transaction_date AS DATE) AS day, CAST(hour(transaction_date) AS INTEGER) AS hr
  FROM purchases WHERE transaction_date IS NOT NULL"""

_D_WINDOW = f"""
r AS ({_D_ROWS}),
d AS (SELECT day, avg(CAST(ok AS DOUBLE)) AS rate FROM r GROUP BY 1),
s AS (SELECT avg(rate) AS mu, stddev_samp(rate) AS sd FROM d),
pd AS (SELECT coalesce((SELECT min(day) FROM d, s WHERE rate < mu - sd),
                       (SELECT day FROM d ORDER BY rate, day LIMIT 1)) AS problem_day),
h AS (SELECT hr, avg(CAST(ok AS DOUBLE)) AS rate FROM r WHERE day = (SELECT problem_day FROM pd) GROUP BY 1),
ph AS (SELECT hr AS problem_hour, rate AS hour_success_rate FROM h ORDER BY rate, hr LIMIT 1),
win AS (SELECT * FROM r WHERE day = (SELECT problem_day FROM pd) AND hr = (SELECT problem_hour FROM ph))"""

ROOT_CAUSE_JOB_SQL = f"""
WITH {_D_WINDOW},
m AS (SELECT payment_method, avg(CAST(ok AS DOUBLE)) AS rate FROM win WHERE payment_method IS NOT NULL GROUP BY 1),
e AS (SELECT error_message, count(*) AS n FROM win WHERE NOT ok AND error_message IS NOT NULL GROUP BY 1)
SELECT (SELECT problem_day FROM pd) AS problem_day, ph.problem_hour, ph.hour_success_rate,
       (SELECT rate FROM h WHERE hr = greatest(ph.problem_hour - 1, 0)) AS before_rate,
       (SELECT rate FROM h WHERE hr = least(ph.problem_hour + 1, 23)) AS after_rate,
       (SELECT min(payment_method) FROM m WHERE rate < 0.5) AS affected_method,
       (SELECT error_message FROM e ORDER BY n DESC, error_message LIMIT 1) AS top_error,
       (SELECT CAST(max(n) AS DOUBLE) / sum(n) FROM e) AS top_error_share
FROM ph
"""


def _dimension_long(rows: DataFrame, extra: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                  for d in DIMENSIONS])).alias("_d")
    return rows.select(*extra, stacked).select(*extra, "_d.dimension", "_d.value").where(F.col("value").isNotNull())


def incident_segments(purchases: DataFrame, start=None, end=None, info: dict | None = None) -> DataFrame:
    """Success rate and volume per value of each dimension inside the incident hour."""
    rows = investigation_rows(purchases, start, end)
    inside = window_rows(rows, info or locate_incident(rows))
    long = _dimension_long(inside, ["_ok"])
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("transactions"),
                                                  _rate().alias("success_rate"))


INCIDENT_SEGMENTS_SQL = f"""
WITH {_D_WINDOW},
l AS (SELECT 'payment_method' AS dimension, payment_method AS value, ok FROM win UNION ALL
      SELECT 'region', region, ok FROM win UNION ALL
      SELECT 'device_type', device_type, ok FROM win UNION ALL
      SELECT 'customer_type', customer_type, ok FROM win)
SELECT dimension, value, count(*) AS transactions, avg(CAST(ok AS DOUBLE)) AS success_rate
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
"""


def incident_crosstab(purchases: DataFrame, start=None, end=None, info: dict | None = None) -> DataFrame:
    """Counts of each dimension value inside and outside the incident hour, with margins."""
    rows = investigation_rows(purchases, start, end)
    bounds = hour_bounds(info or locate_incident(rows))
    ts = F.col("transaction_date")
    inside = (F.coalesce((ts >= ts_lit(bounds[0])) & (ts < ts_lit(bounds[1])),
                         F.lit(False)) if bounds else F.lit(False))
    flagged = purchases.withColumn("in_window", inside)
    long = _dimension_long(flagged, ["in_window"])
    sets = [["dimension", "value", "in_window"], ["dimension", "value"], ["dimension", "in_window"], ["dimension"]]
    return long.groupingSets(sets, "dimension", "value", "in_window").agg(F.count(F.lit(1)).alias("transactions"))


INCIDENT_CROSSTAB_SQL = f"""
WITH {_D_WINDOW},
f AS (SELECT *, coalesce(CAST(transaction_date AS DATE) = (SELECT problem_day FROM pd)
                         AND hour(transaction_date) = (SELECT problem_hour FROM ph), false) AS in_window FROM purchases),
l AS (SELECT 'payment_method' AS dimension, payment_method AS value, in_window FROM f UNION ALL
      SELECT 'region', region, in_window FROM f UNION ALL
      SELECT 'device_type', device_type, in_window FROM f UNION ALL
      SELECT 'customer_type', customer_type, in_window FROM f)
SELECT dimension, value, in_window, count(*) AS transactions FROM l WHERE value IS NOT NULL
GROUP BY GROUPING SETS ((dimension, value, in_window), (dimension, value), (dimension, in_window), (dimension))
"""


def incident_timeline(purchases: DataFrame, start=None, end=None, info: dict | None = None) -> DataFrame:
    """Hourly success % on the incident day: overall, the affected method and the rest."""
    rows = investigation_rows(purchases, start, end)
    info = info or locate_incident(rows)
    if info["problem_day"] is None:
        return rows.limit(0).select(F.lit(0).alias("hour"), *[F.lit(0.0).alias(c) for c in
                                                            ("overall_pct", "affected_pct", "other_pct")])
    method = affected_method(window_rows(rows, info))
    on_day = day_rows(rows, info["problem_day"]).crossJoin(F.broadcast(method))
    is_aff = F.col("payment_method") == F.col("affected_method")
    ok = F.col("_ok").cast("double") * 100.0
    return on_day.groupBy(F.col("_hour").cast("int").alias("hour")).agg(
        F.avg(ok).alias("overall_pct"),
        F.avg(F.when(is_aff, ok)).alias("affected_pct"),
        F.avg(F.when(F.col("payment_method").isNotNull() & ~F.coalesce(is_aff, F.lit(False)), ok)).alias("other_pct"))


INCIDENT_TIMELINE_SQL = f"""
WITH {_D_WINDOW},
m AS (SELECT payment_method, avg(CAST(ok AS DOUBLE)) AS rate FROM win WHERE payment_method IS NOT NULL GROUP BY 1),
am AS (SELECT min(payment_method) FILTER (WHERE rate < 0.5) AS affected_method FROM m)
SELECT hr AS hour, avg(CAST(ok AS DOUBLE) * 100.0) AS overall_pct,
       avg(CASE WHEN payment_method = (SELECT affected_method FROM am) THEN CAST(ok AS DOUBLE) * 100.0 END) AS affected_pct,
       avg(CASE WHEN payment_method IS NOT NULL
                 AND NOT coalesce(payment_method = (SELECT affected_method FROM am), false)
                THEN CAST(ok AS DOUBLE) * 100.0 END) AS other_pct
FROM r WHERE day = (SELECT problem_day FROM pd) GROUP BY 1
"""


# --------------------------------------------------------------------------- table bindings
def run_anomaly_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly_log(Tables(spark, tables_dir).purchases)


def run_anomaly_band_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly_band_series(Tables(spark, tables_dir).purchases)


def run_band_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return band_alerts(t.purchases, t.signups, t.metric_rules)


def run_root_cause_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause(Tables(spark, tables_dir).purchases)


def run_incident_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_segments(Tables(spark, tables_dir).purchases)


def run_incident_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_crosstab(Tables(spark, tables_dir).purchases)


def run_incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_timeline(Tables(spark, tables_dir).purchases)
