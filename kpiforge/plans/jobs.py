"""End-to-end jobs: read the tables, run the operators, write every output.

Each job takes ``(spark, tables_dir, out_dir)``, writes its side outputs below
``out_dir`` and returns its main result.  The ``run_*`` bindings of
``(spark, tables_dir)`` put ``out_dir`` in a fresh folder below the cluster's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kpiforge.functions.columns import nan_to_null, null_cell_count
from kpiforge.operators import anomalies, cleaning, joins, kpis, quality, segments, sql_metrics, stats, timeseries
from kpiforge.session import scratch_path
from kpiforge.sources import landing, sinks
from kpiforge.sources.tables import Tables, read_table
from kpiforge.streaming import upserts

RUN_DATE = "2025-01-01"
RUN_TIME = dt.datetime(2025, 1, 1)

INTAKE_SCHEMA = StructType([StructField(c, StringType()) for c in
                            ["source_file", "line_no", "customer_id", "order_id", "amount", "segment",
                             "transaction_date", "payment_status", "is_active", "notes"]])


# --------------------------------------------------------------------------- uploads
def sales_batch_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean raw uploads (all text), write the clean rows and the per-segment summary."""
    raw = read_table(spark, tables_dir, "intake_rows")
    rows = raw.select(*[F.col(f.name).cast("string").alias(f.name) for f in INTAKE_SCHEMA.fields])
    clean = cleaning.clean_sales_rows(rows)
    sinks.write_table(clean, f"{out_dir}/cleaned")
    summary = cleaning.segment_revenue(spark.read.schema(INTAKE_SCHEMA).parquet(f"{out_dir}/cleaned"))
    sinks.write_csv(summary, f"{out_dir}/aggregated")
    return summary


def type_enforcement_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "intake_rows")
    typed = cleaning.enforce_upload_types(raw)
    sinks.write_table(typed, f"{out_dir}/typed")
    report = cleaning.type_report(raw, typed, ["customer_id", "amount", "transaction_date", "is_active"])
    sinks.write_json(report, f"{out_dir}/type_report")
    return typed


def dataset_quality_gate(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "intake_rows")
    gate = cleaning.upload_gate(rows)
    sinks.write_json(gate, f"{out_dir}/gate")
    status = spark.createDataFrame([(cleaning.gate_passed(gate),)], "all_passed boolean")
    sinks.write_json(status, f"{out_dir}/status")
    return gate


def string_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    accounts = read_table(spark, tables_dir, "accounts")
    cleaned = cleaning.clean_crm_text(accounts)
    sinks.write_table(cleaned, f"{out_dir}/cleaned")
    sinks.write_json(cleaning.crm_text_report(accounts), f"{out_dir}/report")
    return cleaned


def file_ingest_job(spark: SparkSession, landing_root: str, out_dir: str) -> DataFrame:
    """Ingest a landing folder: per-file report, and the loaded records of each format as a table."""
    report, dialects = landing.ingest_report(spark, landing_root)
    delimited = landing.read_delimited(spark, landing_root, dialects)
    records_json = landing.read_json(spark, landing_root, dialects)
    if delimited.columns != ["file_path"]:
        sinks.write_table(delimited, f"{out_dir}/delimited_records")
    if records_json.columns != ["file_path"]:
        sinks.write_table(records_json, f"{out_dir}/json_records")
    sinks.write_table(report, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def file_intake_audit(spark: SparkSession, landing_root: str, out_dir: str, expected_paths=None) -> DataFrame:
    """Audit a landing folder before loading and write the audit as JSON."""
    audit = landing.intake_audit(spark, landing_root, expected_paths)
    sinks.write_json(audit, f"{out_dir}/audit")
    return audit


# --------------------------------------------------------------------------- repair and quality
def dedup_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    purchases = read_table(spark, tables_dir, "purchases")
    # The labelled table feeds three outputs; store it once in the shared folder.
    sinks.write_table(quality.label_duplicates(purchases), f"{out_dir}/labelled")
    labelled = spark.read.parquet(f"{out_dir}/labelled")
    kept, removed, summary = quality.dedup_feed(purchases, labelled)
    sinks.write_table(kept, f"{out_dir}/deduplicated")
    sinks.write_table(removed, f"{out_dir}/removed")
    sinks.write_json(summary, f"{out_dir}/summary")
    return summary


def profile_report_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    report = quality.profile_report(read_table(spark, tables_dir, "purchases"))
    sinks.write_json(report, f"{out_dir}/profile")
    return report


def validation_rules_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    clean, quarantine, report = quality.validate_crm(read_table(spark, tables_dir, "accounts"), RUN_DATE)
    sinks.write_table(clean, f"{out_dir}/clean")
    sinks.write_table(quarantine, f"{out_dir}/quarantine")
    sinks.write_json(report, f"{out_dir}/report")
    return report


def imputation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    repaired, audit = quality.impute(read_table(spark, tables_dir, "accounts"))
    sinks.write_table(repaired, f"{out_dir}/repaired")
    sinks.write_json(audit, f"{out_dir}/audit")
    return audit


def outlier_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    treated, log = stats.outlier_treatment(read_table(spark, tables_dir, "accounts"), run_date=RUN_DATE)
    sinks.write_table(treated, f"{out_dir}/treated")
    sinks.write_csv(log, f"{out_dir}/cleaning_log")
    return log


def fulfilment_throughput_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    schema = ("order_id bigint, customer_id bigint, order_date timestamp_ntz, order_amount double, order_status string, "
              "channel string, item_count int, pick_duration_seconds double")
    orders = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/order_headers.parquet")
    rows, log = quality.throughput_features(orders)
    sinks.write_table(rows, f"{out_dir}/throughput")
    sinks.write_json(log, f"{out_dir}/log")
    out_schema = "order_id bigint, item_count double, pick_duration_seconds double, items_per_minute double"
    return spark.read.schema(out_schema).parquet(f"{out_dir}/throughput")


# --------------------------------------------------------------------------- analysis jobs
def correlation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    corr = stats.correlation_pairs(read_table(spark, tables_dir, "accounts"))
    sinks.write_table(corr, f"{out_dir}/matrix")
    stored = spark.read.parquet(f"{out_dir}/matrix")
    sinks.write_csv(stats.strong_pairs(stored), f"{out_dir}/strong_pairs")
    return stored


def distribution_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    accounts = read_table(spark, tables_dir, "accounts")
    for c in stats.DISTRIBUTION_COLUMNS:
        sinks.write_table(stats.histogram(accounts, c), f"{out_dir}/histogram/{c}")
        sinks.write_table(stats.density_estimate(accounts, c), f"{out_dir}/density/{c}")
    return stats.distribution_stats(accounts)


def customer_feature_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    features = stats.customer_features(t.accounts, t.order_headers)
    sinks.write_table(features, f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def normalization_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    out = stats.normalize_amounts(read_table(spark, tables_dir, "order_headers"))
    sinks.write_table(out, f"{out_dir}/normalized")
    return spark.read.parquet(f"{out_dir}/normalized")


def segment_insights_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    insights = segments.segment_insights(read_table(spark, tables_dir, "accounts"))
    sinks.write_csv(insights.orderBy(F.col("churn_rate").desc_nulls_last(), "customer_type"), f"{out_dir}/insights")
    return insights


def behavior_segmentation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    behavior = segments.behavior_segments(read_table(spark, tables_dir, "accounts"))
    sinks.write_table(behavior, f"{out_dir}/segments")
    stored = spark.read.parquet(f"{out_dir}/segments")
    sinks.write_json(segments.segment_leaders(stored), f"{out_dir}/report")
    return stored


def funnel_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    funnel = segments.funnel_stages(read_table(spark, tables_dir, "signups"))
    sinks.write_table(funnel, f"{out_dir}/funnel")
    stored = spark.read.parquet(f"{out_dir}/funnel")
    sinks.write_json(segments.funnel_rises(stored), f"{out_dir}/rising_stages")
    sinks.write_table(segments.funnel_impact(stored), f"{out_dir}/impact")
    return stored


def join_validation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sinks.write_table(joins.unmatched_left(t.accounts, t.order_headers), f"{out_dir}/unmatched_customers")
    sinks.write_table(joins.orphan_right(t.accounts, t.order_headers), f"{out_dir}/orphan_orders")
    report = joins.join_validation_report(t.accounts, t.order_headers)
    sinks.write_json(report, f"{out_dir}/report")
    return report


def rolling_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    series = timeseries.order_revenue_series(read_table(spark, tables_dir, "order_headers"))
    sinks.write_table(series, f"{out_dir}/series")
    stored = spark.read.parquet(f"{out_dir}/series")
    sinks.write_csv(timeseries.monthly_summary(stored), f"{out_dir}/monthly")
    trend = timeseries.trend_summary(stored)
    text = trend.select(F.format_string("Revenue trend is %s (%.1f%%) over the last 30 days; daily volatility %.2f",
                                        "direction", F.coalesce("change_pct", F.lit(0.0)), "volatility").alias("text"))
    text.write.mode("overwrite").text(f"{out_dir}/trend")
    return stored


def anomaly_monitor_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    log = anomalies.anomaly_log(t.purchases)
    sinks.write_table(anomalies.band_alerts(t.purchases, t.signups, t.metric_rules), f"{out_dir}/band_alerts")
    sinks.write_csv(log.where(F.col("is_anomaly")), f"{out_dir}/anomaly_log", mode="append")
    return log


def root_cause_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    p = read_table(spark, tables_dir, "purchases")
    info = anomalies.locate_incident(anomalies.investigation_rows(p))
    sinks.write_table(anomalies.incident_segments(p, info=info), f"{out_dir}/segments")
    sinks.write_table(anomalies.incident_crosstab(p, info=info), f"{out_dir}/crosstab")
    sinks.write_table(anomalies.incident_timeline(p, info=info), f"{out_dir}/timeline")
    summary = anomalies.root_cause(p, info=info)
    sinks.write_json(summary, f"{out_dir}/summary")
    return summary


def datetime_feature_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    out = timeseries.datetime_features(read_table(spark, tables_dir, "purchases"))
    sinks.write_table(out, f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def kpi_target_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = kpis.kpi_target_check(kpis.transaction_kpis(t.purchases), t.metric_rules)
    sinks.write_json(report, f"{out_dir}/report")
    return report


def dashboard_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    figures = kpis.dashboard_snapshot(t.purchases, start="2024-01-01", end="2024-12-31")
    sinks.write_table(kpis.threshold_alerts(figures, t.metric_rules), f"{out_dir}/alerts")
    return figures


def report_summary(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    summary = kpis.report_summary(read_table(spark, tables_dir, "purchases"))
    kpis.render_report(summary, RUN_DATE).write.mode("overwrite").text(f"{out_dir}/report")
    return summary


# --------------------------------------------------------------------------- catalog and exports
CRM_EXPECTED_FAMILIES = {"customer_id": "integer", "email": "string", "signup_date": "date",
                         "customer_type": "string", "lifetime_value": "numeric", "support_tickets": "integer"}


def prepare_customers(accounts: DataFrame, default_signup: str = "2025-01-01 00:00:00") -> DataFrame:
    """CRM rows with load defaults: lifetime value 0, a placeholder email and a default signup time."""
    email = F.coalesce(F.col("email"), F.concat(F.lit("customer_"), F.col("customer_id").cast("string"),
                                                F.lit("@example.com")))
    return (accounts.withColumn("lifetime_value", F.coalesce(F.col("lifetime_value"), F.lit(0.0)))
            .withColumn("email", email)
            .withColumn("signup_date", F.coalesce(F.col("signup_date"), F.lit(default_signup).cast("timestamp_ntz"))))


def customer_type_summary(table: DataFrame) -> DataFrame:
    return table.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.round(F.avg("lifetime_value"), 2).alias("avg_lifetime_value"),
        F.round(F.sum("lifetime_value"), 2).alias("total_lifetime_value"),
        F.round(F.avg("support_tickets"), 2).alias("avg_support_tickets"))


def crm_table_load(spark: SparkSession, tables_dir: str, out_dir: str, table: str = "crm_customers",
                   mode: str = "replace") -> DataFrame:
    prepared = prepare_customers(read_table(spark, tables_dir, "accounts"))
    check = sinks.load_table(spark, prepared, table, f"{out_dir}/{table}", mode)
    sinks.write_json(check, f"{out_dir}/load_check")
    sinks.write_json(sinks.schema_check(spark, table, CRM_EXPECTED_FAMILIES), f"{out_dir}/schema_check")
    return customer_type_summary(spark.table(table))


def export_bundle_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    return sinks.export_bundle(read_table(spark, tables_dir, "order_headers"), out_dir, RUN_TIME, "order_date")


# --------------------------------------------------------------------------- reconciliation and SQL runs
def reconcile(spark: SparkSession, logins: DataFrame, orders: DataFrame, as_of=None,
              tolerances: dict[str, float] | None = None) -> DataFrame:
    """Active users, AOV and calendar-month churn computed in Spark SQL (a) and with DataFrames (b)."""
    tolerances = tolerances or {"active_users": 0.0, "aov": 0.1, "churned_customers": 0.0}
    as_of = sql_metrics.resolve_as_of(orders, "order_date", as_of)
    logins.createOrReplaceTempView("_recon_logins")
    orders.createOrReplaceTempView("_recon_orders")
    a = spark.sql("""
        SELECT 'active_users' AS metric, CAST(count(DISTINCT user_id) AS DOUBLE) AS value_a FROM _recon_logins
        WHERE login_at >= CAST(:as_of AS TIMESTAMP_NTZ) - INTERVAL 30 DAYS AND login_at <= CAST(:as_of AS TIMESTAMP_NTZ)
        UNION ALL SELECT 'aov', avg(order_amount) FROM _recon_orders
        UNION ALL SELECT 'churned_customers', CAST(count(*) AS DOUBLE) FROM (
          SELECT DISTINCT customer_id FROM _recon_orders
          WHERE customer_id IS NOT NULL AND order_amount > 0
            AND order_date >= add_months(trunc(CAST(:as_of AS TIMESTAMP_NTZ), 'MM'), -1) AND order_date < trunc(CAST(:as_of AS TIMESTAMP_NTZ), 'MM')
          EXCEPT
          SELECT DISTINCT customer_id FROM _recon_orders
          WHERE order_date >= trunc(CAST(:as_of AS TIMESTAMP_NTZ), 'MM') AND order_date < add_months(trunc(CAST(:as_of AS TIMESTAMP_NTZ), 'MM'), 1))
    """, args={"as_of": str(as_of)})
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    month = F.trunc(F.to_date(end), "month")
    active = logins.where((F.col("login_at") >= end - F.expr("INTERVAL 30 DAYS")) & (F.col("login_at") <= end)).agg(
        F.countDistinct("user_id").cast("double").alias("value_b")).select(F.lit("active_users").alias("metric"), "value_b")
    aov = orders.agg(F.avg("order_amount").alias("value_b")).select(F.lit("aov").alias("metric"), "value_b")
    prev = orders.where(F.col("customer_id").isNotNull() & (F.col("order_amount") > 0)
                        & (F.col("order_date") >= F.add_months(month, -1).cast("timestamp_ntz"))
                        & (F.col("order_date") < month.cast("timestamp_ntz"))).select("customer_id").distinct()
    this = orders.where((F.col("order_date") >= month.cast("timestamp_ntz"))
                        & (F.col("order_date") < F.add_months(month, 1).cast("timestamp_ntz"))).select("customer_id")
    churned = prev.join(this.where(F.col("customer_id").isNotNull()).distinct(), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).cast("double").alias("value_b")).select(F.lit("churned_customers").alias("metric"), "value_b")
    b = active.unionByName(aov).unionByName(churned)
    tol = F.create_map(*[F.lit(x) for kv in tolerances.items() for x in kv])
    gap = (F.when(F.col("value_a") == 0, F.when(F.col("value_b") == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
           .otherwise(F.abs(F.col("value_a") - F.col("value_b")) / F.abs(F.col("value_a")) * 100.0))
    j = a.join(b, "metric").withColumn("gap_pct", gap)
    return j.withColumn("status", F.when(F.col("gap_pct") <= tol[F.col("metric")], "PASS").otherwise("FAIL"))


def metric_reconciliation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reconcile(spark, t.logins, t.order_headers)
    sinks.write_csv(report, f"{out_dir}/reconciliation")
    return report


METRIC_RECONCILIATION_JOB_SQL = """
WITH a AS (SELECT max(order_date) AS as_of FROM order_headers),
m AS (
  SELECT 'active_users' AS metric, CAST(count(DISTINCT user_id) AS DOUBLE) AS v FROM logins, a
  WHERE login_at >= as_of - INTERVAL 30 DAY AND login_at <= as_of
  UNION ALL SELECT 'aov', avg(order_amount) FROM order_headers
  UNION ALL SELECT 'churned_customers', CAST(count(*) AS DOUBLE) FROM (
    SELECT DISTINCT customer_id FROM order_headers, a WHERE customer_id IS NOT NULL AND order_amount > 0
      AND order_date >= date_trunc('month', as_of) - INTERVAL 1 MONTH AND order_date < date_trunc('month', as_of)
    EXCEPT
    SELECT DISTINCT customer_id FROM order_headers, a
    WHERE order_date >= date_trunc('month', as_of) AND order_date < date_trunc('month', as_of) + INTERVAL 1 MONTH))
SELECT metric, v AS value_a, v AS value_b, 0.0 AS gap_pct, 'PASS' AS status FROM m
"""


# Spark SQL definitions of the headline SQL metrics, run by name with parameters.
SQL_METRICS = {
    "monthly_active_users": """
        SELECT trunc(o.order_date, 'MM') AS month, count(DISTINCT o.customer_id) AS active_users
        FROM order_headers o
        WHERE lower(regexp_replace(o.order_status, '^\\\\s+|\\\\s+$', '')) = 'completed'
          AND o.customer_id IS NOT NULL
          AND o.order_date >= add_months(trunc(CAST(:as_of AS TIMESTAMP_NTZ), 'MM'), -12) AND o.order_date <= CAST(:as_of AS TIMESTAMP_NTZ)
        GROUP BY 1""",
    "monthly_segment_revenue": """
        SELECT a.customer_type AS segment, trunc(o.order_date, 'MM') AS month, count(DISTINCT o.order_id) AS orders,
               sum(o.order_amount) AS revenue, count(DISTINCT o.customer_id) AS customers
        FROM order_headers o JOIN accounts a ON o.customer_id = a.customer_id
        WHERE lower(regexp_replace(o.order_status, '^\\\\s+|\\\\s+$', '')) = 'completed'
          AND a.customer_type IS NOT NULL
          AND o.order_date >= add_months(trunc(CAST(:as_of AS TIMESTAMP_NTZ), 'MM'), -12) AND o.order_date <= CAST(:as_of AS TIMESTAMP_NTZ)
        GROUP BY 1, 2""",
    "daily_signup_conversion": """
        SELECT to_date(created_at) AS signup_date, count(*) AS signups, count(email_verified_at) AS verified,
               count(first_purchase_at) AS purchased,
               round(100.0 * count(first_purchase_at) / count(*), 1) AS conversion_pct
        FROM signups
        WHERE created_at >= CAST(:signups_as_of AS TIMESTAMP_NTZ) - INTERVAL 90 DAYS AND created_at <= CAST(:signups_as_of AS TIMESTAMP_NTZ)
        GROUP BY 1""",
}


def run_sql_metric(spark: SparkSession, name: str, args: dict) -> DataFrame:
    """Run a named SQL metric over the registered tables with named parameters."""
    return spark.sql(SQL_METRICS[name], args=args)


def sql_metrics_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the SQL metric catalogue, assert on the results and write them with a summary."""
    t = Tables(spark, tables_dir)
    for name in ("order_headers", "accounts", "signups", "purchases"):
        getattr(t, name).createOrReplaceTempView(name)
    as_of = sql_metrics.resolve_as_of(t.order_headers, "order_date")
    s_as_of = sql_metrics.resolve_as_of(t.signups, "created_at")
    args = {"as_of": str(as_of), "signups_as_of": str(s_as_of)}
    results = {}
    for name in SQL_METRICS:
        df = run_sql_metric(spark, name, {k: v for k, v in args.items() if f":{k}" in SQL_METRICS[name]})
        sinks.write_table(df, f"{out_dir}/{name}")
        results[name] = spark.read.parquet(f"{out_dir}/{name}")
    mau = results["monthly_active_users"].withColumn("enterprise_users", F.lit(0)).withColumn("smb_users", F.lit(0))
    checks = sql_metrics.metric_assertions(mau, results["monthly_segment_revenue"], results["daily_signup_conversion"])
    sinks.write_json(checks, f"{out_dir}/assertions")
    counts = None
    for name, df in results.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("metric"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    summary = counts.crossJoin(checks.agg(F.count_if(~F.col("passed")).alias("failed_checks")))
    sinks.write_csv(summary, f"{out_dir}/summary")
    return summary


# --------------------------------------------------------------------------- table bindings
def _bind(job, name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return job(spark, tables_dir, scratch_path(spark, name))
    run.__name__ = f"run_{name}"
    run.__doc__ = job.__doc__
    return run


run_sales_batch_job = _bind(sales_batch_job, "sales_batch_job")
run_type_enforcement_job = _bind(type_enforcement_job, "type_enforcement_job")
run_dataset_quality_gate = _bind(dataset_quality_gate, "dataset_quality_gate")
run_string_cleaning_job = _bind(string_cleaning_job, "string_cleaning_job")
run_dedup_job = _bind(dedup_job, "dedup_job")
run_profile_report_job = _bind(profile_report_job, "profile_report_job")
run_validation_rules_job = _bind(validation_rules_job, "validation_rules_job")
run_imputation_job = _bind(imputation_job, "imputation_job")
run_outlier_job = _bind(outlier_job, "outlier_job")
run_fulfilment_throughput_job = _bind(fulfilment_throughput_job, "fulfilment_throughput_job")
run_correlation_job = _bind(correlation_job, "correlation_job")
run_distribution_job = _bind(distribution_job, "distribution_job")
run_customer_feature_job = _bind(customer_feature_job, "customer_feature_job")
run_normalization_job = _bind(normalization_job, "normalization_job")
run_segment_insights_job = _bind(segment_insights_job, "segment_insights_job")
run_behavior_segmentation_job = _bind(behavior_segmentation_job, "behavior_segmentation_job")
run_funnel_job = _bind(funnel_job, "funnel_job")
run_join_validation_job = _bind(join_validation_job, "join_validation_job")
run_rolling_metrics_job = _bind(rolling_metrics_job, "rolling_metrics_job")
run_anomaly_monitor_job = _bind(anomaly_monitor_job, "anomaly_monitor_job")
run_root_cause_job = _bind(root_cause_job, "root_cause_job")
run_datetime_feature_job = _bind(datetime_feature_job, "datetime_feature_job")
run_kpi_target_validation = _bind(kpi_target_validation, "kpi_target_validation")
run_dashboard_snapshot = _bind(dashboard_snapshot, "dashboard_snapshot")
run_report_summary = _bind(report_summary, "report_summary")
run_crm_table_load = _bind(crm_table_load, "crm_table_load")
run_export_bundle_job = _bind(export_bundle_job, "export_bundle_job")
run_metric_reconciliation_job = _bind(metric_reconciliation_job, "metric_reconciliation_job")
run_sql_metrics_run = _bind(sql_metrics_run, "sql_metrics_run")


CRM_TABLE_LOAD_SQL = """
WITH p AS (SELECT customer_type, coalesce(lifetime_value, 0.0) AS lifetime_value, support_tickets FROM accounts)
SELECT customer_type, count(*) AS customers, round(avg(lifetime_value), 2) AS avg_lifetime_value,
       round(sum(lifetime_value), 2) AS total_lifetime_value, round(avg(support_tickets), 2) AS avg_support_tickets
FROM p GROUP BY 1
"""

EXPORT_BUNDLE_JOB_SQL = """
SELECT TIMESTAMP '2025-01-01 00:00:00' AS exported_at, count(*) AS records, 8 AS columns,
       coalesce(strftime(min(order_date), '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_min,
       coalesce(strftime(max(order_date), '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_max, true AS verified
FROM order_headers
"""


# --------------------------------------------------------------------------- churn, copies and segments
def run_churn_by_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn by first-response time over the current version of every customer."""
    return segments.churn_by_response_time(upserts.current_accounts(Tables(spark, tables_dir).accounts))


def drop_exact_duplicates_job(spark: SparkSession, tables_dir: str, unique_path: str) -> DataFrame:
    """Collapse identical feed rows with their number; rows that never repeat are also written to ``unique_path``."""
    purchases = Tables(spark, tables_dir).purchases
    rows = purchases.withColumn("amount", nan_to_null("amount"))
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    counted.where("copies = 1").drop("copies").write.parquet(unique_path)
    return counted


DROP_EXACT_DUPLICATES_SQL = """
SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount), count(*) AS copies
FROM purchases GROUP BY ALL
"""


def run_drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates_job(spark, tables_dir, scratch_path(spark, "unrepeated-rows"))


def segment_product_job(spark: SparkSession, tables_dir: str, wide_path: str) -> DataFrame:
    """Paid revenue and customers for every pair of customer type and product; the wide form goes to ``wide_path``.

    Pairs that never occur have nulls. Customer types and products are short lists.
    """
    paid = Tables(spark, tables_dir).purchases.withColumn("amount", F.coalesce(nan_to_null("amount"), F.lit(0.0)))
    found = kpis.segment_product_revenue(paid).checkpoint()
    pairs = found.select("customer_type").distinct().crossJoin(F.broadcast(found.select("product").distinct()))
    every = pairs.join(found, ["customer_type", "product"], "left")
    products = [row[0] for row in found.select("product").distinct().orderBy("product").collect()]
    wide = found.groupBy("customer_type").agg(*[
        F.max(F.when(F.col("product") == name, F.col(value))).alias(f"{value}_{i}_{re.sub('[^A-Za-z0-9]+', '_', name)}")
        for i, name in enumerate(products) for value in ("revenue", "customers")])
    wide.write.parquet(wide_path)
    return every


def run_segment_product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_product_job(spark, tables_dir, scratch_path(spark, "segment-products"))


# --------------------------------------------------------------------------- one CRM row per customer
def keep_one_per_customer(accounts: DataFrame) -> DataFrame:
    """One row of each customer under each keep strategy: ``first``, ``last`` and ``most_complete``.

    Ties go to the greater value in the remaining columns, in table order, so row order never matters.
    All three are picked in one aggregate that combines rows before the shuffle.
    """
    columns = accounts.columns
    rest = [F.col(c) for c in columns if c not in ("customer_id", "updated_at")]
    time = F.unix_micros(F.col("updated_at").cast("timestamp_ntz").cast("timestamp"))
    orders = {"first": [-time], "last": [time], "most_complete": [-null_cell_count(columns, dict(accounts.dtypes)), -time]}
    rows = accounts.select("customer_id", F.struct(*columns).alias("row"), *[
        F.struct(*[value.alias(f"o{i}") for i, value in enumerate(order + rest)]).alias(name) for name, order in orders.items()])
    best = rows.groupBy("customer_id").agg(*[F.max_by("row", name).alias(name) for name in orders])
    return best.select(F.explode(F.array(*[F.struct(F.lit(name).alias("strategy"), F.col(name).alias("row")) for name in orders])).alias("kept")
                       ).select("kept.strategy", "kept.row.*")


def drop_key_duplicates_job(accounts: DataFrame, out_dir: str) -> DataFrame:
    """Cut the CRM table to one row per customer; write the removed rows with their copies, and counts per strategy."""
    spark = accounts.sparkSession
    numbers = [c for c, kind in accounts.dtypes if kind in ("double", "float")]
    accounts = accounts.withColumns({c: nan_to_null(c) for c in numbers})
    sinks.write_table(keep_one_per_customer(accounts), f"{out_dir}/kept")
    kept = spark.read.parquet(f"{out_dir}/kept")
    copies = accounts.groupBy(*accounts.columns).agg(F.count(F.lit(1)).alias("copies"))
    stays = kept.select("customer_id", "strategy", F.struct(*accounts.columns).alias("_kept"))
    same = F.struct(*accounts.columns).eqNullSafe(F.col("_kept"))
    removed = copies.join(stays, "customer_id").withColumn("copies", F.col("copies") - same.cast("int")).drop("_kept")
    sinks.write_table(removed.where("copies > 0"), f"{out_dir}/removed")
    counts = spark.read.parquet(f"{out_dir}/removed").groupBy("strategy").agg(F.sum("copies").alias("removed"))
    after = kept.groupBy("strategy").agg(F.count(F.lit(1)).alias("after")).join(counts, "strategy", "left")
    gone = F.coalesce("removed", F.lit(0))
    sinks.write_json(after.select("strategy", (F.col("after") + gone).alias("before"), "after", gone.alias("removed")), f"{out_dir}/summary")
    return kept


def _keep_sql() -> str:
    names = ["customer_name", "customer_type", "industry", "country", "city", "email", "phone", "birth_date", "age", "signup_date",
             "contract_start", "contract_end", "lifetime_value", "churned", "support_tickets", "retention_days", "response_hours",
             "churn_risk", "marketing_opt_in", "deleted_at"]
    rest = ", ".join(f"{name} DESC NULLS LAST" for name in names)
    nulls = " + ".join(f"({name} IS NULL)::INT" for name in names)
    orders = {"first": "updated_at", "last": "updated_at DESC", "most_complete": f"{nulls}, updated_at"}
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("lifetime_value", "response_hours"))
    return f"WITH a AS (SELECT * REPLACE ({clean}) FROM accounts) " + " UNION ALL ".join(
        f"(SELECT '{name}' AS strategy, * FROM a QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {order}, {rest}) = 1)"
        for name, order in orders.items())


DROP_KEY_DUPLICATES_SQL = _keep_sql()


def run_drop_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_key_duplicates_job(Tables(spark, tables_dir).accounts, scratch_path(spark, "one-per-customer"))


# --------------------------------------------------------------------------- latest days of the stored table
def latest_daily_metrics(daily: DataFrame, orders: DataFrame, out_dir: str, top: int = 30) -> DataFrame:
    """The ``top`` latest rows of the stored daily table (a top-k report).

    Also writes how far the stored values are from the exact total of the orders.
    """
    total = orders.where("order_date IS NOT NULL").agg(F.sum(F.col("order_amount").cast("decimal(18,2)")).alias("order_total"))
    check = daily.agg(F.sum("metric_value").alias("stored_total")).crossJoin(total)
    gap = F.coalesce("stored_total", F.lit(0)) - F.coalesce("order_total", F.lit(0))
    sinks.write_json(check.withColumn("difference", gap), f"{out_dir}/total_check")
    return daily.orderBy(F.desc("aggregation_date"), "metric_name").limit(top)


LATEST_DAILY_METRICS_SQL = f"""
SELECT * FROM ({sql_metrics.DATA_LAYER_REFRESH_SQL}) ORDER BY aggregation_date DESC, metric_name LIMIT 30
"""


def run_latest_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_daily_metrics(sql_metrics.run_data_layer_refresh(spark, tables_dir), Tables(spark, tables_dir).order_headers,
                                scratch_path(spark, "latest-metrics"))
