"""Operator cases on small rows built by each test (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiforge.functions.columns import whole_days_between
from kpiforge.operators import anomalies, joins, kpis, quality, segments, stats, timeseries

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _feed(spark, rows):
    data = [(f"TX{i}", c, T0 - dt.timedelta(days=d), float(a), s) for i, (c, d, a, s) in enumerate(rows)]
    return spark.createDataFrame(data, "transaction_id string, customer_id bigint, transaction_date timestamp_ntz, "
                                       "amount double, payment_status string")


def test_transaction_kpis(spark):
    feed = _feed(spark, [(11, 3, 40, "Success"), (12, 20, 60, "SUCCESS"), (11, 33, 10, "Success"), (13, 45, 25, " Success"),
                         (14, 59, 35, "Refunded"), (15, 2, 99, "Failed"), (16, 70, 15, "Success")])
    got = {r["metric"]: r["value"] for r in kpis.transaction_kpis(feed, as_of=T0, total_spend=450.0).collect()}
    assert got["mau"] == 2  # customers 11 and 12
    assert got["revenue_per_customer"] == pytest.approx(150 / 4)
    assert got["churn_rate"] == pytest.approx(1 / 2)  # 13 did not come back
    assert got["payment_success_rate"] == pytest.approx(5 / 7)
    assert got["customer_acquisition_cost"] == pytest.approx(450.0)  # 12 is the only new one


def test_kpis_on_empty_input(spark):
    feed = _feed(spark, []).limit(0)
    got = {r["metric"]: r["value"] for r in kpis.transaction_kpis(feed, as_of=T0).collect()}
    assert got["payment_success_rate"] == 1.0
    assert got["revenue_per_customer"] == 0.0 and got["churn_rate"] == 0.0


def test_kpi_cards_trend_labels(spark):
    feed = _feed(spark, [(1, 5, 100, "Success"), (2, 35, 50, "Success"), (3, 40, 50, "Success")])
    cards = {r["metric"]: r for r in kpis.kpi_cards(feed, as_of=T0).collect()}
    assert cards["revenue"]["current"] == 100.0 and cards["revenue"]["prior"] == 100.0
    assert cards["revenue"]["direction"] == "flat" and cards["revenue"]["status"] == "Flat"
    assert cards["churn_rate"]["current"] == pytest.approx(100.0)
    # No paying customers before the prior window: prior churn 0, change reported as 0.
    assert cards["churn_rate"]["prior"] == 0.0 and cards["churn_rate"]["status"] == "Flat"
    up = _feed(spark, [(1, 5, 300, "Success"), (2, 35, 100, "Success")])
    rev = {r["metric"]: r for r in kpis.kpi_cards(up, as_of=T0).collect()}["revenue"]
    assert rev["change_pct"] == 200.0 and rev["direction"] == "up" and rev["status"] == "On Track"


def test_threshold_alerts_strict(spark):
    rules = spark.createDataFrame(
        [(10, "alert", "refund_share", "above", 12.5, None, "major", "Refunds"),
         (11, "alert", "orders_per_day", "below", 40.0, None, "minor", "Few orders"),
         (12, "alert", "late_share", "above", 0.2, None, "minor", "Late parcels"),
         (13, "target", "late_share", "above", 0.0, None, None, None)],
        "rule_id bigint, rule_set string, metric string, direction string, low_value double, high_value double, "
        "severity string, message string")

    def fired(refunds, orders, late):
        metrics = spark.createDataFrame([("refund_share", refunds), ("orders_per_day", orders), ("late_share", late)],
                                        "metric string, value double")
        return {r["metric"]: r["severity"] for r in kpis.threshold_alerts(metrics, rules).collect()}

    assert fired(12.6, 39.9, 0.2) == {"refund_share": "major", "orders_per_day": "minor"}
    assert fired(12.5, 40.0, None) == {}


def test_dedup_feed(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    rows = [("A", 1, "Success", t1), ("A", 1, "Success", t1), ("B", 2, None, t2), ("B", 2, "Pending", t1),
            ("C", 3, "Failed", t1)]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id bigint, payment_status string, "
                                     "ingested_at timestamp_ntz")
    kept, removed, summary = quality.dedup_feed(df)
    s = summary.first()
    assert (s["rows_before"], s["rows_after"], s["rows_removed"], s["removal_pct"]) == (5, 3, 2, 40.0)
    assert s["null_cells_before"] == 1 and s["null_cells_after"] == 0
    assert {r["transaction_id"]: r["payment_status"] for r in kept.collect()}["B"] == "Pending"
    assert sorted(r["reason"] for r in removed.collect()) == ["exact_duplicate", "key_duplicate"]


def test_outlier_bounds_match_interpolated_quartiles(spark):
    revenue = [120.0, 250.0, 310.0, 400.0, 95.0, 180.0, 1e9, 220.0, 330.0, 275.0]
    ages = [34, 41, 29, 150, 52, 38, 45, 125, 31, 27]
    df = spark.createDataFrame([(i, r, a) for i, (r, a) in enumerate(zip(revenue, ages))],
                               "customer_id bigint, lifetime_value double, age int")
    treated, log = stats.outlier_treatment(df, run_date="2025-01-01")
    q1, q3 = np.percentile(revenue, [25, 75])
    got = {r["column_name"]: r for r in log.collect()}
    assert got["lifetime_value"]["lower_bound"] == pytest.approx(q1 - 1.5 * (q3 - q1))
    assert got["lifetime_value"]["upper_bound"] == pytest.approx(q3 + 1.5 * (q3 - q1))
    assert got["lifetime_value"]["affected_rows"] == 1 and got["age"]["affected_rows"] == 2
    assert treated.count() == 8
    assert treated.agg(F.max("lifetime_value_capped")).first()[0] == pytest.approx(q3 + 1.5 * (q3 - q1))


def test_calendar_features_and_elapsed_days(spark):
    end = dt.datetime(2028, 3, 1)
    times = [dt.datetime(2027, 1, 1, 0, 0, 1), dt.datetime(2028, 2, 29, 23, 59, 59), dt.datetime(2026, 12, 31, 7), end]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select("t", F.date_format("t", "EEEE"), F.weekday("t"), F.hour("t"), F.weekofyear("t"),
                     whole_days_between("t", F.lit(str(end)).cast("timestamp_ntz"))).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (t, t.strftime("%A"), t.weekday(), t.hour, t.isocalendar().week, (end - t).days) for t in times)


def test_normalize_amounts_ranks(spark):
    amounts = pd.Series([7.0, -3.0, 7.0, 0.0, 42.0, None, 7.0])
    df = spark.createDataFrame([(i, None if pd.isna(v) else v) for i, v in enumerate(amounts)],
                               "order_id bigint, order_amount double")
    out = stats.normalize_amounts(df).toPandas().set_index("order_id").sort_index()
    assert np.allclose(out["amount_rank"], amounts.rank(ascending=False), equal_nan=True)
    assert np.allclose(out["minmax"], (amounts + 3) / 45, equal_nan=True)
    assert out["zscore"].isna().tolist() == amounts.isna().tolist()


def test_gap_fill_and_monthly_change(spark):
    columns = "order_id bigint, order_date timestamp_ntz, order_amount double"
    orders = spark.createDataFrame([(1, dt.datetime(2024, 2, 27, 8), 30.0), (2, dt.datetime(2024, 3, 1, 9), 90.0),
                                    (3, dt.datetime(2024, 3, 2), 10.0)], columns)
    series = {r["date"]: r for r in timeseries.order_revenue_series(orders).collect()}
    assert [series[d]["is_gap"] for d in sorted(series)] == [False, True, True, False, False]
    assert series[dt.date(2024, 2, 29)]["revenue"] == pytest.approx(70.0)  # two thirds of the way from 30 to 90
    assert series[dt.date(2024, 2, 28)]["rolling_7"] == pytest.approx((30 + 50) / 2)
    months = spark.createDataFrame([(1, dt.datetime(2023, 11, 30), 400.0), (2, dt.datetime(2023, 12, 1), 60.0),
                                    (3, dt.datetime(2023, 12, 31), 40.0), (4, dt.datetime(2024, 1, 9), 250.0)], columns)
    change = [r["mom_change_pct"] for r in timeseries.monthly_change(months).orderBy("month_end").collect()]
    assert change == [None, pytest.approx(-75.0), pytest.approx(150.0)]


def test_weekly_resample_empty_weeks(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2025, 1, 6), 10.0), (2, dt.datetime(2025, 1, 26), 5.0)],
                                   "order_id bigint, order_date timestamp_ntz, order_amount double")
    weeks = timeseries.weekly_resample(orders).orderBy("week_end").collect()
    assert [w["week_end"] for w in weeks] == [dt.date(2025, 1, 12), dt.date(2025, 1, 19), dt.date(2025, 1, 26)]
    assert weeks[1]["orders"] == 0 and weeks[1]["revenue"] == 0.0 and weeks[1]["mean_amount"] is None


def test_anomaly_severity_and_single_dip(spark):
    values = [48.0, 52.0] * 12
    values[13] = 5.0
    series = spark.createDataFrame([(dt.date(2026, 5, 1 + i), v) for i, v in enumerate(values)], "date date, daily_revenue double")
    flagged = anomalies.zscore_anomalies(series, "daily_revenue").where("is_anomaly").collect()
    assert [r["date"] for r in flagged] == [dt.date(2026, 5, 14)]
    z = spark.createDataFrame([(0.1,), (1.6,), (2.2,), (7.0,)], "z double")
    assert [r[0] for r in z.select(anomalies.severity(F.col("z"))).collect()] == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
    flat = spark.createDataFrame([(dt.date(2026, 5, 1 + i), 0.25) for i in range(4)], "date date, daily_revenue double")
    assert {r["z"] for r in anomalies.zscore_anomalies(flat, "daily_revenue").collect()} == {0.0}


def test_funnel_counts_and_drops(spark):
    reached = [40, 30, 30, 12, 9, 9]
    cols = ["created_at", "email_entered_at", "password_created_at", "email_verified_at", "payment_added_at",
            "first_purchase_at"]
    rows = [tuple([user] + [T0 if user < n else None for n in reached]) for user in range(40)]
    df = spark.createDataFrame(rows, "user_id bigint, " + ", ".join(f"{c} timestamp_ntz" for c in cols))
    stages = segments.funnel_stages(df).orderBy("stage_order").collect()
    assert [r["users"] for r in stages] == reached
    assert [r["drop_pct"] for r in stages[1:]] == [25.0, 0.0, 60.0, 25.0, 0.0] and stages[0]["lost"] is None
    assert [r["is_worst"] for r in stages] == [False, False, False, True, False, False]
    impact = {r["stage"]: r for r in segments.funnel_impact(segments.funnel_stages(df)).collect()}
    assert impact["email_verified"]["lost_value"] == 1800.0


def test_root_cause_finds_planted_failure(spark):
    methods = ["credit_card", "paypal", "debit_card", "bank_transfer"]
    rows = []
    for h in range(24):
        for i in range(40):
            m = methods[i % 4]
            fail = h == 14 and m == "credit_card"
            rows.append((f"T{h}-{i}", dt.datetime(2025, 1, 15, h, i), m, "EU", "mobile", "SMB",
                         "Failed" if fail else "Success", "Card declined" if fail else None))
    df = spark.createDataFrame(rows, "transaction_id string, transaction_date timestamp_ntz, payment_method string, "
                                     "region string, device_type string, customer_type string, payment_status string, "
                                     "error_message string")
    r = anomalies.root_cause(df).first()
    assert r["problem_hour"] == 14 and r["affected_method"] == "credit_card"
    assert r["top_error"] == "Card declined" and r["top_error_share"] == 1.0
    assert r["before_rate"] == 1.0 and r["after_rate"] == 1.0


def test_segment_insights_ranks_and_actions(spark):
    rows = [(1, "SMB", 1, 100.0, 2), (2, "SMB", 0, 200.0, 4), (3, "Enterprise", 0, 1000.0, 1),
            (4, "Enterprise", 0, 500.0, 3), (5, "Consumer", 0, 50.0, 0), (6, "Consumer", 1, 50.0, 1),
            (7, "Consumer", 0, 60.0, 1), (8, "Consumer", 0, 40.0, 2), (9, None, 1, 10.0, 1)]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_type string, churned int, lifetime_value double, "
                                     "support_tickets int")
    out = {r["customer_type"]: r for r in segments.segment_insights(df).collect()}
    assert out["SMB"]["churn_rate"] == 0.5 and out["SMB"]["action"] == "high_priority"
    assert out["Enterprise"]["action"] == "healthy" and out["Consumer"]["churn_rate"] == 0.25
    assert out["Enterprise"]["churn_rank"] == 1.0 and out["SMB"]["churn_rank"] == 3.0
    assert sum(r["revenue_pct"] for r in out.values()) == pytest.approx(100.0, abs=0.05)


def test_join_audit_counts(spark):
    acc = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "customer_id bigint")
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 9), (14, None)], "order_id bigint, customer_id bigint")
    m = {r["metric"]: r["value"] for r in joins.join_validation_report(acc, orders).collect()}
    assert m["left_join_rows"] == 6 and m["inner_rows"] == 4 and m["unmatched_left"] == 2
    assert m["orphan_right"] == 2 and m["full_rows"] == 8 and m["max_orders_per_key"] == 2
    joined = acc.join(orders, "customer_id", "left").count()
    assert joined == m["left_join_rows"]


def test_histogram_last_bin_closed_and_constant(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "lifetime_value double")
    h = {r["bin"]: r["count"] for r in stats.histogram(df, bins=5).collect()}
    assert h == {1: 2, 2: 2, 3: 2, 4: 2, 5: 3}
    const = spark.createDataFrame([(3.0,), (3.0,)], "lifetime_value double")
    hc = {r["bin"]: r["count"] for r in stats.histogram(const, bins=4).collect()}
    assert hc == {1: 2, 2: 0, 3: 0, 4: 0}


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.lognormal(6, 0.5, 300)
    df = spark.createDataFrame([(float(v),) for v in vals], "lifetime_value double").repartition(3)
    got = {r["point"]: r for r in stats.density_estimate(df, points=50).collect()}
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    span = vals.max() - vals.min()
    grid = np.linspace(vals.min() - span / 2, vals.max() + span / 2, 50)
    want = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
    for i in range(50):
        assert got[i + 1]["x"] == pytest.approx(grid[i])
        assert got[i + 1]["density"] == pytest.approx(want[i], rel=1e-9, abs=1e-15)


def test_correlations_rank_within_complete_rows(spark):
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"a": rng.integers(0, 3, 300), "b": rng.normal(size=300), "c": rng.integers(0, 200, 300), "d": 1.0})
    frame = frame.astype(float).mask(rng.random(frame.shape) < 0.2)
    found = stats.correlation_pairs(spark.createDataFrame(frame), list(frame)).collect()
    assert len(found) == 6
    for row in found:
        both = frame[[row["col_a"], row["col_b"]]].dropna()
        assert row["n"] == len(both)
        for name, values in (("pearson", both), ("spearman", both.rank())):
            want = None if "d" in both else pytest.approx(values.corr().iloc[0, 1], abs=1e-12)
            assert row[name] == want


def test_drop_redundant_features(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    rows = [(float(x), float(2 * x + rng.normal(scale=0.05)), float(rng.normal())) for x in a]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = stats.drop_redundant_features(df, ["a", "b", "c"])
    assert {(r["col_a"], r["col_b"]) for r in out.collect()} == {("a", "c")}


def test_validation_rules(spark):
    rows = [(1, 30, "1990-05-01", "a@b.c", "0123456789", "2024-01-01", "2024-06-01"),
            (2, 151, "1990-5-1", "ab.c", "12345", "2024-06-01", "2024-01-01"),
            (None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, age int, birth_date string, email string, phone string, "
                                     "contract_start string, contract_end string")
    clean, quarantine, report = quality.validate_crm(df, "2025-01-01")
    rep = {r["rule"]: (r["passed"], r["failed"]) for r in report.collect()}
    assert rep["all_rules"] == (1, 2) and rep["age_valid"] == (1, 2) and rep["birth_date_valid"] == (1, 2)
    assert clean.count() == 1 and quarantine.count() == 2


def test_phone_with_line_break_fails(spark):
    """Phone numbers are made up for the test."""
    df = spark.createDataFrame([("0123456789",), ("0123456789\n",), ("0123 456789",)], "phone string")
    assert [r[0] for r in df.select(quality.crm_rules("2025-01-01")["phone_format"]).collect()] == [True, False, False]


def test_default_dates_on_empty_tables(spark):
    feed = _feed(spark, []).limit(0).withColumns({"customer_type": F.lit("x"), "product": F.lit("y")})
    got = {r["metric"]: r["value"] for r in kpis.transaction_kpis(feed).collect()}
    assert got["payment_success_rate"] == 1.0
    assert kpis.kpi_cards(feed).count() == 5


def test_funnel_bottleneck_per_cohort(spark):
    columns = ["created_at", "email_entered_at", "password_created_at", "email_verified_at", "payment_added_at", "first_purchase_at"]
    later = dt.datetime(2025, 4, 2)
    rows = [(i, " Friend " if i < 20 else None, T0 if i < 30 else later, *[T0 if i % 40 < n else None for n in (30, 25, 5, 5, 0)]) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id bigint, referral_source string, " + ", ".join(f"{c} timestamp_ntz" for c in columns))
    got = {(r["cohort_type"], r["cohort"]): tuple(r)[2:] for r in segments.funnel_bottleneck(df).collect()}
    assert got == {("all", "all"): (40, "email_verified", 20, 2, 200), ("month", "2025-03"): (30, "email_verified", 20, 2, 200),
                   ("month", "2025-04"): (10, "email_entered", 10, 1, 100), ("source", "friend"): (20, "email_verified", 15, 1, 150)}


def test_churn_by_response_time_has_all_buckets(spark):
    df = spark.createDataFrame([(1.9, 1), (0.0, 0), (2.0, 1), (24.0, 0), (24.1, None), (None, 1), (float("nan"), 1)], "response_hours double, churned int")
    got = {r["bucket"]: tuple(r)[1:] for r in segments.churn_by_response_time(df).collect()}
    assert got == {"under_2h": (2, 1, 50.0, 1.0), "2_to_4h": (1, 1, 100.0, 2.0), "4_to_24h": (1, 0, 0.0, 0.0),
                   "over_24h": (0, 0, None, None), "total": (4, 2, 50.0, None)}
