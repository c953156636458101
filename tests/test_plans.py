"""Physical plans: scans prune columns and push filters; hot paths stay on the JVM."""

from __future__ import annotations

import pytest

from kpiforge.operators import joins, kpis, sql_metrics, stats, timeseries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_revenue_prunes_and_pushes(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(sql_metrics.run_customer_revenue(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(order_date" in pushed and "GreaterThan(order_amount,0.0)" in pushed
    assert "IsNotNull(customer_id)" in pushed
    assert "ReadSchema: struct<customer_id:bigint,order_date:timestamp_ntz,order_amount:double,order_status:string>" \
        in plan


def test_enriched_transactions_limits_before_the_crm_join(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(joins.run_enriched_transactions(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "TakeOrderedAndProject" in plan
    schemas = [s.split("\n")[0] for s in plan.split("ReadSchema: ")[1:]]
    assert all("channel" not in s and "item_count" not in s and "email" not in s for s in schemas)
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_high_value_transactions_push_filters_into_each_scan(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(joins.run_high_value_transactions(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(order_amount,100.0)" in plan and "GreaterThanOrEqual(order_date" in plan
    assert "EqualTo(country,USA)" in plan
    schemas = [s.split("\n")[0] for s in plan.split("ReadSchema: ")[1:]]
    assert "struct<customer_id:bigint,country:string>" in schemas
    assert all("unit_price" not in s and "email" not in s for s in schemas)


@pytest.mark.parametrize("runner", [sql_metrics.run_segment_month_activity, kpis.run_kpi_cards_job,
                                    timeseries.run_datetime_feature_job, stats.run_normalization_job,
                                    stats.run_correlation_job, timeseries.run_impute_forward_fill])
def test_no_python_in_hot_paths(spark, tables_dir, runner):
    plan = _plan(runner(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_ranks_do_not_use_a_single_partition_window(spark, tables_dir, monkeypatch):
    frame, stored = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: stored.append(_plan(df)) or checkpoint(df, *args))
    plan = _plan(stats.run_normalization_job(spark, tables_dir))
    # Values are checkpointed in ranges and counted per range; only the per-range totals
    # (one row per range) meet in a single task.
    assert any("rangepartitioning(order_amount" in ranges for ranges in stored)
    assert "windowspecdefinition(_pid" in plan
    assert "windowspecdefinition(order_amount" not in plan


@pytest.mark.parametrize("matrix", [stats.drop_redundant_features, stats.correlation_pairs])
def test_ranks_for_correlations_are_not_broadcast(spark, matrix):
    # Nearly every row has its own rank, so the table of ranks is as long as the data.
    rows = spark.range(500).selectExpr("cast(id as double) a", "cast(id * 7 % 501 as double) b")
    assert "SortMergeJoin" in _plan(matrix(rows, ["a", "b"]))
