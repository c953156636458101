"""Command line: run a job over a folder of tables, or gate the uploads with an exit status.

    python -m kpiforge.plans.cli run dedup_job --tables /data/warehouse --out /shared/out/dedup
    python -m kpiforge.plans.cli gate --tables /data/warehouse --out /shared/out/gate

``gate`` exits with status 1 when any uploaded file fails the intake gate, so
a scheduler can stop the sales job from running on bad uploads.
"""

from __future__ import annotations

import argparse
import sys

from kpiforge.operators.cleaning import gate_passed
from kpiforge.plans import jobs
from kpiforge.session import build_session

JOBS = {name: getattr(jobs, name) for name in [
    "sales_batch_job", "type_enforcement_job", "dataset_quality_gate", "string_cleaning_job", "dedup_job",
    "profile_report_job", "validation_rules_job", "imputation_job", "outlier_job", "fulfilment_throughput_job",
    "correlation_job", "distribution_job", "customer_feature_job", "normalization_job", "segment_insights_job",
    "behavior_segmentation_job", "funnel_job", "join_validation_job", "rolling_metrics_job", "anomaly_monitor_job",
    "root_cause_job", "datetime_feature_job", "kpi_target_validation", "dashboard_snapshot", "report_summary",
    "crm_table_load", "export_bundle_job", "metric_reconciliation_job", "sql_metrics_run"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kpiforge")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and write its outputs")
    run.add_argument("job", choices=sorted(JOBS))
    gate = sub.add_parser("gate", help="check uploads; exit 1 when a file fails")
    for p in (run, gate):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True, help="output folder on shared storage")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "run":
        JOBS[args.job](spark, args.tables, args.out).show(20, truncate=False)
        return 0
    result = jobs.dataset_quality_gate(spark, args.tables, args.out)
    return 0 if gate_passed(result) else 1


if __name__ == "__main__":
    sys.exit(main())
