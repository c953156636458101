"""The command line runs jobs and reports a failing upload gate through its exit status."""

from __future__ import annotations

from kpiforge.plans import cli


def test_gate_exit_status(spark, tables_dir, scratch):
    # The small upload table holds files under the 100-row minimum, so the gate fails.
    assert cli.main(["gate", "--tables", tables_dir, "--out", f"{scratch}/gate"]) == 1


def test_run_job(spark, tables_dir, scratch):
    assert cli.main(["run", "funnel_job", "--tables", tables_dir, "--out", f"{scratch}/funnel"]) == 0
    assert spark.read.parquet(f"{scratch}/funnel/funnel").count() == 6
