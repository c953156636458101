"""Landed files; all records are made up for the tests."""

from __future__ import annotations

import pytest

from kpiforge.plans import uploads
from kpiforge.session import scratch_path


def _landed(spark, lines: list[str], name: str = "orders.csv") -> str:
    folder = scratch_path(spark, "landing")
    spark.createDataFrame([("\n".join(lines),)], "text string").coalesce(1).write.text(folder + "/in")
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder + "/in")
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    part = next(f.getPath() for f in files.listStatus(source) if f.getPath().getName().startswith("part-"))
    target = folder + "/out"
    files.mkdirs(hadoop.Path(target))
    files.rename(part, hadoop.Path(f"{target}/{name}"))
    return target


@pytest.mark.parametrize("name,line", [("orders.csv", "{i},{i}.5"), ("orders.jsonl", '{{"id": "{i}", "amount": "{i}.5"}}')])
def test_record_numbers_hold_across_blocks(spark, name, line):
    header = ["id,amount"] if name.endswith("csv") else []
    folder = _landed(spark, header + [line.format(i=i) + ("\n" if i % 7 == 0 else "") for i in range(1, 401)], name)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        orders = uploads.typed_file_load(spark, folder, scratch_path(spark, "load")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["record_no"], r["order_id"], r["amount"]) for r in orders) == [(i, str(i), i + 0.5) for i in range(1, 401)]


def test_missing_expected_file_raises(spark):
    folder = _landed(spark, ["id,amount", "1,2"])
    with pytest.raises(FileNotFoundError, match="late.csv"):
        uploads.typed_file_load(spark, folder, scratch_path(spark, "load"), ["orders.csv", "late.csv"])


def test_strict_casts_take_a_file_as_a_whole(spark):
    rows = spark.createDataFrame(
        [("good", 1, " 7 ", "1e3", "2024-02-29"), ("good", 2, None, None, None), ("bad", 1, "8", "$5", "2024-02-30"), ("bad", 2, "", "5", "2024-2-1")],
        "source_file string, line_no long, customer_id string, amount string, transaction_date string")
    out = scratch_path(spark, "casts")
    with pytest.raises(ValueError, match="amount of bad"):
        uploads.strict_cast_job(rows, out)
    log = {(r["source_file"], r["column_name"]): (r["bad_values"], r["first_bad_line"]) for r in spark.read.parquet(f"{out}/conversions").collect()}
    assert log["bad", "customer_id"] == (1, 2) and log["bad", "amount"] == (1, 1) and log["bad", "transaction_date"] == (2, 1)
    assert {r["source_file"] for r in spark.read.parquet(f"{out}/typed_rows").collect()} == {"good"}
