"""Jobs that bring uploads into typed tables and check them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kpiforge.functions.columns import strip_ws
from kpiforge.operators.cleaning import NUMBER_PATTERN, UPLOAD_REQUIRED, parse_currency, parse_id, parse_timestamp
from kpiforge.operators.quality import column_summary, iso_date
from kpiforge.session import scratch_path
from kpiforge.sources import landing, sinks
from kpiforge.sources.records import json_elements, lines, read_records
from kpiforge.sources.tables import read_table

# Fields of the order table and the names they have in uploads; the first one that a file has counts.
ORDER_FIELDS = {
    "order_id": ["order_id", "id"], "customer_id": ["customer_id", "customer.id"], "customer_name": ["customer.name"],
    "city": ["city", "customer.address.city"], "segment": ["segment"], "amount": ["amount"],
    "transaction_date": ["transaction_date", "date"],
}


# --------------------------------------------------------------------------- landed files
def numbered_records(records: DataFrame) -> DataFrame:
    """Add ``record_no``, a record's position in its file from 1, from where it stands in its block.

    ``records`` must be a stored table. Only counts per block are ordered, so a file of any size is no burden.
    """
    blocks = records.groupBy("file_path", "_block").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_records"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_block", "_first", F.coalesce(F.sum("_records").over(before), F.lit(0)).alias("_before"))
    return records.join(blocks, ["file_path", "_block"]).withColumn(
        "record_no", F.col("_line") - F.col("_first") + F.col("_before") + 1)


def typed_file_load(spark: SparkSession, landing_root: str, out_dir: str, expected_paths: list[str] = ()) -> DataFrame:
    """Load every CSV and JSON upload of a landing folder into one typed order table below ``out_dir``.

    An expected file that is missing raises ``FileNotFoundError`` before anything is written.
    """
    report, dialects = landing.ingest_report(spark, landing_root)
    if expected_paths:
        expected = spark.createDataFrame([(path,) for path in expected_paths], "file_path string")
        missing = [row["file_path"] for row in expected.join(dialects, "file_path", "left_anti").collect()]
        if missing:
            raise FileNotFoundError(", ".join(sorted(missing)))
    names = report.select("file_path", "column_names")
    parts = []
    for read in (landing.read_delimited, landing.read_json):
        records = read(spark, landing_root, dialects, places=True)
        if "_line" not in records.columns:
            continue
        fields = []
        for field, sources in ORDER_FIELDS.items():
            found = [F.when(F.array_contains("column_names", source), F.struct(F.col(f"`{source}`").cast("string").alias("text")))
                     for source in sources if source in records.columns]
            text = F.coalesce(*found)["text"] if found else F.lit(None).cast("string")
            fields.append(F.when(text != "", text).alias(field))
        parts.append(records.join(names, "file_path").select("file_path", *landing.PLACE, *fields))
    for i, part in enumerate(parts):
        part.write.mode("append" if i else "overwrite").parquet(f"{out_dir}/records")
    if not parts:
        raise FileNotFoundError(f"no records below {landing_root}")
    typed = numbered_records(spark.read.parquet(f"{out_dir}/records")).select(
        "file_path", "record_no", "order_id", parse_id("customer_id").alias("customer_id"), "customer_name", "city", "segment",
        parse_currency("amount").alias("amount"), parse_timestamp("transaction_date").alias("transaction_date"))
    sinks.write_table(typed, f"{out_dir}/orders")
    return spark.read.schema(typed.schema).parquet(f"{out_dir}/orders")


def landing_schema_check(spark: SparkSession, landing_root: str, out_dir: str,
                         expected_columns: list[str] = UPLOAD_REQUIRED) -> DataFrame:
    """Compare each landed file's columns with the expected ones and write the report as JSON."""
    checked = landing.schema_report(landing.ingest_report(spark, landing_root)[0], expected_columns)
    sinks.write_json(checked, f"{out_dir}/schema_check")
    return checked


# --------------------------------------------------------------------------- strict casts
def strict_casts() -> dict[str, tuple[str, F.Column]]:
    """Target type and value of each uploaded column; null where the text does not convert."""
    amount = strip_ws("amount")
    return {
        "customer_id": ("bigint", parse_id("customer_id")),
        "amount": ("double", F.when(amount.rlike(NUMBER_PATTERN), amount.try_cast("double"))),
        "transaction_date": ("date", iso_date(strip_ws("transaction_date"))),
    }


def strict_cast_log(rows: DataFrame) -> DataFrame:
    """Per file and column: whether every value converts, how many don't, and the first line with one."""
    casts = strict_casts()
    checked = rows.select("source_file", F.col("line_no").cast("bigint").alias("line_no"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("target_type"),
                 (F.col(name).isNotNull() & value.isNull()).alias("bad")) for name, (kind, value) in casts.items()])).alias("c"))
    log = checked.groupBy("source_file", "c.column_name", "c.target_type").agg(
        F.count_if("c.bad").alias("bad_values"), F.min(F.when(F.col("c.bad"), F.col("line_no"))).alias("first_bad_line"))
    status = F.when(F.col("bad_values") == 0, "success").otherwise("failed")
    return log.select("source_file", "column_name", "target_type", status.alias("status"), "bad_values", "first_bad_line")


STRICT_CAST_JOB_SQL = r"""
WITH t AS (
  SELECT source_file, line_no, customer_id AS c, amount AS a, transaction_date AS d,
         regexp_replace(customer_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS tc,
         regexp_replace(amount, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ta,
         regexp_replace(transaction_date, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS td FROM intake_rows),
l AS (
  SELECT source_file, line_no, 'customer_id' AS column_name, 'bigint' AS target_type,
         c IS NOT NULL AND NOT (regexp_full_match(tc, '[+-]?[0-9]+') AND TRY_CAST(tc AS BIGINT) IS NOT NULL) AS bad FROM t
  UNION ALL SELECT source_file, line_no, 'amount', 'double',
         a IS NOT NULL AND NOT regexp_full_match(ta, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') FROM t
  UNION ALL SELECT source_file, line_no, 'transaction_date', 'date',
         d IS NOT NULL AND NOT (regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(td AS DATE) IS NOT NULL) FROM t)
SELECT source_file, column_name, target_type, CASE WHEN bool_or(bad) THEN 'failed' ELSE 'success' END AS status,
       count(*) FILTER (WHERE bad) AS bad_values, min(line_no) FILTER (WHERE bad) AS first_bad_line
FROM l GROUP BY 1, 2, 3
"""


def strict_cast_job(rows: DataFrame, out_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Cast uploads strictly: write the conversion log, and the typed rows of files that convert as a whole.

    Returns the log. After both are written, a failed cast raises ``ValueError`` unless the caller reads the log itself.
    """
    sinks.write_table(strict_cast_log(rows), f"{out_dir}/conversions")
    log = rows.sparkSession.read.parquet(f"{out_dir}/conversions")
    failed = log.where("status = 'failed'")
    typed = rows.join(failed.select("source_file").distinct(), "source_file", "left_anti").select(
        "source_file", "line_no", *[value.alias(name) for name, (_, value) in strict_casts().items()])
    sinks.write_table(typed, f"{out_dir}/typed_rows")
    if raise_on_failure and (first := failed.orderBy("source_file", "column_name").first()):
        raise ValueError(f"{first['column_name']} of {first['source_file']} does not convert to {first['target_type']}")
    return log


def run_strict_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion log of all uploaded rows; failures are in the log."""
    return strict_cast_job(read_table(spark, tables_dir, "intake_rows"), scratch_path(spark, "strict-casts"), raise_on_failure=False)


# --------------------------------------------------------------------------- large single files
def _loaded(table: DataFrame, out_dir: str) -> DataFrame:
    """Store a table and a report on its columns, and read the table back."""
    spark = table.sparkSession
    table.write.parquet(f"{out_dir}/table")
    stored = spark.read.parquet(f"{out_dir}/table")
    sinks.write_json(column_summary(stored), f"{out_dir}/columns")
    return stored


def load_csv_export(spark: SparkSession, path: str, out_dir: str, types: dict[str, str] | None = None) -> DataFrame:
    """Load one CSV file of any size into a table below ``out_dir``, with a report on its columns.

    Quoted text may hold line breaks, commas and doubled quotes, and comes back as it was written. Blank fields
    and empty text are null. Columns named in ``types`` are cast, and a value that doesn't fit raises an error.
    """
    records = read_records(spark, path, lines())
    first = (F.col("_block") == 0) & (F.col("_line") == 0)
    header = records.where(first).select(landing.header_fields(F.rtrim("value", F.lit("\r")), ",").alias("names")).first()
    if header is None:
        raise ValueError(f"{path} is empty")
    schema = StructType([StructField(name, StringType()) for name in header["names"]])
    options = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    rows = records.where(~first & (F.rtrim("value", F.lit("\r")) != "")).select(F.from_csv("value", schema.toDDL(), options).alias("row"))
    return _loaded(rows.select(*[F.when(F.col("row")[name] != "", F.col("row")[name]).cast((types or {}).get(name, "string")).alias(name)
                                 for name in schema.names]), out_dir)


def load_json_export(spark: SparkSession, path: str, out_dir: str, schema: str, names: dict[str, str] | None = None) -> DataFrame:
    """Load one JSON array of any size into a flat table below ``out_dir``, with a report on its columns.

    ``schema`` gives the fields of an element, nested ones too; ``names`` renames dotted fields. A field that an
    element lacks is null.
    """
    elements = read_records(spark, path, json_elements()).select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("row"))
    flat = landing.flatten(elements.select("row.*"))
    return _loaded(flat.withColumnsRenamed(names or {}), out_dir)
