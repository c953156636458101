"""Sinks and catalog loads: CSV and JSON outputs, catalog tables, export bundles.

Outputs are written by the executors as folders of part files; reports that
are one or a few rows are written the same way, so nothing passes through the
driver.  Loads are verified by reading the stored data back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Loose type families used when checking stored column types.
TYPE_FAMILIES = {
    "string": ("string", "varchar", "char"),
    "integer": ("tinyint", "smallint", "int", "bigint"),
    "numeric": ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal"),
    "date": ("date", "timestamp", "timestamp_ntz"),
    "boolean": ("boolean",),
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A CSV folder with a header row (no index column)."""
    df.write.mode(mode).option("header", True).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def type_family(spark_type: str) -> str | None:
    base = spark_type.split("(")[0]
    for fam in ("boolean", "string", "date", "integer", "numeric"):
        if base in TYPE_FAMILIES[fam]:
            return fam
    return None


def load_table(spark: SparkSession, df: DataFrame, table: str, location: str, mode: str = "replace") -> DataFrame:
    """Write ``df`` as a catalog table at ``location`` and confirm it by reading it back.

    ``mode`` is 'replace', 'append' or 'fail'.  Returns one row: table, exists,
    rows_loaded, rows_stored, row_count_ok.
    """
    loaded = df.count()
    before = spark.table(table).count() if mode == "append" and spark.catalog.tableExists(table) else 0
    df.write.mode(SAVE_MODES[mode]).option("path", location).saveAsTable(table)
    exists = spark.catalog.tableExists(table)
    stored = spark.table(table).count()
    return spark.createDataFrame([(table, exists, loaded, stored, stored == before + loaded)],
                                 "table string, exists boolean, rows_loaded bigint, rows_stored bigint, row_count_ok boolean")


def schema_check(spark: SparkSession, table: str, expected: dict[str, str]) -> DataFrame:
    """Stored type, nullability and a loose family match per expected column."""
    stored = {f.name: (f.dataType.simpleString(), f.nullable) for f in spark.table(table).schema.fields}
    rows = []
    for col, fam in expected.items():
        typ, nullable = stored.get(col, (None, None))
        rows.append((col, fam, typ, nullable, typ is not None and type_family(typ) in _compatible(fam)))
    return spark.createDataFrame(rows, "column_name string, expected_family string, stored_type string, "
                                       "nullable boolean, matches boolean")


def _compatible(fam: str) -> tuple[str, ...]:
    return ("integer", "numeric") if fam == "numeric" else (fam,)


# --------------------------------------------------------------------------- export bundle
def export_bundle(df: DataFrame, out_root: str, exported_at: dt.datetime, date_col: str | None = None) -> DataFrame:
    """Write a timestamped folder with the rows as CSV and a JSON manifest; verify by reading back.

    Returns the manifest row: exported_at, records, columns, date_min, date_max, verified.
    """
    spark = df.sparkSession
    folder = f"{out_root.rstrip('/')}/export_{exported_at.strftime('%Y%m%d_%H%M%S')}"
    write_csv(df, f"{folder}/data")
    back = spark.read.option("header", True).csv(f"{folder}/data")
    written = back.count()
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *([F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")] if date_col else
                     [F.lit(None).alias("_lo"), F.lit(None).alias("_hi")]))
    fmt = "yyyy-MM-dd HH:mm:ss"
    manifest = stats.select(
        F.lit(str(exported_at)).cast("timestamp_ntz").alias("exported_at"), F.lit(written).cast("bigint").alias("records"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.coalesce(F.date_format("_lo", fmt), F.lit("N/A")).alias("date_min"),
        F.coalesce(F.date_format("_hi", fmt), F.lit("N/A")).alias("date_max"),
        ((F.col("_n") == F.lit(written)) & F.lit(len(back.columns) == len(df.columns))).alias("verified"))
    write_json(manifest, f"{folder}/manifest")
    return spark.read.schema(manifest.schema).json(f"{folder}/manifest")
