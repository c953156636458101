"""Structured Streaming jobs over the payment feed and the landing folder.

All three jobs read a file stream with an explicit schema and write through
``foreachBatch`` into stored tables.  Exactly-once results rest on two
pieces: the stream checkpoint (source offsets and aggregation state) and
sinks that are idempotent per batch (replace-by-key merges, or partitions
named by the batch id), so a batch replayed after a failure rewrites the
same rows instead of adding them again.

No watermark is set on the feed aggregates: rows may arrive weeks late and
must still count, and the state holds one entry per day or per
(hour, method), which stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiforge.functions.columns import is_paid, nan_to_null
from kpiforge.operators.cleaning import UPLOAD_REQUIRED, parse_currency, parse_id, parse_timestamp
from kpiforge.sources import landing
from kpiforge.sources.versions import publish, read_version, versions
from kpiforge.streaming.stored import merge_by_key


MAX_FILE_AGE = "36500d"
LANDING_BATCH_BYTES = 1 << 30  # each batch takes dozens of jobs, whatever its size


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_stream(spark: SparkSession, source_path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    # Late files must still count, so no file is skipped for its age.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE).parquet(source_path))


# --------------------------------------------------------------------------- daily revenue
def streaming_daily_revenue(spark: SparkSession, source_path: str, schema: StructType, table_path: str,
                            checkpoint_path: str, files_per_batch: int = 1) -> DataFrame:
    """Paid revenue and transactions per event day, kept current as late rows arrive."""
    rows = feed_stream(spark, source_path, schema, files_per_batch).where(F.col("transaction_date").isNotNull())
    paid = is_paid("payment_status")
    daily = rows.groupBy(F.to_date("transaction_date").alias("date")).agg(
        F.sum(F.when(paid, nan_to_null("amount"))).alias("paid_revenue"),
        F.count(F.lit(1)).alias("transactions"), F.count_if(paid).alias("paid_transactions"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits the full current value of every changed date.
        # Stored by month: a batch rewrites only the months it touches.
        rows_ = batch.withColumn("_v", F.lit(int(batch_id))).withColumn("_month", F.trunc("date", "month"))
        merge_by_key(spark, table_path, rows_, ["date"], [F.col("_v")], "_month")

    q = (daily.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    _run(q)
    return read_version(spark, table_path).select("date", "paid_revenue", "transactions", "paid_transactions")


# --------------------------------------------------------------------------- payment health
def streaming_payment_health(spark: SparkSession, source_path: str, schema: StructType, table_path: str,
                             alerts_path: str, checkpoint_path: str, files_per_batch: int = 1,
                             failing_below: float = 0.5) -> DataFrame:
    """Hourly success rate per payment method; failing hours are also written as alerts."""
    rows = feed_stream(spark, source_path, schema, files_per_batch).where(
        F.col("transaction_date").isNotNull() & F.col("payment_method").isNotNull())
    ts = F.col("transaction_date")
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    hourly = rows.groupBy(hour_start.alias("hour_start"),
                          "payment_method").agg(F.count(F.lit(1)).alias("transactions"),
                                                F.count_if(is_paid("payment_status")).alias("successes"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = (batch.withColumn("success_rate", F.col("successes") / F.col("transactions"))
                  .withColumn("failing", F.col("success_rate") < failing_below)
                  .withColumn("_month", F.trunc(F.to_date("hour_start"), "month"))
                  .withColumn("_v", F.lit(int(batch_id))).checkpoint())
        merge_by_key(spark, table_path, scored, ["hour_start", "payment_method"], [F.col("_v")], "_month")
        alerts = scored.where(F.col("failing")).select("hour_start", "payment_method", "transactions", "success_rate",
                                                       F.lit(int(batch_id)).alias("batch_id"))
        publish(alerts, alerts_path, "batch_id")

    q = (hourly.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    _run(q)
    return read_version(spark, table_path).select("hour_start", "payment_method", "transactions", "successes",
                                                 "success_rate", "failing")


# --------------------------------------------------------------------------- landing ingest
SALES_COLUMNS = ["file_path", "customer_id", "order_id", "amount", "segment", "transaction_date", "quarantined"]


def typed_sales(records: DataFrame) -> DataFrame:
    """Typed sales records; ``raw`` keeps the text of all their fields for quarantine."""
    return records.select(
        "file_path", parse_id(F.col("customer_id").cast("string")).alias("customer_id"),
        F.col("order_id").cast("string").alias("order_id"),
        parse_currency(F.col("amount").cast("string")).alias("amount"),
        F.col("segment").cast("string").alias("segment"),
        parse_timestamp(F.col("transaction_date").cast("string")).alias("transaction_date"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in records.columns if c != "file_path"])).alias("raw")
    ).withColumn("quarantined", F.col("customer_id").isNull() | F.col("amount").isNull()
                 | F.col("transaction_date").isNull())


def process_landed_files(spark: SparkSession, paths: list[str], landing_root: str, sales_path: str,
                         quarantine_path: str, skipped_path: str, batch_id: int) -> None:
    """Load one batch of landed files: good records, quarantined records and skipped files."""
    report, dialects = landing.ingest_report(spark, landing_root, paths)
    usable = F.col("status") == "loaded"
    for c in UPLOAD_REQUIRED:
        usable = usable & F.array_contains("column_names", c)
    checked = report.select("file_path", usable.alias("usable")).checkpoint()
    skipped = checked.where("not usable").select("file_path", F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
    publish(skipped, skipped_path, "batch_id")
    parts = []
    for records in (landing.read_delimited(spark, paths, dialects), landing.read_json(spark, paths, dialects)):
        if set(UPLOAD_REQUIRED) <= set(records.columns):
            parts.append(typed_sales(records.join(checked.where("usable"), "file_path", "left_semi")))
    if not parts:
        return
    typed = reduce(DataFrame.unionByName, parts).withColumn("batch_id", F.lit(int(batch_id))).checkpoint()
    publish(typed.where(~F.col("quarantined")).drop("raw"), sales_path, "batch_id")
    publish(typed.where(F.col("quarantined")), quarantine_path, "batch_id")


def streaming_landing_ingest(spark: SparkSession, landing_root: str, sales_path: str, quarantine_path: str,
                             skipped_path: str, checkpoint_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Watch the landing folder and load files as they arrive; each file is processed once.

    A batch holds waiting files of up to `LANDING_BATCH_BYTES`, at least one, so many small files cost no
    more batches than a few large ones; ``files_per_batch`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", LANDING_BATCH_BYTES)
    # Only the names of arriving files pass through the stream; their contents are read as lines.
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    stream = (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
              .option(*limit).option("maxFileAge", MAX_FILE_AGE).load(landing.root_uri(spark, landing_root)).select("path"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        process_landed_files(spark, paths, landing_root, sales_path, quarantine_path, skipped_path, batch_id)

    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True).start()
    _run(q)
    # File streams leave out files of zero bytes.
    empty = landing.list_files(spark, landing_root).where("bytes = 0").select("file_path", F.lit(-1).cast("bigint").alias("batch_id"))
    publish(empty, skipped_path, "batch_id")
    out = []
    for path, flag in ((sales_path, False), (quarantine_path, True)):
        if versions(spark, path):
            out.append(read_version(spark, path).withColumn("quarantined", F.lit(flag)).select(*SALES_COLUMNS))
    if not out:
        return spark.createDataFrame([], "file_path string, customer_id bigint, order_id string, amount double, "
                                         "segment string, transaction_date timestamp_ntz, quarantined boolean")
    return out[0].unionByName(out[1]) if len(out) > 1 else out[0]
