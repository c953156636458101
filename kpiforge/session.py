"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for timestamp_ntz
# data, adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # MIN/MAX/COUNT without filters (the default reference dates) come from Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
    # Large shuffles start wide and are coalesced at run time to ~256 MB partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "kpiforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20, min_partitions: int = 200,
               max_partitions: int = 40000) -> dict[str, str]:
    """Sizing for an input of ``input_bytes``: shuffles start at one partition per ~256 MB of
    input, capped so shuffle bookkeeping (map tasks x reduce partitions) stays manageable
    (adaptive execution then coalesces small ones), scans split files into 512 MB pieces, and
    a broadcast side stays under 64 MB.
    """
    shuffle = min(max_partitions, max(min_partitions, int(input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and side outputs below it so that they
    survive executor loss.  The setting must be provided by the deployment.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
