"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock, a repeated JSON key keeps its last value
# when payloads are parsed to VARIANT, INSERT OVERWRITE replaces only the partitions it
# writes, timestamps keep min/max statistics in Parquet, and adaptive execution may
# coalesce small shuffles and split skewed join partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on; safe to call repeatedly."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the checkpoint folder the session names (``spark.checkpoint.dir``).  A session
    that names none gets a new folder below its warehouse, which executors share too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def run_time() -> datetime:
    """The time stamped on rows a run writes: now, in UTC, cut to whole milliseconds."""
    now = datetime.now(timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def new_warehouse(spark: SparkSession, label: str = "run"):
    """A fresh warehouse (catalog database) in its own folder under the shared folder."""
    from parcelhouse.sources.tables import Warehouse

    configure(spark)
    token = uuid.uuid4().hex[:12]
    root = f"{shared_dir(spark)}/parcelhouse/{label}-{token}"
    return Warehouse(spark, root, f"ph_{label}_{token}")
