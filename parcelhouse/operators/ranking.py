"""Numbering rows in a global order without moving them to one task.

A window with no partition key sends every row to a single task.  Instead the rows are
range-partitioned and sorted, staged in the checkpoint folder (range boundaries come
from sampling, so both passes below must see the same partitions), and numbered as
partition offset plus position within the partition.  The offsets table has one row
per partition, a bound fixed by configuration, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelhouse.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... in the given order over the whole DataFrame."""
    shared_dir(df.sparkSession)
    staged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    ids = staged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ids.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
