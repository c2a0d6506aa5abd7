"""Which messages were loaded in time, from the topics and the loader's log as streams.

Both streams only append short rows to one table.  The report combines the rows of each
message, so it does not matter which stream is ahead, how late a row comes, or whether a
restarted batch appends its rows again; a load that turns up later withdraws a report.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.columns import month_key
from parcelhouse.sources.tables import Warehouse

MESSAGE = ("topic", "partition", "offset")


@dataclass
class LoadWatch:
    """Collects message and load times in the table ``message_loads``."""

    wh: Warehouse
    table: str = "message_loads"

    def add_messages(self, batch: DataFrame, batch_id: int) -> None:
        """A micro-batch of topic records."""
        self._append(batch.select(*MESSAGE, F.col("timestamp").alias("message_time"), F.lit(None).cast("timestamp").alias("loaded_at")))

    def add_loads(self, batch: DataFrame, batch_id: int) -> None:
        """A micro-batch of the loader's log."""
        first = batch.groupBy(*MESSAGE).agg(F.min("load_timestamp").alias("loaded_at"))
        self._append(first.select(*MESSAGE, F.lit(None).cast("timestamp").alias("message_time"), "loaded_at"))

    def _append(self, rows: DataFrame) -> None:
        rows = rows.withColumn("month", month_key(F.coalesce("message_time", "loaded_at")))
        if self.wh.exists(self.table):
            rows.write.insertInto(self.wh.name(self.table))
        else:
            rows.write.format("parquet").partitionBy("month").saveAsTable(self.wh.name(self.table))

    def late(self, limit: timedelta, as_of: datetime) -> DataFrame:
        """Messages due by ``as_of`` that no load within ``limit`` of their time is known for."""
        known = self.wh.read(self.table).groupBy(*MESSAGE).agg(F.max("message_time").alias("message_time"), F.min("loaded_at").alias("loaded_at"))
        due = known.withColumn("deadline", F.col("message_time") + F.lit(limit)).where(F.col("deadline") <= F.lit(as_of))
        return due.where(F.col("loaded_at").isNull() | (F.col("loaded_at") > F.col("deadline"))).select(*MESSAGE, "message_time", "deadline")
