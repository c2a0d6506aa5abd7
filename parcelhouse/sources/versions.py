"""Keyed tables that take changes by appending them.

A batch writes one row per key that it changes, whatever the size of the table.  Readers
take the latest version of each key, and :meth:`VersionedTable.compact` drops the others
from time to time, bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.schemas import Layout
from parcelhouse.sources.tables import Warehouse, key_bucket


class VersionedTable:
    """A keyed table stored as versions of its rows, partitioned by a hash bucket of the key.

    Versions are whole numbers that rise from batch to batch.  Appending a batch again under
    its number, as a retry does, changes nothing.
    """

    def __init__(self, wh: Warehouse, name: str, layout: Layout, buckets: int = 16):
        self.wh, self.name, self.layout, self.buckets = wh, name, layout, buckets
        self.columns = layout.schema.names

    def _append(self, rows: DataFrame, version: int, removed: bool) -> None:
        bucket = key_bucket(self.layout.key, self.buckets)
        out = rows.select(*self.columns, F.lit(version).cast("bigint").alias("version"), F.lit(removed).alias("removed"), bucket.alias("bucket"))
        if self.wh.exists(self.name):
            out.write.insertInto(self.wh.name(self.name))
        else:
            out.write.format("parquet").partitionBy("bucket").saveAsTable(self.wh.name(self.name))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert new keys and replace all columns of known ones, NULLs included.

        ``rows`` must hold one row per key.
        """
        self._append(rows, version, removed=False)

    def remove(self, keys: DataFrame, version: int) -> None:
        """Remove keys; those that the table does not hold are ignored."""
        key = set(self.layout.key)
        empty = [F.col(f.name) if f.name in key else F.lit(None).cast(f.dataType).alias(f.name) for f in self.layout.schema.fields]
        self._append(keys.select(*empty), version, removed=True)

    def _latest(self, rows: DataFrame) -> DataFrame:
        # An aggregate keeps one row per key and task before the shuffle.
        others = [c for c in self.columns if c not in self.layout.key]
        state = F.max(F.struct("version", "removed", *others)).alias("state")
        found = rows.groupBy("bucket", *self.layout.key).agg(state).where(~F.col("state.removed"))
        kept = [F.col(c) if c in self.layout.key else F.col(f"state.{c}").alias(c) for c in self.columns]
        return found.select(*kept, "state.version", "state.removed", "bucket")

    def read(self, where: Column | None = None) -> DataFrame:
        """The latest row of every key; ``where`` may limit the buckets that are read."""
        stored = self.wh.read(self.name)
        return self._latest(stored if where is None else stored.where(where)).select(*self.columns)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The latest rows of the given keys, from their buckets alone."""
        buckets = [r[0] for r in keys.select(key_bucket(self.layout.key, self.buckets)).distinct().collect()]
        return self.read(F.col("bucket").isin(buckets)).join(keys.select(*self.layout.key), list(self.layout.key), "left_semi")

    def compact(self, stale_share: float = 0.2) -> list[int]:
        """Rewrite the buckets in which more than ``stale_share`` of the rows are out of date.

        Must not run beside a batch.  Returns the buckets rewritten.
        """
        stored = self.wh.read(self.name)
        live = self._latest(stored).groupBy("bucket").agg(F.count("*").alias("live"))
        held = stored.groupBy("bucket").agg(F.count("*").alias("held")).join(live, "bucket", "left")
        stale = [r.bucket for r in held.where(F.coalesce("live", F.lit(0)) < F.col("held") * (1 - stale_share)).collect()]
        if stale:
            rows = self.wh.stage(self._latest(stored.where(F.col("bucket").isin(stale))))
            rows.write.insertInto(self.wh.name(self.name), overwrite=True)
            left = {r.bucket for r in rows.select("bucket").distinct().collect()}
            for bucket in set(stale) - left:
                self.wh.spark.sql(f"ALTER TABLE {self.wh.name(self.name)} DROP IF EXISTS PARTITION (bucket={bucket})")
        return sorted(stale)
