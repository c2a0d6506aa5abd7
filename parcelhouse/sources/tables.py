"""Inputs and warehouse tables.

Inputs are Parquet files read with their declared schema.  Warehouse tables are
catalog tables stored as Parquet under one folder: keyed operational tables,
month-partitioned fact tables sorted by time and key, and hourly rollups and marts.
Updates recompute the affected partitions as a DataFrame and replace exactly those
partitions with a dynamic INSERT OVERWRITE, which moves the new files in place only when
all are written, so the result may read the partitions that it replaces.  A partition that ends up empty is dropped through
``ALTER TABLE ... DROP PARTITION``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.columns import month_key
from parcelhouse.schemas import INPUTS, Layout
from parcelhouse.session import run_time

# So many keys are sent to every task.
FEW_KEYS = 100_000
RUN_LOG = "job string, row_count bigint, run_at timestamp"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw input ``name`` from ``base_dir/name.parquet`` with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = INPUTS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def sent_if_few(rows: DataFrame) -> DataFrame:
    """The rows, sent to every task while they are few, so that what they are joined to is not shuffled."""
    return F.broadcast(rows) if rows.limit(FEW_KEYS + 1).count() <= FEW_KEYS else rows


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _among(partition: str, values: set[int | None]) -> Column:
    """True for the given values of a partition column; the scan skips all other folders."""
    chosen = F.col(partition).isin([v for v in values if v is not None])
    return chosen | F.col(partition).isNull() if None in values else chosen


def _partition_value(path: str, column: str) -> int | None:
    """The value of a partition column in a partition's name or the path of one of its files."""
    value = path.rpartition(f"{column}=")[2].split("/", 1)[0]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else int(value)


class Warehouse:
    """A catalog database whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/tables'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, *parts: str) -> str:
        """A folder under the warehouse root, e.g. for stream checkpoints."""
        return "/".join((self.root, *parts))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """The table as stored now.

        Its file listing is refreshed first: a micro-batch writes through the stream's
        own session, whose writes do not invalidate this session's cached listing.
        """
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    # -- staging ---------------------------------------------------------------------

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the checkpoint folder and cut its lineage.

        Needed before a result that reads a table overwrites part of that same table,
        and it keeps a retried stage from recomputing the whole plan.
        """
        return df.checkpoint(eager=True)

    def _without(self, stored: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
        """Stored rows whose key is not among ``gone``.

        A few keys are sent to the tasks that read the table.  Most keys of a large batch are
        new, so those that the table holds are found first, from the key columns alone.  While
        they are few, the other columns need not be shuffled.
        """
        few = sent_if_few(gone)
        if few is not gone:
            return stored.join(few, keys, "left_anti")
        held = self.stage(stored.select(*keys).join(gone, keys, "left_semi").distinct())
        return stored.join(sent_if_few(held), keys, "left_anti")

    # -- run log ---------------------------------------------------------------------

    def log_rows(self, job: str, row_count: int) -> int:
        """Record in the table ``run_log`` how many rows a job handled; returns the number."""
        entry = self.spark.createDataFrame([(job, row_count, run_time())], RUN_LOG)
        entry.coalesce(1).write.mode("append").saveAsTable(self.name("run_log"))
        return row_count

    # -- keyed tables ----------------------------------------------------------------

    def replace(self, table: str, df: DataFrame, layout: Layout) -> DataFrame:
        """Write ``df`` as the whole content of an unpartitioned keyed table."""
        cols = [f.name for f in layout.schema.fields]
        out = df.select(*cols)
        if self.exists(table):
            out = self.stage(out)
            out.write.insertInto(self.name(table), overwrite=True)
        else:
            out.write.format("parquet").mode("overwrite").saveAsTable(self.name(table))
        return self.read(table)

    # -- month-partitioned tables -----------------------------------------------------

    def with_month(self, df: DataFrame, layout: Layout) -> DataFrame:
        cols = [f.name for f in layout.schema.fields]
        return df.select(*cols, month_key(layout.month_of).alias("month"))

    def write_months(
        self,
        table: str,
        df: DataFrame,
        layout: Layout,
        touched_months: Iterable[int | None] = (),
    ) -> None:
        """Replace the months present in ``df`` with its rows, sorted by the layout.

        Months listed in ``touched_months`` that ``df`` leaves empty are dropped, so a
        row that moved to another month does not linger in its old one.  Range
        partitioning on (month, sort keys) gives each task a contiguous slice, so each
        file holds one month, sorted, and min/max statistics skip row groups.
        """
        cols = [f.name for f in layout.schema.fields]
        out = self.with_month(df, layout) if "month" not in df.columns else df
        # INSERT is by position: always write in the table's column order.
        out = out.select(*cols, "month")
        out = out.repartitionByRange("month", *layout.sort_by).sortWithinPartitions(
            "month", *layout.sort_by
        )
        if self.exists(table):
            self._overwrite(table, out, "month", touched_months)
        else:
            (
                out.write.format("parquet")
                .partitionBy("month")
                .mode("overwrite")
                .saveAsTable(self.name(table))
            )

    def append_months(self, table: str, rows: DataFrame, layout: Layout) -> None:
        """Add rows to a month-partitioned table in new files; what it holds is not read."""
        if not self.exists(table):
            self.write_months(table, rows, layout)
            return
        order = ("month", *layout.sort_by)
        out = self.with_month(rows, layout).repartitionByRange(*order).sortWithinPartitions(*order)
        out.write.insertInto(self.name(table))

    def merge_months(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout,
        key: str,
        replaced: Column | None = None,
        months: Iterable[int | None] | None = None,
    ) -> None:
        """Merge ``rows`` into a month-partitioned table by ``key``.

        ``months`` names the months besides the rows' own in which stored copies can be, where
        that is known; others are then not read at all.

        Stored rows that share a key with ``rows`` go, whatever month they are in, and so
        do those for which ``replaced`` holds.  Only months that gain or lose rows are
        rewritten; one left empty is dropped.
        """
        if not self.exists(table):
            self.write_months(table, rows, layout)
            return
        rows = self.with_month(rows, layout) if "month" not in rows.columns else rows
        placed = self.stage(rows.select(key, "month"))
        in_month = lambda df: {r.month for r in df.select("month").distinct().collect()}
        touched = in_month(placed)
        stored = self.read(table) if months is None else self.read_months(table, touched | set(months))
        if replaced is not None:
            touched |= in_month(stored.where(replaced))
            # A rerun finds most of its keys among these, so few are left to look up.
            stored = stored.where(~F.coalesce(replaced, F.lit(False)))
        # Looked up once, from the key column alone: these tell which months lose rows, and which rows.
        copies = stored.select(key, "month").join(sent_if_few(placed.select(key)), key, "left_semi")
        copies = self.stage(copies)
        touched |= in_month(copies)
        kept = stored.where(_among("month", touched)).join(sent_if_few(copies.select(key)), key, "left_anti")
        self.write_months(table, kept.unionByName(rows), layout, touched)

    def delete_from_months(self, table: str, layout: Layout, doomed: DataFrame, months: Iterable[int | None]) -> None:
        """Delete the rows whose columns match a row of ``doomed``; only ``months`` are read and rewritten."""
        months = set(months)
        if months:
            kept = self.read_months(table, months).join(sent_if_few(doomed), doomed.columns, "left_anti")
            self._put_back(table, kept, "month", layout.sort_by, months)

    def delete_where(
        self, table: str, layout: Layout, doomed: Column, touched: Iterable[int | None], partition: str = "bucket"
    ) -> None:
        """Delete the rows for which ``doomed`` holds from the partitions ``touched``; others are not read."""
        touched = set(touched)
        if touched:
            kept = self._in_partitions(table, partition, touched).where(~F.coalesce(doomed, F.lit(False)))
            self._put_back(table, kept, partition, layout.sort_by or layout.key, touched)

    def _put_back(self, table: str, kept: DataFrame, partition: str, order: Iterable[str], touched: set[int | None]) -> None:
        """Replace the partitions ``touched`` with what is kept of them.

        The tasks that read the rows also write them, so a large file keeps its range of the
        sort order without a shuffle.
        """
        # INSERT is by position.
        kept = kept.select(*self.spark.table(self.name(table)).columns)
        self._overwrite(table, kept.sortWithinPartitions(partition, *order), partition, touched)

    def _overwrite(self, table: str, out: DataFrame, partition: str, touched: Iterable[int | None]) -> None:
        """Replace the partitions that ``out`` has rows for, and drop those of ``touched`` that it leaves empty.

        A partition that gets no rows keeps its files.  Their names tell which ones to drop, so
        ``out`` need not be computed a second time to ask for its partitions.
        """
        touched = set(touched)
        old = set(self._in_partitions(table, partition, touched).inputFiles())
        out.write.insertInto(self.name(table), overwrite=True)
        left = old & set(self._in_partitions(table, partition, touched).inputFiles())
        for value in {_partition_value(file, partition) for file in left}:
            self._drop_partition(table, partition, value)

    def replace_hours(
        self, table: str, fresh: DataFrame, hours: DataFrame, layout: Layout
    ) -> DataFrame:
        """Replace the rows of the given hours in a month-partitioned rollup.

        Only the months holding a touched hour are rewritten: their other hours are
        kept, the touched hours take the ``fresh`` rows, and a month left empty is
        dropped.  Returns the rollup without its partition column.
        """
        cols = [f.name for f in layout.schema.fields]
        fresh = fresh.select(*cols)
        if not self.exists(table):
            self.write_months(table, fresh, layout)
            return self.read(table).select(*cols)
        # ``hours`` is small and already materialized by the caller (a staged or
        # logged hour set), so it is read again rather than staged once more.
        hours = hours.select("hour").distinct()
        months = hours.select(month_key("hour").alias("month")).distinct()
        touched = [r[0] for r in months.collect()]
        stored = in_months(self.read(table), months)
        h = hours.select(F.col("hour").alias("_h"))
        kept = stored.join(h, stored["hour"].eqNullSafe(h["_h"]), "left_anti").select(*cols)
        merged = self.stage(kept.unionByName(fresh))
        self.write_months(table, merged, layout, touched)
        return self.read(table).select(*cols)

    def read_months(self, table: str, months: Iterable[int | None]) -> DataFrame:
        """The table's rows of the given months; the scan skips all other folders."""
        return self._in_partitions(table, "month", set(months))

    def _in_partitions(self, table: str, partition: str, values: set[int | None]) -> DataFrame:
        return self.read(table).where(_among(partition, values))

    def months(self, table: str) -> list[int | None]:
        """Month partitions of a table; partition metadata only, no data is read."""
        rows = self.spark.sql(f"SHOW PARTITIONS {_quote(self.name(table))}").collect()
        out: list[int | None] = []
        for row in rows:
            value = row[0].split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else int(value))
        return out

    def drop_month(self, table: str, month: int | None) -> None:
        self._drop_partition(table, "month", month)

    def _drop_partition(self, table: str, column: str, value: int | None) -> None:
        # NULL is stored under Hive's default partition name.
        spec = f"{column}='__HIVE_DEFAULT_PARTITION__'" if value is None else f"{column}={int(value)}"
        self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} DROP IF EXISTS PARTITION ({spec})")

    # -- hash-bucketed keyed tables ---------------------------------------------------

    def append_keyed(self, table: str, rows: DataFrame, layout: Layout, buckets: int) -> None:
        """Append rows to a keyed table partitioned by a hash bucket of its key."""
        cols = [f.name for f in layout.schema.fields]
        out = rows.select(*cols, key_bucket(layout.key, buckets).alias("bucket"))
        out = _sorted_in_buckets(out, layout)
        if self.exists(table):
            out.write.insertInto(self.name(table))
        else:
            out.write.format("parquet").partitionBy("bucket").mode("overwrite").saveAsTable(
                self.name(table)
            )

    def rows_for_keys(self, table: str, layout: Layout, keys: DataFrame, buckets: int) -> DataFrame:
        """Stored rows of a hash-bucketed table whose key is among ``keys``.

        Only the buckets those keys hash to are read: their list (at most ``buckets``
        values) becomes a partition filter, so the scan skips every other folder.
        """
        key_cols = list(layout.key)
        stored = self.read(table).where(F.col("bucket").isin(self.buckets_of(layout, keys, buckets))).drop("bucket")
        return stored.join(keys.select(*key_cols), key_cols, "left_semi")

    def buckets_of(self, layout: Layout, keys: DataFrame, buckets: int) -> list[int]:
        """The hash buckets that the keys fall in."""
        return [r[0] for r in keys.select(key_bucket(layout.key, buckets).alias("b")).distinct().collect()]

    def merge_keyed(
        self,
        table: str,
        layout: Layout,
        upserts: DataFrame,
        deletes: DataFrame | None,
        buckets: int,
        known: DataFrame | None = None,
    ) -> None:
        """Replace rows by key: ``upserts`` are whole new rows, ``deletes`` keys to remove.

        Only the hash buckets holding a touched key are rewritten (dynamic partition
        overwrite), so a small correction does not rewrite the table.  The touched
        bucket list has at most ``buckets`` rows, so broadcasting it is safe.  A caller that has
        looked up which of these keys are stored passes them as ``known``.
        """
        cols = [f.name for f in layout.schema.fields]
        keys = list(layout.key)
        bucket = key_bucket(layout.key, buckets).alias("bucket")
        up = upserts.select(*cols, bucket)
        if not self.exists(table):
            self.append_keyed(table, upserts, layout, buckets)
            return
        touched_keys = up.select(*keys, "bucket")
        if deletes is not None:
            touched_keys = touched_keys.unionByName(deletes.select(*keys, bucket))
        if known is None:
            touched_keys = self.stage(touched_keys)
        buckets_touched = {r[0] for r in touched_keys.select("bucket").distinct().collect()}
        stored = self.read(table).where(F.col("bucket").isin(list(buckets_touched)))
        if known is None:
            kept = self._without(stored, touched_keys.select(*keys), keys)
        else:
            kept = stored.join(sent_if_few(known), keys, "left_anti")
        # Stored rows are written by the tasks that read them, so they are not shuffled and a
        # large file keeps its range of the sort order.
        out = kept.select(*cols, "bucket").unionByName(_sorted_in_buckets(up, layout))
        out = out.sortWithinPartitions(*_order_in_buckets(layout))
        self._overwrite(table, out, "bucket", buckets_touched)

    def replace_buckets(self, table: str, rows: DataFrame, layout: Layout, buckets: int) -> None:
        """Write ``rows`` as the whole content of the buckets that they fall in, without a shuffle."""
        cols = [f.name for f in layout.schema.fields]
        out = rows.select(*cols, key_bucket(layout.key, buckets).alias("bucket"))
        out.sortWithinPartitions("bucket", *layout.key).write.insertInto(self.name(table), overwrite=True)

    def replace_keyed(self, table: str, layout: Layout, rows: DataFrame, buckets: int) -> None:
        """Replace the whole content of a hash-bucketed keyed table."""
        cols = [f.name for f in layout.schema.fields]
        out = self.stage(rows.select(*cols, key_bucket(layout.key, buckets).alias("bucket")))
        for b in self.partition_values(table, "bucket") if self.exists(table) else []:
            self.spark.sql(
                f"ALTER TABLE {_quote(self.name(table))} DROP IF EXISTS PARTITION (bucket={int(b)})"
            )
        if self.exists(table):
            out.write.insertInto(self.name(table), overwrite=True)
        else:
            out.write.format("parquet").partitionBy("bucket").saveAsTable(self.name(table))

    def partition_values(self, table: str, column: str) -> list[int | None]:
        """Values of one partition column; partition metadata only."""
        rows = self.spark.sql(f"SHOW PARTITIONS {_quote(self.name(table))}").collect()
        return [_partition_value(row[0], column) for row in rows]

    def scan_range(
        self, table: str, layout: Layout, start: datetime, end: datetime
    ) -> DataFrame:
        """Rows with ``start <= t < end``, reading only the months the range covers.

        A timestamp predicate alone does not prune month folders, so the matching
        ``month`` predicate is added; the timestamp predicate is pushed into Parquet.
        """
        t = F.col(layout.month_of)
        last = end - timedelta(microseconds=1)
        lo = start.year * 100 + start.month
        hi = last.year * 100 + last.month
        return self.read(table).where(
            F.col("month").between(lo, hi) & (t >= F.lit(start)) & (t < F.lit(end))
        )


def _order_in_buckets(layout: Layout) -> list[str]:
    return list(dict.fromkeys(("bucket", *layout.sort_by, *layout.key)))


def _sorted_in_buckets(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows dealt by ranges of bucket, sort order and key, and sorted in each task.

    A large bucket is written by many tasks, a small one by a single task.  Each file holds
    a narrow range of the sort order, so time-range reads skip most of them.
    """
    order = _order_in_buckets(layout)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def within_hours(df: DataFrame, time_col: str, hours: DataFrame) -> DataFrame:
    """Rows whose UTC hour of ``time_col`` is one of ``hours`` (NULL matches NULL).

    The earliest and latest hour (two values) become a literal range predicate first,
    which Parquet pushes down so sorted files skip row groups outside the range; the
    exact hour set is then applied by a semi join.
    """
    bounds = hours.agg(
        F.min("hour").alias("lo"),
        F.max("hour").alias("hi"),
        F.count_if(F.col("hour").isNull()).alias("nulls"),
    ).first()
    scoped = df
    if bounds["lo"] is not None:
        in_range = (F.col(time_col) >= F.lit(bounds["lo"])) & (
            F.col(time_col) < F.lit(bounds["hi"]) + F.expr("INTERVAL 1 HOUR")
        )
        if bounds["nulls"]:
            in_range = in_range | F.col(time_col).isNull()
        scoped = df.where(in_range)
    keyed = scoped.withColumn("_hour", F.date_trunc("hour", F.col(time_col)))
    h = hours.select(F.col("hour").alias("_h"))
    return keyed.join(h, keyed["_hour"].eqNullSafe(h["_h"]), "left_semi").drop("_hour")


def key_bucket(key: tuple[str, ...] | list[str], buckets: int):
    """Hash bucket of a key, the partition column of keyed tables."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def in_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``month`` is in ``months`` (NULL matches NULL).

    ``months`` holds at most one row per month, so it is broadcast.
    """
    m = F.broadcast(months.select(F.col("month").alias("_m")))
    return df.join(m, df["month"].eqNullSafe(m["_m"]), "left_semi")
