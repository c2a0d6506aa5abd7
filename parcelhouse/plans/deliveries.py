"""Delivery jobs: the current state of each delivery and the reports built on it.

The feed repeats rows, delivers them late and mixes id case; the current delivery is
the feed row with the latest ``updated_at`` per lower-cased ``pipeline_id``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructField, StructType, TimestampType

from parcelhouse.functions.columns import hour_start, to_millis
from parcelhouse.operators import reports, rollups
from parcelhouse.operators.current import current_deliveries, normalized_updates
from parcelhouse.operators.merge import distinct_performers, upsert_touch
from parcelhouse.operators.validate import validate_deliveries
from parcelhouse.schemas import (
    FACT_DELIVERIES,
    HOURLY_DELIVERIES,
    ODS_DELIVERIES,
    ODS_PERFORMERS,
    Layout,
)
from parcelhouse.session import configure, new_warehouse, run_time
from parcelhouse.sources.tables import Warehouse, read_input, within_hours


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return current_deliveries(read_input(spark, base_dir, "delivery_updates"))


# The current deliveries, stated in SQL: latest row per lower-cased id, ties broken by
# the remaining values, greatest first, NULL lowest.
CURRENT_DELIVERIES_CTE = """
WITH u AS (
  SELECT lower(pipeline_id) AS pipeline_id, cost,
         estimated_at AT TIME ZONE 'UTC' AS estimated_at,
         lower(performer_id) AS performer_id,
         assigned_at AT TIME ZONE 'UTC' AS assigned_at,
         released_at AT TIME ZONE 'UTC' AS released_at,
         updated_at AT TIME ZONE 'UTC' AS updated_at
  FROM delivery_updates
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pipeline_id
      ORDER BY updated_at DESC, cost DESC NULLS LAST, estimated_at DESC NULLS LAST,
               performer_id DESC NULLS LAST, assigned_at DESC NULLS LAST,
               released_at DESC NULLS LAST) AS rn
    FROM u) WHERE rn = 1
)
"""


def courier_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier: completed deliveries, mean cost, mean assignment-to-release seconds."""
    return rollups.courier_efficiency(_current(spark, base_dir))


COURIER_EFFICIENCY_SQL = CURRENT_DELIVERIES_CTE + """
SELECT performer_id,
       count(*) AS total_deliveries,
       CASE WHEN count(cost) > 0 THEN sum(cost)::DOUBLE / count(cost) END AS avg_delivery_cost,
       CASE WHEN count(us) > 0 THEN sum(us)::DOUBLE / (count(us) * 1000000.0) END
         AS avg_delivery_time_seconds
FROM (SELECT *, epoch_us(released_at) - epoch_us(assigned_at) AS us FROM cur
      WHERE released_at IS NOT NULL)
GROUP BY performer_id
"""


def courier_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Couriers ranked from fastest to slowest mean delivery time."""
    return reports.courier_ranking(_current(spark, base_dir))


COURIER_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_time_seconds ASC NULLS LAST,
                               performer_id ASC NULLS LAST) AS INTEGER) AS rank, *
FROM (""" + COURIER_EFFICIENCY_SQL + """) ORDER BY rank
"""


def hourly_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of cost estimate and courier: count, total and mean cost, completions."""
    return rollups.hourly_deliveries(_current(spark, base_dir))


HOURLY_DELIVERIES_SQL = CURRENT_DELIVERIES_CTE + """
SELECT date_trunc('hour', estimated_at) AS hour, performer_id,
       count(*) AS deliveries_count,
       CAST(sum(cost) AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN count(cost) > 0 THEN sum(cost)::DOUBLE / count(cost) END AS avg_cost,
       count(released_at) AS completed_count
FROM cur GROUP BY 1, 2
"""


def delivery_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current deliveries counted by the latest stage they reached."""
    return reports.delivery_status_counts(_current(spark, base_dir))


DELIVERY_STATUS_COUNTS_SQL = CURRENT_DELIVERIES_CTE + """
SELECT CASE WHEN released_at IS NOT NULL THEN 'released'
            WHEN assigned_at IS NOT NULL THEN 'assigned'
            WHEN estimated_at IS NOT NULL THEN 'estimated'
            ELSE 'unknown' END AS status,
       count(*) AS deliveries_count
FROM cur GROUP BY 1
"""


def delivery_sla(spark: SparkSession, base_dir: str, limit_seconds: float = 3600) -> DataFrame:
    """Per day of release: mean delivery time, share over the limit and mean overrun."""
    return reports.delivery_sla(_current(spark, base_dir), limit_seconds)


DELIVERY_SLA_SQL = CURRENT_DELIVERIES_CTE + """
, t AS (SELECT CAST(released_at AS DATE) AS date,
               epoch_us(released_at) - epoch_us(assigned_at) AS us
        FROM cur WHERE released_at IS NOT NULL AND assigned_at IS NOT NULL)
SELECT date, count(*) AS deliveries_count,
       sum(us)::DOUBLE / (count(us) * 1000000.0) AS avg_delivery_seconds,
       count(*) FILTER (WHERE us > 3600000000) / count(*) AS over_limit_share,
       CASE WHEN count(*) FILTER (WHERE us > 3600000000) > 0 THEN
         sum(us - 3600000000) FILTER (WHERE us > 3600000000)::DOUBLE
           / (count(*) FILTER (WHERE us > 3600000000) * 1000000.0) END AS avg_overrun_seconds
FROM t GROUP BY date
"""


def delivery_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of estimate: deliveries and the shares later assigned and released."""
    return reports.delivery_funnel(_current(spark, base_dir))


DELIVERY_FUNNEL_SQL = CURRENT_DELIVERIES_CTE + """
SELECT CAST(estimated_at AS DATE) AS date, count(*) AS estimated_count,
       count(assigned_at) / count(*) AS assigned_share,
       count(released_at) / count(*) AS released_share
FROM cur WHERE estimated_at IS NOT NULL GROUP BY 1
"""


def delivery_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of release: exact count and approximate p50, p90 and p99 delivery times."""
    return reports.delivery_time_quantiles(_current(spark, base_dir))


def courier_daily_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier and day of release: completions, mean cost and mean delivery time."""
    return rollups.courier_daily(_current(spark, base_dir))


COURIER_DAILY_PERFORMANCE_SQL = CURRENT_DELIVERIES_CTE + """
SELECT performer_id, CAST(released_at AS DATE) AS date, count(*) AS completed_count,
       CASE WHEN count(cost) > 0 THEN sum(cost)::DOUBLE / count(cost) END AS avg_cost,
       CASE WHEN count(us) > 0 THEN sum(us)::DOUBLE / (count(us) * 1000000.0) END
         AS avg_delivery_seconds
FROM (SELECT *, epoch_us(released_at) - epoch_us(assigned_at) AS us FROM cur
      WHERE released_at IS NOT NULL)
GROUP BY 1, 2
"""


LOAD_AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def courier_hourly_load(
    spark: SparkSession, base_dir: str, as_of: datetime = LOAD_AS_OF
) -> DataFrame:
    """Per courier and hour: current deliveries assigned but not yet released then.

    Open deliveries count up to ``as_of``.
    """
    return reports.courier_hourly_load(_current(spark, base_dir), as_of)


COURIER_HOURLY_LOAD_SQL = CURRENT_DELIVERIES_CTE + """
SELECT performer_id, hour, count(*) AS active_deliveries
FROM (SELECT performer_id,
             unnest(generate_series(date_trunc('hour', assigned_at),
               date_trunc('hour', coalesce(released_at, TIMESTAMP '2025-02-01 00:00:00')),
               INTERVAL 1 HOUR)) AS hour
      FROM cur
      WHERE coalesce(released_at, TIMESTAMP '2025-02-01 00:00:00') >= assigned_at)
GROUP BY 1, 2
"""


def delivery_cost_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first estimate: deliveries, and those whose cost was revised, with the
    mean spread between their least and greatest cost.

    A revision that was undone later counts too.
    """
    configure(spark)
    feed = normalized_updates(read_input(spark, base_dir, "delivery_updates"))
    priced = feed.where(F.col("cost").isNotNull())
    per_delivery = priced.groupBy("pipeline_id").agg(
        F.min(F.struct("updated_at", "cost", "estimated_at")).alias("_first"),
        F.min("cost").alias("_least"),
        F.max("cost").alias("_greatest"),
    )
    revised = F.col("_least") != F.col("_greatest")
    return (
        per_delivery.where(F.col("_first.estimated_at").isNotNull())
        .groupBy(F.to_date("_first.estimated_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("priced_deliveries"),
            F.count_if(revised).alias("revised_deliveries"),
            F.try_divide(
                F.sum(
                    F.when(revised, F.col("_greatest") - F.col("_least"))
                ).cast("double"),
                F.count_if(revised),
            ).alias("avg_abs_revision"),
        )
    )


DELIVERY_COST_REVISIONS_SQL = """
WITH u AS (
  SELECT lower(pipeline_id) AS pipeline_id, cost, estimated_at AT TIME ZONE 'UTC' AS estimated_at,
         updated_at FROM delivery_updates WHERE cost IS NOT NULL),
f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_id
        ORDER BY updated_at, cost NULLS FIRST, estimated_at NULLS FIRST) rn FROM u) WHERE rn = 1),
l AS (SELECT pipeline_id, min(cost) AS least, max(cost) AS most FROM u GROUP BY 1)
SELECT CAST(f.estimated_at AS DATE) AS date, count(*) AS priced_deliveries,
       count(*) FILTER (WHERE least <> most) AS revised_deliveries,
       CASE WHEN count(*) FILTER (WHERE least <> most) > 0 THEN
         sum(most - least) FILTER (WHERE least <> most)::DOUBLE
           / count(*) FILTER (WHERE least <> most) END AS avg_abs_revision
FROM f JOIN l USING (pipeline_id) WHERE f.estimated_at IS NOT NULL GROUP BY 1
"""


def delivery_feed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with its verdict and the codes of the rules it breaks."""
    configure(spark)
    return validate_deliveries(read_input(spark, base_dir, "delivery_updates"))


_UUID_RE = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"

DELIVERY_FEED_VALIDATION_SQL = f"""
WITH r AS (
  SELECT pipeline_id, updated_at AT TIME ZONE 'UTC' AS updated_at,
    concat_ws(',',
      CASE WHEN pipeline_id IS NULL OR NOT regexp_full_match(pipeline_id, {_UUID_RE})
           THEN 'bad_pipeline_id' END,
      CASE WHEN performer_id IS NOT NULL AND NOT regexp_full_match(performer_id, {_UUID_RE})
           THEN 'bad_performer_id' END,
      CASE WHEN cost < 0 THEN 'negative_cost' END,
      CASE WHEN released_at < assigned_at THEN 'release_before_assign' END) AS reason
  FROM delivery_updates)
SELECT pipeline_id, updated_at, reason = '' AS is_valid, NULLIF(reason, '') AS reason FROM r
"""


# -- loads ------------------------------------------------------------------------------

# The stored operational deliveries table also keeps each row's ``updated_at``, so a
# late feed row (older ``updated_at``) never overwrites a newer state.
ODS_DELIVERIES_STORED = Layout(
    StructType(ODS_DELIVERIES.schema.fields + [StructField("updated_at", TimestampType())]),
    ODS_DELIVERIES.key,
    sort_by=("estimated_at", "pipeline_id"),
)
ODS_DELIVERY_COLUMNS = [f.name for f in ODS_DELIVERIES.schema.fields]


def _stamped(df: DataFrame, as_of: datetime, cols: list[str]) -> DataFrame:
    out = df.withColumn("load_timestamp", F.lit(as_of).cast("timestamp")).withColumn(
        "is_valid", F.lit(True)
    )
    return out.select(*cols)


ODS_BUCKETS = 16


def load_deliveries(
    wh: Warehouse,
    batch_updates: DataFrame,
    as_of: datetime,
    table: str = "ods_deliveries",
    buckets: int = ODS_BUCKETS,
    incoming: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Fold a batch of feed rows into the operational deliveries table.

    Per delivery the latest row by ``updated_at`` wins among the stored row and the
    batch rows, so any split of the feed into batches, late rows included, gives the
    same table.  The table is partitioned by a hash bucket of ``pipeline_id``; only the
    buckets holding a delivery of the batch are rewritten.  A caller that already has
    the batch's current rows (``incoming``) and their stored rows (``stored``, staged)
    passes them to avoid computing them again.
    """
    cols = [f.name for f in ODS_DELIVERIES_STORED.schema.fields]
    if incoming is None:
        incoming = wh.stage(current_deliveries(batch_updates))
    if not wh.exists(table):
        wh.append_keyed(table, _stamped(incoming, as_of, cols), ODS_DELIVERIES_STORED, buckets)
        return wh.read(table).drop("bucket")
    if stored is None:
        stored = wh.stage(wh.rows_for_keys(table, ODS_DELIVERIES_STORED, incoming.select("pipeline_id"), buckets))
    winners = current_deliveries(stored.select(*incoming.columns).unionByName(incoming))
    known = stored.select("pipeline_id")
    wh.merge_keyed(table, ODS_DELIVERIES_STORED, _stamped(winners, as_of, cols), None, buckets, known)
    return wh.read(table).drop("bucket")


def delivery_ods_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the whole feed into the operational deliveries table, in two batches.

    The feed is split at its median ``updated_at`` and the later half is loaded first,
    so the earlier half arrives late: the table must still hold each latest row.
    """
    wh = new_warehouse(spark, "delivery_ods")
    updates = read_input(spark, base_dir, "delivery_updates")
    cut = updates.select(F.percentile_approx("updated_at", 0.5)).scalar()
    stamp = run_time()
    load_deliveries(wh, updates.where(F.col("updated_at") >= cut), stamp)
    out = load_deliveries(wh, updates.where(~(F.col("updated_at") >= cut)), stamp)
    return out.select(*ODS_DELIVERY_COLUMNS)


def load_performers(
    wh: Warehouse, updates: DataFrame, as_of: datetime, table: str = "ods_performers"
) -> DataFrame:
    """Register the couriers of a feed batch: new ones inserted, known ones re-stamped."""
    batch = distinct_performers(updates)
    cols = [f.name for f in ODS_PERFORMERS.schema.fields]
    if wh.exists(table):
        merged = upsert_touch(wh.read(table), batch, ["id"], as_of)
    else:
        merged = _stamped(batch, as_of, cols)
    return wh.replace(table, merged, ODS_PERFORMERS)


def performer_ods_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register every courier of the feed once; loading the feed again adds no rows."""
    wh = new_warehouse(spark, "performer_ods")
    updates = read_input(spark, base_dir, "delivery_updates")
    load_performers(wh, updates, run_time())
    return load_performers(wh, updates, run_time())


# -- facts ----------------------------------------------------------------------------


def fact_rows(current: DataFrame, processed: datetime) -> DataFrame:
    """Current deliveries as fact rows: cost widened, times cut to milliseconds."""
    return current.select(
        "pipeline_id",
        F.col("cost").cast("decimal(18,2)").alias("cost"),
        to_millis("estimated_at").alias("estimated_at"),
        "performer_id",
        to_millis("assigned_at").alias("assigned_at"),
        to_millis("released_at").alias("released_at"),
        F.lit(processed).cast("timestamp").alias("processed_dttm"),
    )


def load_delivery_facts(
    wh: Warehouse, current: DataFrame, processed: datetime, table: str = "fact_deliveries"
) -> DataFrame:
    """Merge current deliveries into the month-partitioned fact table by key.

    A delivery whose estimate moved leaves its old month; rerunning with the same rows
    replaces them instead of adding copies.
    """
    wh.merge_months(table, fact_rows(current, processed), FACT_DELIVERIES, "pipeline_id")
    return wh.read(table)


def fact_delivery_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load current deliveries into the month-partitioned fact table, twice.

    First the state as of the feed's median ``updated_at``, then the full feed: moved
    deliveries leave their old month and reloaded ones are replaced, not duplicated.
    """
    wh = new_warehouse(spark, "fact_deliveries")
    updates = read_input(spark, base_dir, "delivery_updates")
    cut = updates.select(F.percentile_approx("updated_at", 0.5)).scalar()
    stamp = run_time()
    load_delivery_facts(wh, current_deliveries(updates.where(F.col("updated_at") < cut)), stamp)
    current = wh.stage(current_deliveries(updates))
    load_delivery_facts(wh, current, stamp)
    out = load_delivery_facts(wh, current, stamp)
    return out.select(*[f.name for f in FACT_DELIVERIES.schema.fields])


def apply_retention(wh: Warehouse, table: str, as_of: datetime, keep_months: int) -> None:
    """Drop month partitions older than ``keep_months`` before ``as_of``'s month.

    Whole partitions are dropped through the catalog; the NULL month stays.
    """
    y, m = as_of.year, as_of.month - keep_months
    while m <= 0:
        y, m = y - 1, m + 12
    oldest_kept = y * 100 + m
    for month in wh.months(table):
        if month is not None and month < oldest_kept:
            wh.drop_month(table, month)


def month_retention(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime = datetime(2025, 2, 1, tzinfo=timezone.utc),
    keep_months: int = 3,
) -> DataFrame:
    """Build the delivery fact table, then drop months older than the retention period."""
    wh = new_warehouse(spark, "retention")
    updates = read_input(spark, base_dir, "delivery_updates")
    load_delivery_facts(wh, current_deliveries(updates), run_time())
    apply_retention(wh, "fact_deliveries", as_of, keep_months)
    return wh.read("fact_deliveries").select("pipeline_id", F.col("month").cast("int"))


MONTH_RETENTION_SQL = CURRENT_DELIVERIES_CTE + """
SELECT pipeline_id, m AS month FROM (
  SELECT pipeline_id, CAST(year(estimated_at) * 100 + month(estimated_at) AS INTEGER) AS m
  FROM cur) WHERE m IS NULL OR m >= 202411
"""


# -- rollup refresh -------------------------------------------------------------------


def _hour_keys(df: DataFrame) -> DataFrame:
    return df.select(hour_start("estimated_at").alias("hour"))


def refresh_hourly_deliveries(
    wh: Warehouse, batch_updates: DataFrame, as_of: datetime, table: str = "hourly_deliveries"
) -> DataFrame:
    """Fold a feed batch into the stored deliveries and refresh only the touched hours.

    Touched hours are those of the batch's deliveries before and after the change, so
    a delivery whose estimate or courier moved leaves its old group.  Those hours are
    recomputed from the current deliveries (true means, never sums of batch means);
    hours that end up empty disappear.  The hour sets hold one row per hour.
    """
    incoming = wh.stage(current_deliveries(batch_updates))
    hours = _hour_keys(incoming)
    stored = None
    if wh.exists("ods_deliveries"):
        # Staged: the deliveries table is rewritten below.
        ids = incoming.select("pipeline_id")
        stored = wh.stage(wh.rows_for_keys("ods_deliveries", ODS_DELIVERIES_STORED, ids, ODS_BUCKETS))
        # A delivery's new state is its stored row or an incoming one, so these hours
        # cover both its old and its new group.
        hours = hours.unionByName(_hour_keys(stored))
    hours = wh.stage(hours.distinct())
    after = load_deliveries(wh, batch_updates, as_of, incoming=incoming, stored=stored)
    fresh = rollups.hourly_deliveries(within_hours(after, "estimated_at", hours))
    return wh.replace_hours(table, fresh, hours, HOURLY_DELIVERIES)


def rollup_refresh(
    spark: SparkSession,
    base_dir: str,
    cut: datetime = datetime(2025, 1, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the hourly delivery rollup from feed rows before ``cut``, then refresh it
    with the rest; the result equals the rollup of the whole feed."""
    wh = new_warehouse(spark, "rollup_refresh")
    updates = read_input(spark, base_dir, "delivery_updates")
    stamp = run_time()
    refresh_hourly_deliveries(wh, updates.where(F.col("updated_at") < F.lit(cut)), stamp)
    rest = updates.where(~(F.col("updated_at") < F.lit(cut)))
    return refresh_hourly_deliveries(wh, rest, stamp)


# The rollup of all rows, which the refreshed rollup must equal.
ROLLUP_REFRESH_SQL = HOURLY_DELIVERIES_SQL
