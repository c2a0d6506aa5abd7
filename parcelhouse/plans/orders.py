"""Order jobs: extracts, the replica and its change log, the operational store, order
facts, hourly statistics and route reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.columns import month_key, to_millis
from parcelhouse.operators import demand, history, network, reports, rollups
from parcelhouse.operators.merge import (
    apply_changes,
    upsert_batch_from_changes,
    upsert_overwrite,
    upsert_touch,
)
from parcelhouse.operators.validate import validate_order_changes
from parcelhouse.schemas import FACT_ORDERS, ODS_ORDERS, ORDER_COLUMNS, REPLICA_ORDERS
from parcelhouse.session import configure, new_warehouse, run_time
from parcelhouse.sources.tables import Warehouse, read_input
from parcelhouse.sources.versions import VersionedTable

HOUR = timedelta(hours=1)


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, base_dir, "order_source")


def hourly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of registration: orders and exact distinct source and target addresses."""
    return rollups.hourly_orders(_orders(spark, base_dir))


HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', registered_at AT TIME ZONE 'UTC') AS hour, count(*) AS orders_count,
       count(DISTINCT source_address_id) AS unique_source_addresses,
       count(DISTINCT target_address_id) AS unique_target_addresses
FROM order_source GROUP BY 1
"""


def hub_addresses(spark: SparkSession, base_dir: str, damping: float = network.DAMPING) -> DataFrame:
    """Each address with its importance in the network of routes, to choose places for depots."""
    orders = _orders(spark, base_dir)
    routes = orders.select(F.col("source_address_id").alias("source"), F.col("target_address_id").alias("target"))
    return network.hub_scores(routes, damping)


def approx_hourly_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: exact order count and sketch estimates of distinct addresses."""
    return rollups.approx_hourly_orders(_orders(spark, base_dir))


def store_hourly_reach(wh: Warehouse, orders: DataFrame, table: str = "hourly_reach") -> None:
    """Add a batch of orders to the stored hourly address sketches.

    A batch appends one row per hour that it holds, old hours included; nothing is
    rewritten, because sketches of one hour can be merged when they are read.
    """
    rows = rollups.hourly_reach(orders).withColumn("month", month_key("hour"))
    if wh.exists(table):
        rows.write.insertInto(wh.name(table))
    else:
        rows.write.format("parquet").partitionBy("month").saveAsTable(wh.name(table))


def address_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct addresses per day and month, from stored hourly sketches alone."""
    wh = new_warehouse(spark, "reach")
    store_hourly_reach(wh, _orders(spark, base_dir))
    return rollups.reach_by_period(wh.read("hourly_reach"))


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per directed (source, target) address pair."""
    return rollups.route_counts(_orders(spark, base_dir))


ROUTE_COUNTS_SQL = """
SELECT source_address_id, target_address_id, count(*) AS route_count
FROM order_source GROUP BY 1, 2
"""


def popular_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest directed routes, busiest first."""
    return reports.popular_routes(_orders(spark, base_dir), 10)


POPULAR_ROUTES_SQL = ROUTE_COUNTS_SQL + """
ORDER BY route_count DESC, source_address_id, target_address_id LIMIT 10
"""


def route_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, orders on each of the ten busiest routes of all history."""
    return reports.route_daily_trend(_orders(spark, base_dir), 10)


ROUTE_DAILY_TREND_SQL = """
WITH top AS (
  SELECT source_address_id, target_address_id,
         CAST(row_number() OVER (ORDER BY count(*) DESC, source_address_id, target_address_id)
              AS INTEGER) AS route_rank
  FROM order_source GROUP BY 1, 2
  ORDER BY count(*) DESC, source_address_id, target_address_id LIMIT 10)
SELECT CAST(o.registered_at AT TIME ZONE 'UTC' AS DATE) AS date, t.route_rank,
       o.source_address_id, o.target_address_id, count(*) AS orders_count
FROM order_source o JOIN top t USING (source_address_id, target_address_id)
GROUP BY 1, 2, 3, 4
"""


def approx_popular_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest routes from a bounded-memory frequent-items sketch."""
    return reports.approx_popular_routes(_orders(spark, base_dir), 10)


RECENT_AS_OF = datetime(2025, 1, 19, 12, tzinfo=timezone.utc)


def recent_hourly_orders(
    spark: SparkSession, base_dir: str, as_of: datetime = RECENT_AS_OF
) -> DataFrame:
    """Hourly order statistics whose hour starts in the last 24 hours, in time order.

    Orders before the first whole hour are filtered out in the scan.
    """
    first = as_of - timedelta(hours=24)
    if first != first.replace(minute=0, second=0, microsecond=0):
        first = first.replace(minute=0, second=0, microsecond=0) + HOUR
    recent = _orders(spark, base_dir).where(F.col("registered_at") >= F.lit(first))
    return reports.recent_hourly_orders(rollups.hourly_orders(recent), as_of)


RECENT_HOURLY_ORDERS_SQL = """
SELECT * FROM (""" + HOURLY_ORDERS_SQL + """) WHERE hour >= TIMESTAMP '2025-01-18 12:00:00'
ORDER BY hour
"""

EXTRACT_AS_OF = datetime(2025, 1, 20, tzinfo=timezone.utc)


def extract_orders(source: DataFrame, as_of: datetime) -> tuple[DataFrame, Observation]:
    """Orders registered at or after ``as_of`` minus one hour (no upper bound).

    The predicate compares the bare column with a literal, so it is pushed into the
    Parquet or JDBC scan.  The returned observation holds ``row_count``, the rows read,
    once the extract has been consumed.
    """
    obs = Observation("extract")
    rows = source.where(F.col("registered_at") >= F.lit(as_of - HOUR)).select(*ORDER_COLUMNS)
    return rows.observe(obs, F.count(F.lit(1)).alias("row_count")), obs


def extract_orders_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    as_of: datetime,
    properties: dict | None = None,
    readers: int = 8,
) -> tuple[DataFrame, Observation]:
    """The same extract from the source database over JDBC; the filter is pushed down.

    ``readers`` connections each read a part of the hour; later orders go to the last.
    """
    hour = {"lowerBound": f"{as_of - HOUR:%Y-%m-%d %H:%M:%S}", "upperBound": f"{as_of:%Y-%m-%d %H:%M:%S}"}
    options = {"url": url, "dbtable": table, "partitionColumn": "registered_at", "numPartitions": str(readers)}
    source = spark.read.format("jdbc").options(**options, **hour, **(properties or {})).load()
    return extract_orders(source, as_of)


def source_order_extract(
    spark: SparkSession, base_dir: str, as_of: datetime = EXTRACT_AS_OF
) -> DataFrame:
    """Orders registered in the last hour before ``as_of``, copied unchanged.

    The number of rows read goes to the warehouse's run log.
    """
    return store_extract(new_warehouse(spark, "extract"), _orders(spark, base_dir), as_of)


def store_extract(wh: Warehouse, source: DataFrame, as_of: datetime) -> DataFrame:
    """Read the extract once, log its row count, and return the rows read."""
    rows, obs = extract_orders(source, as_of)
    rows = wh.stage(rows)
    wh.log_rows("order_extract", obs.get["row_count"])
    return rows


SOURCE_ORDER_EXTRACT_SQL = """
SELECT id, source_address_id, target_address_id, extra, registered_at AT TIME ZONE 'UTC' AS registered_at
FROM order_source WHERE registered_at >= TIMESTAMPTZ '2025-01-19 23:00:00+00'
"""


def replica_order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the inserted and updated orders of the change log into the replica, twice.

    New ids are inserted; existing ids take every incoming column, NULLs included.  The
    second run with the same batch leaves the table as it was.
    """
    wh = new_warehouse(spark, "replica_upsert")
    replica = VersionedTable(wh, "replica_orders", REPLICA_ORDERS)
    replica.upsert(_orders(spark, base_dir), version=0)
    batch = upsert_batch_from_changes(read_input(spark, base_dir, "order_changes"))
    for version in (1, 2):
        upsert_replica(replica, batch, version)
    return replica.read()


def upsert_replica(replica: VersionedTable | Warehouse, batch: DataFrame, version: int | None = None) -> int:
    """Apply an upsert batch to the stored replica; logs and returns the number of rows applied.

    A versioned replica takes the batch as ``version``; given a warehouse, its plain table
    ``replica_orders`` is rewritten.
    """
    obs = Observation("applied")
    counted = batch.observe(obs, F.count(F.lit(1)).alias("applied"))
    if isinstance(replica, Warehouse):
        wh = replica
        wh.replace("replica_orders", upsert_overwrite(wh.read("replica_orders"), counted, ["id"]), REPLICA_ORDERS)
    else:
        wh = replica.wh
        replica.upsert(counted, version)
    return wh.log_rows("replica_upsert", obs.get.get("applied", 0))


REPLICA_ORDER_UPSERT_SQL = """
WITH b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
    FROM order_changes WHERE op IN ('I', 'U') AND id IS NOT NULL) WHERE rn = 1)
SELECT id, source_address_id, target_address_id, extra, registered_at AT TIME ZONE 'UTC' AS registered_at
FROM order_source WHERE id NOT IN (SELECT id FROM b)
UNION ALL
SELECT id, source_address_id, target_address_id, extra, registered_at AT TIME ZONE 'UTC' FROM b
"""


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source orders with the whole change log applied in seq order."""
    configure(spark)
    return apply_changes(
        read_input(spark, base_dir, "order_source"), read_input(spark, base_dir, "order_changes")
    )


def replica_change_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed the replica from the source copy, then apply the change log, twice."""
    wh = new_warehouse(spark, "replica_changes")
    source = _orders(spark, base_dir)
    changes = read_input(spark, base_dir, "order_changes")
    replica = wh.replace("replica_orders", source, REPLICA_ORDERS)
    for _ in range(2):
        replica = wh.replace("replica_orders", apply_changes(replica, changes), REPLICA_ORDERS)
    return replica


# Applying the change log, stated in SQL: after the last truncate, the last change per
# id decides; the source copy survives only when nothing was truncated.
CURRENT_ORDERS_CTE = """
WITH ch AS (SELECT DISTINCT * FROM order_changes),
t AS (SELECT max(seq) AS tseq FROM ch WHERE op = 'T'),
live AS (SELECT ch.* FROM ch, t
         WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL AND (t.tseq IS NULL OR seq > t.tseq)),
last AS (SELECT * EXCLUDE (rn) FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM live)
         WHERE rn = 1),
cur AS (
  SELECT s.id, s.source_address_id, s.target_address_id, s.extra,
         s.registered_at AT TIME ZONE 'UTC' AS registered_at
  FROM order_source s, t WHERE t.tseq IS NULL AND s.id NOT IN (SELECT id FROM last)
  UNION ALL
  SELECT id, source_address_id, target_address_id, extra, registered_at AT TIME ZONE 'UTC'
  FROM last WHERE op <> 'D')
"""

REPLICA_CHANGE_APPLY_SQL = CURRENT_ORDERS_CTE + "SELECT * FROM cur"


def order_store_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders on which the copied store has drifted from the source since the copy."""
    return demand.differences(_orders(spark, base_dir), current_orders(spark, base_dir), "id")


ORDER_STORE_RECONCILE_SQL = CURRENT_ORDERS_CTE + """
, old AS (SELECT id, source_address_id, target_address_id, extra,
                 registered_at AT TIME ZONE 'UTC' AS registered_at, TRUE AS held FROM order_source)
, new AS (SELECT *, TRUE AS held FROM cur)
, d AS (SELECT coalesce(old.id, new.id) AS id, old.held AS in_store, new.held AS in_source, concat_ws(',',
          CASE WHEN old.source_address_id IS DISTINCT FROM new.source_address_id THEN 'source_address_id' END,
          CASE WHEN old.target_address_id IS DISTINCT FROM new.target_address_id THEN 'target_address_id' END,
          CASE WHEN old.extra IS DISTINCT FROM new.extra THEN 'extra' END,
          CASE WHEN old.registered_at IS DISTINCT FROM new.registered_at THEN 'registered_at' END) AS cols
        FROM old FULL JOIN new ON old.id = new.id)
SELECT id, CASE WHEN in_store IS NULL THEN 'missing' WHEN in_source IS NULL THEN 'deleted' ELSE 'changed' END AS difference,
       CASE WHEN in_store AND in_source THEN cols END AS changed_columns
FROM d WHERE in_store IS NULL OR in_source IS NULL OR cols <> ''
"""

FORECAST_CUT = datetime(2025, 1, 13, tzinfo=timezone.utc)


def order_demand_forecast(spark: SparkSession, base_dir: str, cut: datetime = FORECAST_CUT) -> DataFrame:
    """Expected orders for each hour of the week after ``cut``, to plan courier shifts."""
    return demand.forecast_orders(_orders(spark, base_dir), cut)


ODS_AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def load_ods_orders(
    wh: Warehouse, replica: DataFrame, as_of: datetime, table: str = "ods_orders", buckets: int = 16
) -> DataFrame:
    """Load replica orders registered in the last hour into the operational store."""
    batch = replica.where(F.col("registered_at") >= F.lit(as_of - HOUR)).select(*ORDER_COLUMNS)
    return touch_orders(wh, batch, as_of, table, buckets)


def touch_orders(
    wh: Warehouse, batch: DataFrame, as_of: datetime, table: str = "ods_orders", buckets: int = 16
) -> DataFrame:
    """Insert new ids with load time ``as_of``; stored ids keep their values and get the
    new load time; nothing is deleted.  The table is partitioned by a hash bucket of
    ``id`` and only the buckets of the batch's ids are rewritten.
    """
    cols = [f.name for f in ODS_ORDERS.schema.fields]
    if not wh.exists(table):
        fresh = batch.withColumn("load_timestamp", F.lit(as_of).cast("timestamp")).withColumn(
            "is_valid", F.lit(True)
        )
        wh.append_keyed(table, fresh.select(*cols), ODS_ORDERS, buckets)
        return wh.read(table).drop("bucket")
    batch = wh.stage(batch)
    touched = wh.read(table).where(F.col("bucket").isin(wh.buckets_of(ODS_ORDERS, batch, buckets)))
    merged = upsert_touch(touched.select(*cols), batch, ["id"], as_of)
    wh.replace_buckets(table, merged, ODS_ORDERS, buckets)
    return wh.read(table).drop("bucket")


def ods_order_load(spark: SparkSession, base_dir: str, as_of: datetime = ODS_AS_OF) -> DataFrame:
    """Hourly load of recent replica orders into an operational store seeded from the source.

    The stored table starts as every source order, loaded by the previous hourly run.
    """
    wh = new_warehouse(spark, "ods_orders")
    seed = _orders(spark, base_dir).withColumn(
        "load_timestamp", F.lit(as_of - HOUR).cast("timestamp")
    ).withColumn("is_valid", F.lit(True))
    seed = seed.select(*[f.name for f in ODS_ORDERS.schema.fields])
    wh.append_keyed("ods_orders", seed, ODS_ORDERS, 16)
    return load_ods_orders(wh, current_orders(spark, base_dir), as_of)


ODS_ORDER_LOAD_SQL = CURRENT_ORDERS_CTE + """
, b AS (SELECT * FROM cur WHERE registered_at >= TIMESTAMP '2025-01-31 23:00:00')
SELECT s.id, s.source_address_id, s.target_address_id, s.extra,
       s.registered_at AT TIME ZONE 'UTC' AS registered_at,
       CASE WHEN s.id IN (SELECT id FROM b) THEN TIMESTAMP '2025-02-01 00:00:00'
            ELSE TIMESTAMP '2025-01-31 23:00:00' END AS load_timestamp, true AS is_valid
FROM order_source s
UNION ALL
SELECT id, source_address_id, target_address_id, extra, registered_at,
       TIMESTAMP '2025-02-01 00:00:00', true
FROM b WHERE id NOT IN (SELECT id FROM order_source)
"""


def load_order_facts(
    wh: Warehouse, orders: DataFrame, start: datetime, end: datetime, processed: datetime,
    table: str = "fact_orders",
) -> DataFrame:
    """Load the orders registered in ``[start, end)`` into the month-partitioned facts.

    All stored rows of the window are replaced, and so are stored rows of the loaded
    orders outside it, so neither a rerun nor an order that moved leaves a row behind.
    Times are cut to milliseconds.
    """
    window = orders.where(
        (F.col("registered_at") >= F.lit(start)) & (F.col("registered_at") < F.lit(end))
    )
    rows = window.select(
        "id", "source_address_id", "target_address_id", "extra",
        to_millis("registered_at").alias("registered_at"),
        F.lit(processed).cast("timestamp").alias("processed_dttm"),
    )
    at = F.col("registered_at")
    wh.merge_months(table, rows, FACT_ORDERS, "id", (at >= F.lit(start)) & (at < F.lit(end)))
    return wh.read(table)


FACT_START = datetime(2025, 1, 1, tzinfo=timezone.utc)
FACT_END = datetime(2025, 2, 1, tzinfo=timezone.utc)


def fact_order_load(
    spark: SparkSession, base_dir: str, start: datetime = FACT_START, end: datetime = FACT_END
) -> DataFrame:
    """Load one window of current orders into the order fact table, then rerun it."""
    wh = new_warehouse(spark, "fact_orders")
    orders = current_orders(spark, base_dir)
    stamp = run_time()
    load_order_facts(wh, orders, start, end, stamp)
    out = load_order_facts(wh, orders, start, end, stamp)
    return out.select(*[f.name for f in FACT_ORDERS.schema.fields])


def order_change_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change row with its verdict against the replica's declared rules."""
    configure(spark)
    return validate_order_changes(read_input(spark, base_dir, "order_changes"))


_UUID_RE = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"

ORDER_CHANGE_VALIDATION_SQL = f"""
WITH r AS (
  SELECT seq, op, concat_ws(',',
    CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D', 'T') THEN 'bad_op' END,
    CASE WHEN op IN ('I', 'U', 'D') AND (id IS NULL OR NOT regexp_full_match(id, {_UUID_RE}))
         THEN 'bad_id' END,
    CASE WHEN op IN ('I', 'U') AND (source_address_id IS NULL OR target_address_id IS NULL
              OR NOT regexp_full_match(source_address_id, {_UUID_RE})
              OR NOT regexp_full_match(target_address_id, {_UUID_RE})) THEN 'bad_address' END,
    CASE WHEN op IN ('I', 'U') AND registered_at IS NULL THEN 'missing_registered_at' END
  ) AS reason FROM order_changes)
SELECT seq, op, reason = '' AS is_valid, NULLIF(reason, '') AS reason FROM r
"""

FRESHNESS_AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def order_freshness(
    spark: SparkSession, base_dir: str, as_of: datetime = FRESHNESS_AS_OF
) -> DataFrame:
    """Hours from the latest change in the order tables to ``as_of``."""
    configure(spark)
    return rollups.hours_since_latest(read_input(spark, base_dir, "order_changes"), "changed_at", as_of)


ORDER_FRESHNESS_SQL = """
SELECT (epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(max(changed_at)))::DOUBLE
       / 1000000.0 / 3600.0 AS hours_delay
FROM order_changes
"""


def order_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each order with the time span in which it held."""
    return history.order_versions(_orders(spark, base_dir), read_input(spark, base_dir, "order_changes"))


# Changes of orders in order, each with the number of truncates before it (``era``).
_REPLAY_CTE = """
WITH log AS (
  SELECT *, count(*) FILTER (op = 'T') OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS era
  FROM (SELECT DISTINCT ON (seq) * FROM order_changes)),
cut AS (SELECT era, changed_at AS truncated_at FROM log WHERE op = 'T'),
step AS (
  SELECT 'I' AS op, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS changed_at, id, source_address_id,
         target_address_id, extra, registered_at, 0 AS era FROM order_source
  UNION ALL SELECT op, seq, changed_at, id, source_address_id, target_address_id, extra, registered_at, era
  FROM log WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL)
"""

ORDER_VERSION_HISTORY_SQL = _REPLAY_CTE + """
SELECT id, version, source_address_id, target_address_id, extra, registered_at, changed_at AS valid_from,
       CASE WHEN next_era = era THEN next_at ELSE truncated_at END AS valid_to
FROM (SELECT *, CAST(count(*) FILTER (op <> 'D') OVER (w ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version,
             lead(era) OVER w AS next_era, lead(changed_at) OVER w AS next_at
      FROM step WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST))
LEFT JOIN cut USING (era) WHERE op <> 'D'
"""


def order_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order change beside the order as it stood just before it."""
    return history.changes_with_previous(_orders(spark, base_dir), read_input(spark, base_dir, "order_changes"))


ORDER_CHANGE_AUDIT_SQL = _REPLAY_CTE + """
, prior AS (
  SELECT *, coalesce(lag(era) OVER w = era AND lag(op) OVER w <> 'D', false) AS existed,
         lag(source_address_id) OVER w AS s, lag(target_address_id) OVER w AS t, lag(extra) OVER w AS e, lag(registered_at) OVER w AS r
  FROM step WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT seq, op, id, changed_at, existed, CASE WHEN existed THEN s END AS old_source_address_id,
       CASE WHEN existed THEN t END AS old_target_address_id, CASE WHEN existed THEN e END AS old_extra,
       CASE WHEN existed THEN r END AS old_registered_at
FROM prior WHERE seq IS NOT NULL
"""
