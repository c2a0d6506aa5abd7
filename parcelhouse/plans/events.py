"""Event jobs: parsing topic messages, accepting each event id once, and reports.

Accepted events are the valid messages of the ``results`` topic, first per event id by
(timestamp, topic, partition, offset).  Reports read the payload through the VARIANT
parse, so a field's JSON kind is known exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.columns import hour_start, to_millis
from parcelhouse.operators import activity, reports, rollups
from parcelhouse.operators.events import (
    accepted_events,
    keyless_events,
    parse_events,
    payload_integer_text,
    payload_number,
    payload_string,
    results_only,
    split_messages,
)
from parcelhouse.schemas import FACT_EVENTS
from parcelhouse.session import configure, new_warehouse, run_time
from parcelhouse.sources.tables import Warehouse, read_input
from parcelhouse.streaming.events import ODS_EVENTS_STORED


def messages(spark: SparkSession, base_dir: str, topics: tuple[str, ...] = ("results",)) -> DataFrame:
    configure(spark)
    return results_only(read_input(spark, base_dir, "event_messages"), topics)


def accepted(
    spark: SparkSession,
    base_dir: str,
    extra: Mapping[str, Column] | None = None,
    carry: Sequence[str] = ("event_type", "event_data"),
) -> DataFrame:
    return accepted_events(messages(spark, base_dir), extra, carry)


def accepted_events_sql(extra_keys: Sequence[str] = (), topics: Sequence[str] = ("results",)) -> str:
    """SQL statement of the accepted events (DuckDB), as CTE ``acc``.

    The last value of a repeated key is found through ``json_each`` positions.  Extra
    keys come out as ``<key>_kind`` (DuckDB JSON type) and ``<key>_val`` (JSON text).
    """
    keys = ["id", "type", *extra_keys]
    key_list = ", ".join(f"'{k}'" for k in keys)
    topic_list = ", ".join(f"'{t}'" for t in topics)
    picks = ",\n    ".join(
        f"max(CASE WHEN l.key = '{k}' THEN l.kind END) AS {k}_kind, "
        f"max(CASE WHEN l.key = '{k}' THEN l.val END) AS {k}_val"
        for k in keys
    )
    return f"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS event_timestamp,
         try(decode(value)) AS event_data
  FROM event_messages WHERE topic IN ({topic_list})
), obj AS (
  SELECT * FROM m
  WHERE event_data IS NOT NULL AND json_valid(event_data) AND json_type(event_data) = 'OBJECT'
), kv AS (
  SELECT o.topic, o."partition", o."offset", e.key, e.type AS kind, e.value AS val, e.id AS pos
  FROM obj o, json_each(o.event_data) e WHERE e.key IN ({key_list})
), l AS (
  SELECT topic, "partition", "offset", key, arg_max(kind, pos) AS kind, arg_max(val, pos) AS val
  FROM kv GROUP BY topic, "partition", "offset", key
), f AS (
  SELECT m.topic, m."partition", m."offset", m.event_timestamp, m.event_data,
    {picks}
  FROM m LEFT JOIN l ON m.topic = l.topic AND m."partition" = l."partition"
                     AND m."offset" = l."offset"
  GROUP BY ALL
), p AS (
  SELECT *, CASE WHEN id_kind = 'VARCHAR' THEN id_val ->> '$' END AS raw_id,
            CASE WHEN type_kind = 'VARCHAR' THEN type_val ->> '$' END AS event_type
  FROM f
), v AS (
  SELECT *, lower(raw_id) AS event_id FROM p
  WHERE regexp_full_match(raw_id,
          '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
    AND length(event_type) BETWEEN 1 AND 50
), acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY event_timestamp, topic, "partition", "offset") AS rn
    FROM v) WHERE rn = 1
)
"""


def event_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every results message as event columns, bad ones included."""
    return parse_events(messages(spark, base_dir)).select(
        "partition", "offset", "event_id", "event_type", "event_data", "event_timestamp"
    )


EVENT_PARSE_SQL = accepted_events_sql() + """
SELECT "partition", "offset", raw_id AS event_id, event_type, event_data, event_timestamp
FROM p
"""


def hourly_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events per hour of event time and exact event type."""
    return rollups.hourly_events(accepted(spark, base_dir, carry=["event_type"]))


HOURLY_EVENTS_SQL = accepted_events_sql() + """
SELECT date_trunc('hour', event_timestamp) AS hour, event_type, count(*) AS events_count
FROM acc GROUP BY 1, 2
"""


def payload_key_search(spark: SparkSession, base_dir: str, key: str = "trace") -> DataFrame:
    """Accepted events whose payload object has the top-level key (JSON null counts)."""
    return reports.payload_key_search(accepted(spark, base_dir), key)


def payload_key_search_sql(key: str) -> str:
    return accepted_events_sql([key]) + f"""
SELECT event_id, event_type, event_timestamp FROM acc WHERE {key}_kind IS NOT NULL
"""


PAYLOAD_KEY_SEARCH_SQL = payload_key_search_sql("trace")


def payload_value_search(
    spark: SparkSession, base_dir: str, key: str = "user_id", value=7
) -> DataFrame:
    """Accepted events whose payload's top-level key holds the given JSON scalar."""
    return reports.payload_value_search(accepted(spark, base_dir), key, value)


def payload_value_search_sql(key: str, value) -> str:
    if isinstance(value, str):
        cond = f"{key}_kind = 'VARCHAR' AND {key}_val ->> '$' = '{value}'"
    else:
        cond = (
            f"{key}_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"AND CAST({key}_val AS DOUBLE) = {float(value)}"
        )
    return accepted_events_sql([key]) + f"""
SELECT event_id, event_type, event_timestamp FROM acc WHERE {cond}
"""


PAYLOAD_VALUE_SEARCH_SQL = payload_value_search_sql("user_id", 7)

ERROR_TYPES = ("api_error", "payment_failed")


def event_error_rate(
    spark: SparkSession, base_dir: str, error_types: Sequence[str] = ERROR_TYPES
) -> DataFrame:
    """Per hour: accepted events, those of an error type, and their share."""
    return reports.event_error_rate(accepted(spark, base_dir, carry=["event_type"]), error_types)


EVENT_ERROR_RATE_SQL = accepted_events_sql() + """
SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS events_count,
       count(*) FILTER (WHERE event_type IN ('api_error', 'payment_failed')) AS error_count,
       count(*) FILTER (WHERE event_type IN ('api_error', 'payment_failed')) / count(*)
         AS error_share
FROM acc GROUP BY 1
"""


def error_rate_alerts(
    spark: SparkSession, base_dir: str, error_types: Sequence[str] = ERROR_TYPES
) -> DataFrame:
    """Hours whose share of error events is far above what is usual at that hour of day."""
    return reports.error_rate_alerts(accepted(spark, base_dir, carry=["event_type"]), error_types)


ERROR_RATE_ALERTS_SQL = accepted_events_sql() + """
, h AS (SELECT date_trunc('hour', event_timestamp) AS hour,
               count(*) FILTER (WHERE event_type IN ('api_error', 'payment_failed')) AS errors,
               count(*) FILTER (WHERE event_type IN ('api_error', 'payment_failed')) / count(*) AS error_share
        FROM acc GROUP BY 1),
past AS (SELECT h.hour, h.errors, h.error_share, p.error_share AS share FROM h JOIN h p
         ON p.hour < h.hour AND p.hour >= h.hour - INTERVAL 28 DAY AND hour(p.hour) = hour(h.hour)),
usual AS (SELECT hour, median(share) AS usual_share FROM past GROUP BY 1 HAVING count(*) >= 7)
SELECT hour, any_value(error_share) AS error_share, any_value(usual_share) AS usual_share,
       median(abs(share - usual_share)) AS spread,
       any_value(errors) >= 5 AND any_value(error_share) > any_value(usual_share) + 5 * median(abs(share - usual_share)) AS is_alert
FROM past JOIN usual USING (hour) GROUP BY 1
"""


def event_type_daily_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and event type: accepted events and their share of the day."""
    return reports.event_type_daily_mix(accepted(spark, base_dir, carry=["event_type"]))


EVENT_TYPE_DAILY_MIX_SQL = accepted_events_sql() + """
SELECT date, event_type, events_count, events_count / sum(events_count) OVER (PARTITION BY date)
       AS share
FROM (SELECT CAST(event_timestamp AS DATE) AS date, event_type, count(*) AS events_count
      FROM acc GROUP BY 1, 2)
"""


def _user_id() -> Column:
    return payload_integer_text(F.col("payload"), F.col("event_data"), "user_id")


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: distinct users with an accepted event, and those events."""
    return reports.daily_active_users(accepted(spark, base_dir, {"user_id": _user_id()}, carry=[]))


DAILY_ACTIVE_USERS_SQL = accepted_events_sql(["user_id"]) + """
SELECT CAST(event_timestamp AS DATE) AS date,
       count(DISTINCT CAST(user_id_val AS VARCHAR)) AS active_users, count(*) AS events_count
FROM acc WHERE user_id_kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND regexp_full_match(CAST(user_id_val AS VARCHAR), '-?[0-9]+') GROUP BY 1
"""


def order_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of order creation: created orders, those ever delivered, and the share."""
    payload = F.col("payload")
    events = accepted(
        spark, base_dir, {"order_id": F.lower(payload_string(payload, "order_id"))}, ["event_type"]
    ).where(F.col("event_type").isin("order_created", "order_delivered"))
    return reports.order_conversion_daily(events)


ORDER_CONVERSION_DAILY_SQL = accepted_events_sql(["order_id"]) + """
, o AS (SELECT lower(order_id_val ->> '$') AS order_id, event_type, event_timestamp FROM acc
        WHERE order_id_kind = 'VARCHAR' AND event_type IN ('order_created', 'order_delivered'))
, c AS (SELECT order_id, min(event_timestamp) AS created_at FROM o
        WHERE event_type = 'order_created' GROUP BY 1)
, d AS (SELECT DISTINCT order_id FROM o WHERE event_type = 'order_delivered')
SELECT CAST(created_at AS DATE) AS date, count(*) AS created_orders,
       count(d.order_id) AS delivered_orders, count(d.order_id) / count(*) AS conversion_share
FROM c LEFT JOIN d USING (order_id) GROUP BY 1
"""


SESSION_GAP = timedelta(minutes=30)


def user_sessions(spark: SparkSession, base_dir: str, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each user's accepted events as sessions, which a pause longer than ``gap`` ends."""
    events = accepted(spark, base_dir, {"user_id": _user_id()}, carry=[])
    return activity.user_sessions(events.where(F.col("user_id").isNotNull()), gap)


USER_SESSIONS_SQL = accepted_events_sql(["user_id"]) + """
, u AS (SELECT CAST(user_id_val AS VARCHAR) AS user_id, event_timestamp AS t FROM acc
        WHERE user_id_kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
          AND regexp_full_match(CAST(user_id_val AS VARCHAR), '-?[0-9]+'))
, g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
        FROM u WINDOW w AS (PARTITION BY user_id ORDER BY t))
, s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events_count
FROM s GROUP BY user_id, n
"""


FUNNEL_STEPS = ("app_open", "search_performed", "order_created", "payment_succeeded")
FUNNEL_SPAN = timedelta(hours=24)


def user_order_funnel(
    spark: SparkSession, base_dir: str, steps: Sequence[str] = FUNNEL_STEPS, span: timedelta = FUNNEL_SPAN
) -> DataFrame:
    """Per day, how many users get from opening the app through search and order to payment."""
    events = accepted(spark, base_dir, {"user_id": _user_id()}, carry=["event_type"])
    return activity.step_funnel(events.where(F.col("user_id").isNotNull()), steps, span)


USER_ORDER_FUNNEL_SQL = accepted_events_sql(["user_id"]) + """
, u AS (SELECT CAST(user_id_val AS VARCHAR) AS user_id, event_type, event_timestamp AS t FROM acc
        WHERE user_id_kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
          AND regexp_full_match(CAST(user_id_val AS VARCHAR), '-?[0-9]+'))
, a AS (SELECT user_id, t FROM u WHERE event_type = 'app_open')
, b AS (SELECT a.*, s.t AS t2 FROM a ASOF LEFT JOIN (FROM u WHERE event_type = 'search_performed') s
        ON s.user_id = a.user_id AND s.t > a.t)
, c AS (SELECT b.*, o.t AS t3 FROM b ASOF LEFT JOIN (FROM u WHERE event_type = 'order_created') o
        ON o.user_id = b.user_id AND o.t > b.t2)
, d AS (SELECT c.*, p.t AS t4 FROM c ASOF LEFT JOIN (FROM u WHERE event_type = 'payment_succeeded') p
        ON p.user_id = c.user_id AND p.t > c.t3)
, r AS (SELECT CAST(t AS DATE) AS date, unnest([
          {'step': 1, 'event_type': 'app_open', 'reached': true},
          {'step': 2, 'event_type': 'search_performed', 'reached': t2 <= t + INTERVAL 24 HOUR},
          {'step': 3, 'event_type': 'order_created', 'reached': t3 <= t + INTERVAL 24 HOUR},
          {'step': 4, 'event_type': 'payment_succeeded', 'reached': t4 <= t + INTERVAL 24 HOUR}]) AS s, user_id FROM d)
SELECT date, s.step AS step, s.event_type AS event_type, count(DISTINCT user_id) FILTER (WHERE s.reached) AS users_count
FROM r GROUP BY 1, 2, 3
"""


def courier_distance_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier and day, the distance travelled according to their location events."""
    payload = F.col("payload")
    fields = {"user_id": _user_id(), "lat": payload_number(payload, "lat"), "lon": payload_number(payload, "lon")}
    events = accepted(spark, base_dir, fields, carry=["event_type"])
    located = (F.col("event_type") == "courier_location") & F.col("user_id").isNotNull()
    return activity.daily_distance(events.where(located & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))


COURIER_DISTANCE_DAILY_SQL = accepted_events_sql(["user_id", "lat", "lon"]) + """
, spot AS (
  SELECT CAST(user_id_val AS VARCHAR) AS user_id, event_timestamp AS t, "partition", "offset",
         CAST(lat_val AS DOUBLE) AS lat, CAST(lon_val AS DOUBLE) AS lon
  FROM acc WHERE event_type = 'courier_location' AND regexp_full_match(CAST(user_id_val AS VARCHAR), '-?[0-9]+')
    AND user_id_kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
    AND lat_kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND lon_kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')),
step AS (
  SELECT user_id, t, radians(lat) AS a, radians(lag(lat) OVER w) AS b, radians(lon - lag(lon) OVER w) AS turn
  FROM spot WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY user_id ORDER BY t, "partition", "offset"))
SELECT user_id, CAST(t AS DATE) AS date, count(*) AS locations_count,
       sum(coalesce(2 * 6371 * asin(sqrt(least(1, sin((a - b) / 2) ** 2 + cos(a) * cos(b) * sin(turn / 2) ** 2))), 0)) AS distance_km
FROM step GROUP BY 1, 2
"""


def event_payload_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type, the fields of its payloads, their kinds of value and shares."""
    fields = activity.payload_fields(F.col("payload"))
    return activity.payload_profile(accepted(spark, base_dir, {"fields": fields}, ["event_type"]))


EVENT_PAYLOAD_PROFILE_SQL = accepted_events_sql() + """
, k AS (SELECT a.event_id, a.event_type, e.key AS field, arg_max(e.type, e.id) AS kind
        FROM acc a, json_each(a.event_data) e GROUP BY 1, 2, 3)
SELECT event_type, field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
       count(*) AS events_count,
       count(*) / (SELECT count(*) FROM acc WHERE acc.event_type = k.event_type) AS share
FROM k GROUP BY 1, 2, 3
"""

BACKLOG_START = datetime(2024, 12, 1, tzinfo=timezone.utc)
BACKLOG_END = datetime(2025, 2, 1, tzinfo=timezone.utc)


def topic_backlog_hourly(
    spark: SparkSession, base_dir: str, start: datetime = BACKLOG_START, end: datetime = BACKLOG_END
) -> DataFrame:
    """Per topic partition and hour, the messages that wait to be loaded."""
    configure(spark)
    feed, loads = (read_input(spark, base_dir, name) for name in ("event_messages", "event_loads"))
    return reports.topic_backlog(feed, loads, start, end)


TOPIC_BACKLOG_HOURLY_SQL = """
WITH l AS (SELECT topic, "partition", "offset", min(load_timestamp) AS loaded FROM event_loads GROUP BY ALL)
, h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-12-01 00:00:00+00',
                                      TIMESTAMPTZ '2025-02-01 00:00:00+00', INTERVAL 1 HOUR)) AS hour)
SELECT m.topic, m."partition", h.hour AT TIME ZONE 'UTC' AS hour, count(*) AS waiting_count
FROM event_messages m LEFT JOIN l USING (topic, "partition", "offset")
JOIN h ON m."timestamp" <= h.hour AND (l.loaded IS NULL OR l.loaded > h.hour)
GROUP BY 1, 2, 3
"""


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of event time, how long events took to reach the operational store."""
    return reports.ingest_lag(accepted(spark, base_dir, carry=[]), read_input(spark, base_dir, "event_loads"))


INGEST_LAG_SQL = accepted_events_sql() + """
, handled AS (SELECT topic, "partition", "offset", min(load_timestamp) AT TIME ZONE 'UTC' AS loaded FROM event_loads GROUP BY ALL)
, w AS (SELECT event_timestamp, epoch_us(loaded) - epoch_us(event_timestamp) AS us FROM acc LEFT JOIN handled USING (topic, "partition", "offset"))
SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS events_count, count(us) AS loaded_count,
       sum(us) / 1e6 / count(us) AS avg_lag_seconds, max(us) / 1e6 AS max_lag_seconds
FROM w GROUP BY 1
"""


KEYLESS_COLUMNS = ("event_id", "partition", "offset", "event_type", "event_data", "event_timestamp", "load_timestamp", "is_valid")


def store_keyless_events(wh: Warehouse, feed: DataFrame, loaded_at: datetime, buckets: int = 16) -> DataFrame:
    """Append the feed's events without an id to the keyed events table, each once.

    Their generated ids come from the messages, so a rerun finds them in the buckets that
    these ids fall in.  Returns the feed's events as they are stored.
    """
    rows = wh.stage(keyless_events(feed).withColumns({"topic": F.lit("results"), "load_timestamp": F.lit(loaded_at).cast("timestamp"), "is_valid": F.lit(True)}))
    fresh = rows
    if wh.exists("ods_events"):
        stored = wh.rows_for_keys("ods_events", ODS_EVENTS_STORED, rows, buckets)
        fresh = wh.stage(rows.join(stored.select("event_id"), "event_id", "left_anti"))
    wh.append_keyed("ods_events", fresh, ODS_EVENTS_STORED, buckets)
    return wh.rows_for_keys("ods_events", ODS_EVENTS_STORED, rows, buckets).select(*KEYLESS_COLUMNS)


def keyless_event_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the events that arrive without an id under generated keys; a rerun adds none."""
    wh = new_warehouse(spark, "keyless")
    store_keyless_events(wh, messages(spark, base_dir), run_time())
    return store_keyless_events(wh, messages(spark, base_dir), run_time())


def event_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of message time and reason: results messages that would be set aside.

    The same verdicts as ingestion (undecodable, not a JSON object, bad id, bad type,
    repeated id), counted to watch the quality of the feed over time.
    """
    verdicts = split_messages(messages(spark, base_dir), carry=()).where(F.col("reason").isNotNull())
    return verdicts.groupBy(hour_start("event_timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages_count")
    )


EVENT_QUARANTINE_SUMMARY_SQL = accepted_events_sql() + """
, verdict AS (
  SELECT p.event_timestamp, CASE
    WHEN p.event_data IS NULL THEN 'undecodable'
    WHEN (p.topic, p."partition", p."offset") NOT IN (SELECT (topic, "partition", "offset") FROM obj)
      THEN 'not_json_object'
    WHEN p.raw_id IS NULL OR NOT regexp_full_match(p.raw_id,
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      THEN 'bad_or_missing_id'
    WHEN p.event_type IS NULL OR length(p.event_type) NOT BETWEEN 1 AND 50 THEN 'bad_or_missing_type'
    WHEN (p.topic, p."partition", p."offset") NOT IN (SELECT (topic, "partition", "offset") FROM acc)
      THEN 'repeated_id'
    END AS reason
  FROM p)
SELECT date_trunc('hour', event_timestamp) AS hour, reason, count(*) AS messages_count
FROM verdict WHERE reason IS NOT NULL GROUP BY 1, 2
"""


# -- facts ----------------------------------------------------------------------------


def event_fact_rows(events: DataFrame, processed: datetime) -> DataFrame:
    """Accepted events as fact rows: time renamed and cut to milliseconds, load time added."""
    return events.select(
        "event_id",
        "event_type",
        "event_data",
        to_millis("event_timestamp").alias("event_datetime"),
        to_millis(F.lit(processed).cast("timestamp")).alias("processed_dttm"),
    )


def load_event_facts(
    wh: Warehouse, events: DataFrame, processed: datetime, table: str = "fact_events"
) -> DataFrame:
    """Merge accepted events into the month-partitioned event fact table by event id.

    A reload replaces rather than duplicates, also where an earlier copy of an event
    moves it to another month.
    """
    wh.merge_months(table, event_fact_rows(events, processed), FACT_EVENTS, "event_id")
    return wh.read(table)


def fact_event_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the accepted events into the event fact table, then load them again."""
    wh = new_warehouse(spark, "fact_events")
    events = accepted(spark, base_dir)
    stamp = run_time()
    load_event_facts(wh, events, stamp)
    out = load_event_facts(wh, events, stamp)
    return out.select(*[f.name for f in FACT_EVENTS.schema.fields])


RANGE_START = datetime(2024, 12, 31, 20, tzinfo=timezone.utc)
RANGE_END = datetime(2025, 1, 1, 4, tzinfo=timezone.utc)


def fact_range_scan(
    spark: SparkSession, base_dir: str, start: datetime = RANGE_START, end: datetime = RANGE_END
) -> DataFrame:
    """Load the event facts, then read one time range touching only its months."""
    wh = new_warehouse(spark, "range_scan")
    load_event_facts(wh, accepted(spark, base_dir), run_time())
    return wh.scan_range("fact_events", FACT_EVENTS, start, end).select(
        "event_id", "event_type", "event_datetime"
    )


FACT_RANGE_SCAN_SQL = accepted_events_sql() + """
SELECT event_id, event_type, date_trunc('millisecond', event_timestamp) AS event_datetime
FROM acc
WHERE date_trunc('millisecond', event_timestamp) >= TIMESTAMP '2024-12-31 20:00:00'
  AND date_trunc('millisecond', event_timestamp) < TIMESTAMP '2025-01-01 04:00:00'
"""
