"""Topic messages to events: decoding, validation and first-message acceptance.

A message is valid when its value is UTF-8 text holding a JSON object whose ``id`` is a
UUID string and whose ``type`` is a string of 1 to 50 characters.  The payload is
parsed once into a VARIANT (the session lets a repeated key keep its last value), so
the kind of each field is known exactly: a number is never mistaken for a string.
Per event id the first valid message by (timestamp, topic, partition, offset) is
accepted; every other message is rejected with one reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.columns import is_uuid
from parcelhouse.session import shared_dir

# Reasons a message is set aside, in the order the rules are checked.
UNDECODABLE = "undecodable"
NOT_OBJECT = "not_json_object"
BAD_ID = "bad_or_missing_id"
BAD_TYPE = "bad_or_missing_type"
REPEATED_ID = "repeated_id"

ARRIVAL_ORDER = ("event_timestamp", "topic", "partition", "offset")


def payload_field_kind(payload: Column, key: str) -> Column:
    """JSON kind of a top-level field (STRING, BIGINT, DECIMAL(p,s), VOID, ...); NULL if absent."""
    return F.call_function(
        "schema_of_variant", F.call_function("variant_get", payload, F.lit(_path(key)))
    )


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def payload_string(payload: Column, key: str) -> Column:
    """A top-level field when it is a JSON string, else NULL."""
    return F.when(
        payload_field_kind(payload, key) == "STRING",
        F.call_function("variant_get", payload, F.lit(_path(key)), F.lit("string")),
    )


def payload_integer(payload: Column, key: str) -> Column:
    """A top-level field when it is a JSON integer literal, else NULL."""
    kind = payload_field_kind(payload, key)
    return F.when(
        (kind == "BIGINT") | (kind == "INT") | (kind == "SMALLINT") | (kind == "TINYINT"),
        F.call_function("try_variant_get", payload, F.lit(_path(key)), F.lit("bigint")),
    )


def payload_number(payload: Column, key: str) -> Column:
    """A top-level field as a double when it is a JSON number, else NULL."""
    number = payload_field_kind(payload, key).rlike("^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)")
    return F.when(number, F.call_function("try_variant_get", payload, F.lit(_path(key)), F.lit("double")))


def payload_integer_text(payload: Column, text: Column, key: str) -> Column:
    """A top-level field as text when it is a JSON integer literal of any size, else NULL.

    The parsed payload keeps integers beyond 64 bits as decimals or doubles, so those are
    read from ``text``, the payload's own text.
    """
    given = F.from_json(text, f"`{key}` string")[key]
    beyond = payload_field_kind(payload, key).rlike("^(DECIMAL|DOUBLE)") & given.rlike(r"^-?[0-9]+\z")
    return F.coalesce(payload_integer(payload, key).cast("string"), F.when(beyond, given))


def named_users() -> Column:
    """The users a message belongs to: its key as a plain decimal integer, and its payload's ``user_id``."""
    key = F.when(F.call_function("is_valid_utf8", F.col("key")), F.col("key").cast("string"))
    keyed = F.when(key.rlike(r"^(0|-?[1-9][0-9]*)\z"), key.try_cast("bigint"))
    return F.array_distinct(F.array_compact(F.array(keyed, payload_integer(F.col("payload"), "user_id"))))


def has_key(payload: Column, key: str) -> Column:
    """True when the payload object has the top-level key, even holding JSON null."""
    return F.call_function("variant_get", payload, F.lit(_path(key))).isNotNull()


def decode(messages: DataFrame) -> DataFrame:
    """Add ``event_data`` (value as UTF-8 text, NULL if undecodable) and ``payload``."""
    text = F.when(F.call_function("is_valid_utf8", F.col("value")), F.col("value").cast("string"))
    data = F.col("event_data")
    # Spark's parser stops after the first value.  Inside brackets, whatever follows the
    # object is an error or a second element; only text that closes the bracket itself
    # needs a second look.
    listed = F.call_function("try_parse_json", F.concat(F.lit("["), data, F.lit("]")))
    item = lambda i: F.call_function("variant_get", F.col("_listed"), F.lit(f"$[{i}]"))
    named = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), data, F.lit("}")))
    alone = item(1).isNull() & (~data.rlike(r"\}\s*\]") | named.isNotNull())
    return (
        messages.withColumn("event_data", text)
        .withColumn("_listed", F.when(data.rlike(r"^\s*\{"), listed))
        .withColumn("payload", F.when(alone, item(0)))
        .drop("_listed")
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Raw messages to event columns, bad rows included.

    ``event_id`` and ``event_type`` are the top-level strings exactly as given; NULL when
    the value is not a JSON object, the key is missing or its value is not a string.
    The event time is the message timestamp, never a payload field.
    """
    d = decode(messages)
    return d.select(
        "topic",
        "partition",
        "offset",
        payload_string(F.col("payload"), "id").alias("event_id"),
        payload_string(F.col("payload"), "type").alias("event_type"),
        "event_data",
        F.col("timestamp").alias("event_timestamp"),
    )


def classify(messages: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Validate each message; ``reason`` is NULL for a valid one.

    Returns topic, partition, offset, event_id (lower-cased when valid), event_type,
    event_data, event_timestamp, reason, plus any ``extra`` columns computed from the
    parsed ``payload`` column.
    """
    d = decode(messages)
    extra_cols = [c.alias(name) for name, c in (extra or {}).items()]
    # Each payload field is extracted once, in its own projection; the rules then
    # read plain columns.
    fields = d.select(
        "topic",
        "partition",
        "offset",
        "event_data",
        F.col("timestamp").alias("event_timestamp"),
        (F.col("payload").isNotNull()).alias("_object"),
        payload_string(F.col("payload"), "id").alias("_raw_id"),
        payload_string(F.col("payload"), "type").alias("_raw_type"),
        *extra_cols,
    )
    raw_id, raw_type = F.col("_raw_id"), F.col("_raw_type")
    reason = (
        F.when(F.col("event_data").isNull(), F.lit(UNDECODABLE))
        .when(~F.col("_object"), F.lit(NOT_OBJECT))
        .when(raw_id.isNull() | ~is_uuid(raw_id), F.lit(BAD_ID))
        .when(raw_type.isNull() | (F.length(raw_type) < 1) | (F.length(raw_type) > 50), F.lit(BAD_TYPE))
    )
    return fields.select(
        "topic",
        "partition",
        "offset",
        F.lower(raw_id).alias("event_id"),
        raw_type.alias("event_type"),
        "event_data",
        "event_timestamp",
        reason.alias("reason"),
        *[F.col(name) for name in (extra or {})],
    )


def accepted_events(
    messages: DataFrame,
    extra: Mapping[str, Column] | None = None,
    carry: Sequence[str] = ("event_type", "event_data"),
) -> DataFrame:
    """The accepted events: per event id, its first valid message.

    Whatever is carried crosses the shuffle, so reports leave out the payload text.

    An aggregate (``min`` of a struct led by the arrival order) rather than a window, so
    repeated ids combine before the shuffle.  Validity is a FILTER of the aggregate, not
    a filter below it: a filter would be pushed under the projection and re-evaluate the
    payload parse once per reference.  Columns: event_id, those of ``carry``,
    event_timestamp, topic, partition, offset and the ``extra`` columns.
    """
    checked = classify(messages, extra)
    carried = [*carry, *(extra or {})]
    fields = ", ".join(f"`{n}`" for n in (*ARRIVAL_ORDER, *carried))
    first = F.expr(f"min(struct({fields})) FILTER (WHERE reason IS NULL)").alias("_first")
    return (
        checked.groupBy("event_id")
        .agg(first)
        .where(F.col("_first").isNotNull())
        .select(
            "event_id",
            *[F.col(f"_first.{n}").alias(n) for n in (*carried, *ARRIVAL_ORDER)],
        )
    )


def split_messages(messages: DataFrame, carry: Sequence[str] = ("event_type", "event_data")) -> DataFrame:
    """Every message with its verdict: ``reason`` NULL when accepted.

    Valid messages after the first of their id get ``repeated_id``.  The first message
    per id is found by an aggregate and joined back, which adaptive execution can split
    when one id is redelivered very often; a window would put that id in one task.

    Verdicts are written to the checkpoint folder before they are used three times, because
    a filter on them would parse each payload again.  Reports leave out the payload text.
    """
    shared_dir(messages.sparkSession)
    c = classify(messages).select("event_id", *carry, *ARRIVAL_ORDER, "reason").checkpoint()
    valid = c.where(F.col("reason").isNull())
    first = valid.groupBy("event_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("_first")
    )
    marked = valid.join(first, "event_id").select(
        *[F.col(n) for n in c.columns if n != "reason"],
        F.when(F.struct(*ARRIVAL_ORDER) == F.col("_first"), F.lit(None).cast("string"))
        .otherwise(F.lit(REPEATED_ID))
        .alias("reason"),
    )
    return marked.unionByName(c.where(F.col("reason").isNotNull()))


def keyless_events(messages: DataFrame) -> DataFrame:
    """Messages whose payload has a valid type but no id, under a generated one.

    The id is a UUID made from the message's topic, partition and offset, so a rerun or a
    retried task gives the same one.
    """
    digest = F.sha2(F.concat_ws("/", "topic", "partition", "offset"), 256)
    # Version 8 and the variant bits mark a UUID of the maker's own design.
    generated = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("8"), F.substring(digest, 13, 3)),
        F.concat(F.lit("a"), F.substring(digest, 16, 3)),
        F.substring(digest, 19, 12),
    )
    payload = F.col("payload")
    read = decode(messages).select(
        "partition",
        "offset",
        generated.alias("event_id"),
        payload_string(payload, "type").alias("event_type"),
        "event_data",
        F.col("timestamp").alias("event_timestamp"),
        named_users().alias("user_ids"),
        (payload.isNotNull() & F.coalesce(payload_field_kind(payload, "id") == "VOID", F.lit(True))).alias("keyless"),
    )
    kept = F.col("keyless") & F.length("event_type").between(1, 50)
    columns = [c for c in read.columns if c != "keyless"]
    # Unlike a filter, this is not pushed below the parse, which would then run once per use.
    return read.select(F.inline(F.when(kept, F.array(F.struct(*columns)))))


def results_only(messages: DataFrame, topics: tuple[str, ...] = ("results",)) -> DataFrame:
    """Messages of the given topics (pushed down to the scan)."""
    return messages.where(F.col("topic").isin(*topics))
