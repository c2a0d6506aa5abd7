"""Declared schemas of the raw inputs and the warehouse layers.

One StructType per table, with its key, partition column and sort order beside it.
Nothing is inferred: readers pass these schemas so a scan never samples files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "array<bigint>": ArrayType(LongType()),
}


def columns(spec: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` using the types tables need here.

    Built without a Spark session, so schemas exist at import time.
    """
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

# Raw inputs.
ORDER_SOURCE = columns(
    "id string, source_address_id string, target_address_id string, extra string, "
    "registered_at timestamp"
)
ORDER_CHANGES = columns(
    "op string, seq bigint, changed_at timestamp, id string, source_address_id string, "
    "target_address_id string, extra string, registered_at timestamp"
)
DELIVERY_UPDATES = columns(
    "pipeline_id string, cost decimal(10,2), estimated_at timestamp, performer_id string, "
    "assigned_at timestamp, released_at timestamp, updated_at timestamp"
)
# Records of a message topic, in the shape Spark's Kafka source delivers them.
TOPIC_MESSAGES = columns(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
EVENT_LOADS = columns("topic string, partition int, offset bigint, load_timestamp timestamp")
PURCHASES = columns(
    "order_id bigint, customer_id bigint, order_datetime timestamp, amount decimal(15,2)"
)
PURCHASE_LINES = columns(
    "order_id bigint, product_id bigint, order_datetime timestamp, revenue decimal(15,2)"
)
TASK_RUNS = columns(
    "dag_id string, task_id string, run_id string, execution_date timestamp, "
    "start_date timestamp, end_date timestamp, state string, try_number int"
)

INPUTS = {
    "order_source": ORDER_SOURCE,
    "order_changes": ORDER_CHANGES,
    "delivery_updates": DELIVERY_UPDATES,
    "event_messages": TOPIC_MESSAGES,
    "event_loads": EVENT_LOADS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "task_runs": TASK_RUNS,
}


@dataclass(frozen=True)
class Layout:
    """How a warehouse table is stored: its schema, key, month source and sort order."""

    schema: StructType
    key: tuple[str, ...]
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()


ORDER_COLUMNS = ("id", "source_address_id", "target_address_id", "extra", "registered_at")

REPLICA_ORDERS = Layout(ORDER_SOURCE, ("id",))
ODS_ORDERS = Layout(
    columns(
        "id string, source_address_id string, target_address_id string, extra string, "
        "registered_at timestamp, load_timestamp timestamp, is_valid boolean"
    ),
    ("id",),
)
ODS_DELIVERIES = Layout(
    columns(
        "pipeline_id string, cost decimal(10,2), estimated_at timestamp, performer_id string, "
        "assigned_at timestamp, released_at timestamp, load_timestamp timestamp, "
        "is_valid boolean"
    ),
    ("pipeline_id",),
)
ODS_PERFORMERS = Layout(
    columns("id string, load_timestamp timestamp, is_valid boolean"), ("id",)
)
ODS_EVENTS = Layout(
    columns(
        "event_id string, event_type string, event_data string, event_timestamp timestamp, "
        "load_timestamp timestamp, is_valid boolean"
    ),
    ("event_id",),
)
FACT_ORDERS = Layout(
    columns(
        "id string, source_address_id string, target_address_id string, extra string, "
        "registered_at timestamp, processed_dttm timestamp"
    ),
    ("id",),
    "registered_at",
    ("registered_at", "id"),
)
FACT_DELIVERIES = Layout(
    columns(
        "pipeline_id string, cost decimal(18,2), estimated_at timestamp, performer_id string, "
        "assigned_at timestamp, released_at timestamp, processed_dttm timestamp"
    ),
    ("pipeline_id",),
    "estimated_at",
    ("estimated_at", "pipeline_id"),
)
FACT_EVENTS = Layout(
    columns(
        "event_id string, event_type string, event_data string, event_datetime timestamp, "
        "processed_dttm timestamp"
    ),
    ("event_id",),
    "event_datetime",
    ("event_datetime", "event_type"),
)
HOURLY_DELIVERIES = Layout(
    columns(
        "hour timestamp, performer_id string, deliveries_count bigint, "
        "total_cost decimal(38,2), avg_cost double, completed_count bigint"
    ),
    ("hour", "performer_id"),
    "hour",
    ("hour", "performer_id"),
)
HOURLY_ORDERS = Layout(
    columns(
        "hour timestamp, orders_count bigint, unique_source_addresses bigint, "
        "unique_target_addresses bigint"
    ),
    ("hour",),
    "hour",
    ("hour",),
)
HOURLY_EVENTS = Layout(
    columns("hour timestamp, event_type string, events_count bigint"),
    ("hour", "event_type"),
    "hour",
    ("hour", "event_type"),
)
HOURLY_SALES = Layout(
    columns(
        "hour timestamp, orders_count bigint, total_amount decimal(15,2), "
        "avg_order_amount decimal(10,2)"
    ),
    ("hour",),
    "hour",
    ("hour",),
)
DAILY_SALES = Layout(
    columns("date date, total_orders bigint, total_revenue decimal(18,2)"),
    ("date",),
)
