"""Marts that are loaded while purchases arrive equal marts loaded at the end."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from parcelhouse.functions.columns import utc_date
from parcelhouse.operators.current import orders_once
from parcelhouse.operators.rollups import daily_sales, hourly_sales
from parcelhouse.plans import sales, warehouse
from parcelhouse.schemas import INPUTS
from parcelhouse.session import new_warehouse

DAY = datetime(2025, 1, 5, tzinfo=timezone.utc)


def purchases(spark, until=None):
    """Made-up purchases up to an hour of the day; three orders are corrected later on."""
    rows = [(1, 9.5, "10"), (1, 11.3, "12"), (2, 9.1, "5"), (3, 10.2, "7"), (3, 12.5, "8"), (4, 11.9, "1"), (5, 8.0, "2"), (5, 35.0, "3"), (6, 34.0, "4")]
    rows = [(o, DAY + timedelta(hours=h), Decimal(a)) for o, h, a in rows if until is None or h < until]
    schema = INPUTS["purchases"]
    return spark.createDataFrame([tuple({"order_id": o, "order_datetime": t, "amount": a}.get(c) for c in schema.names) for o, t, a in rows], schema)


def rows(df, drop=()):
    return sorted(map(tuple, df.drop("month", *drop).collect()))


def test_hourly_loads_equal_one_load(spark):
    wh = new_warehouse(spark, "corrected")
    for hour in (9, 10, 11, 12, 13, 35, 36):
        out = sales.load_hourly_sales_mart(wh, purchases(spark, hour), DAY + timedelta(hours=hour))
    assert rows(out) == rows(hourly_sales(orders_once(purchases(spark))))


def test_windows_equal_one_load(spark, odd):
    wh = new_warehouse(spark, "corrected")
    empty = [spark.createDataFrame([], INPUTS[n]) for n in ("order_source", "order_changes", "event_messages")]
    for hour in (12, 24, 48):
        start = DAY + timedelta(hours=hour - (24 if hour == 48 else 12))
        warehouse.load_window(wh, warehouse.WindowInputs(*empty, purchases(spark, hour)), start, DAY + timedelta(hours=hour))
    whole = orders_once(purchases(spark))
    assert rows(wh.read("hourly_sales")) == rows(hourly_sales(whole))
    assert rows(wh.read("daily_sales")) == rows(daily_sales(whole))
    assert whole.select(utc_date("order_datetime")).distinct().count() == wh.read("daily_sales").count() == 2
