"""Hourly courier load and message verdicts on small rows made up for the tests."""

from datetime import datetime, timedelta, timezone

from parcelhouse.operators.events import split_messages
from parcelhouse.operators.reports import courier_hourly_load
from parcelhouse.schemas import TOPIC_MESSAGES

START = datetime(2025, 1, 1, 10, 30, tzinfo=timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_long_delivery_is_spread_over_hours_after_counting(spark):
    at = lambda hours: START + timedelta(hours=hours)
    rows = [("c", at(0), at(3)), ("c", at(1), at(1)), ("c", at(6), None), ("c", at(2), at(1)), (None, at(0), at(0)), ("d", None, at(1))]
    found = courier_hourly_load(spark.createDataFrame(rows, "performer_id string, assigned_at timestamp, released_at timestamp"), at(7))
    first = START.replace(minute=0)
    loads = {(r.performer_id, (r.hour.astimezone(timezone.utc) - first) // timedelta(hours=1)): r.active_deliveries for r in found.collect()}
    assert loads == {("c", 0): 1, ("c", 1): 2, ("c", 2): 1, ("c", 3): 1, ("c", 6): 1, ("c", 7): 1, (None, 0): 1}
    assert plan(found).index("explode(sequence(") < plan(found).index("Aggregate")


def test_verdicts_do_not_parse_payloads_again(spark):
    rows = [(None, b"{}", "results", 0, n, START, 0) for n in range(2)]
    verdicts = split_messages(spark.createDataFrame(rows, TOPIC_MESSAGES))
    assert "parse_json" not in plan(verdicts).lower() and "parsejson" not in plan(verdicts).lower()
    assert verdicts.count() == 2
