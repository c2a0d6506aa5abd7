"""Every job with a SQL statement of its result agrees with DuckDB running that SQL."""

import pytest

from oracle import compare
from parcelhouse.plans import deliveries, events, orders, sales, tasks

MODULES = [deliveries, events, orders, sales, tasks]
# Jobs whose rows come back in a stated order.
ORDERED = {
    "courier_ranking",
    "popular_routes",
    "recent_hourly_orders",
    "daily_orders_series",
    "daily_revenue_series",
    "task_durations",
}


def _pairs():
    out = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    out.append((module, name))
    return out


PAIRS = _pairs()


def test_statements_cover_the_reports():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_statement(spark, request, tables, module, name):
    base = request.getfixturevalue(tables)
    sql = getattr(module, name.upper() + "_SQL")
    compare(getattr(module, name)(spark, base), base, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("key", ["trace", "amount"])
def test_payload_key_search_other_keys(spark, request, tables, key):
    base = request.getfixturevalue(tables)
    compare(events.payload_key_search(spark, base, key), base, events.payload_key_search_sql(key))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("key,value", [("user_id", 7), ("currency", "EUR")])
def test_payload_value_search_other_values(spark, request, tables, key, value):
    base = request.getfixturevalue(tables)
    compare(
        events.payload_value_search(spark, base, key, value),
        base,
        events.payload_value_search_sql(key, value),
    )
