"""Hub scores against a dense solution of the same equations."""

import numpy as np
import pytest

from parcelhouse.operators.network import hub_scores
from parcelhouse.plans.orders import hub_addresses


def dense_scores(trips, damping):
    places = sorted({p for trip in trips for p in trip})
    at = {p: n for n, p in enumerate(places)}
    moves = np.zeros((len(places), len(places)))
    for source, target in trips:
        moves[at[target], at[source]] += 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / len(places))
    scores = np.linalg.solve(np.eye(len(places)) - damping * moves, np.full(len(places), (1 - damping) / len(places)))
    return dict(zip(places, scores))


def assert_close(found, expected):
    assert found.keys() == expected.keys()
    assert all(abs(found[p] / expected[p] - 1) < 1e-3 for p in expected)
    assert abs(sum(found.values()) - 1) < 1e-6


@pytest.mark.parametrize(
    "trips",
    [
        [("a", "b")],
        [("a", "a")],
        [("a", "b"), ("b", "a"), ("c", "c")],
        [("a", "b")] * 9 + [("a", "c"), ("A", "c"), ("c", "d"), ("d", "a"), ("d", "d"), ("e", "f")],
        [(str(n), str(n + 1)) for n in range(40)],
        [("hub", str(n)) for n in range(50)] + [(str(n), "hub") for n in range(0, 50, 2)],
    ],
    ids=["one", "to_itself", "ring", "busy", "chain", "star"],
)
def test_scores_solve_the_equations(spark, trips):
    found = hub_scores(spark.createDataFrame(trips, "source string, target string"))
    assert_close({r.address_id: r.score for r in found.collect()}, dense_scores(trips, 0.85))


def test_no_routes_give_no_addresses(spark):
    assert hub_scores(spark.createDataFrame([], "source string, target string")).collect() == []


def test_stored_orders(spark, odd):
    orders = spark.read.parquet(f"{odd}/order_source.parquet").select("source_address_id", "target_address_id")
    expected = dense_scores([tuple(r) for r in orders.collect()], 0.85)
    assert_close({r.address_id: r.score for r in hub_addresses(spark, odd).collect()}, expected)


def test_only_the_list_of_addresses_keeps_their_text(spark, monkeypatch):
    routes = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "source string, target string")
    written, checkpoint = [], type(routes).checkpoint
    monkeypatch.setattr(type(routes), "checkpoint", lambda df, *a, **k: written.append(dict(df.dtypes)) or checkpoint(df, *a, **k))
    hub_scores(routes)
    assert len(written) > 3
    assert sum("string" in types.values() for types in written) == 1
