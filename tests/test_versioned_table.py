"""Keyed tables that append versions hold what upserts and deletes leave."""

import random

from parcelhouse.schemas import Layout, columns
from parcelhouse.session import new_warehouse
from parcelhouse.sources.versions import VersionedTable

LAYOUT = Layout(columns("id string, note string, size int"), ("id",))


def table(spark, **options):
    return VersionedTable(new_warehouse(spark, "versions"), "orders", LAYOUT, **options)


def rows(df):
    return {r.id: tuple(r[1:]) for r in df.collect()}


def test_equals_a_dictionary(spark):
    rng, orders, expected = random.Random(5), table(spark, buckets=4), {}
    for version in range(6):
        batch = {f"k{rng.randrange(40)}": (rng.choice(["a", None]), rng.randrange(9)) for _ in range(25)}
        frame = spark.createDataFrame([(k, *v) for k, v in batch.items()], LAYOUT.schema)
        orders.upsert(frame, 2 * version)
        orders.upsert(frame, 2 * version)
        gone = [f"k{rng.randrange(50)}" for _ in range(5)]
        orders.remove(spark.createDataFrame([(k,) for k in gone], "id string"), 2 * version + 1)
        expected = {k: v for k, v in (expected | batch).items() if k not in gone}
        assert rows(orders.read()) == expected
        if version == 3:
            assert orders.compact()
            assert rows(orders.read()) == expected and orders.wh.read("orders").count() == len(expected)
            assert orders.compact() == []
    some = spark.createDataFrame([(f"k{i}",) for i in range(0, 60, 7)], "id string")
    assert rows(orders.lookup(some)) == {k: v for k, v in expected.items() if int(k[1:]) % 7 == 0}


def test_a_small_batch_writes_little(spark):
    orders = table(spark)
    orders.upsert(spark.range(20_000).selectExpr("concat('k', id) AS id", "'first' AS note", "1 AS size"), 0)
    before = set(orders.wh.read("orders").inputFiles())
    orders.upsert(spark.range(10).selectExpr("concat('k', id) AS id", "'second' AS note", "2 AS size"), 1)
    after = orders.wh.read("orders")
    assert before < set(after.inputFiles()) and after.count() == 20_010
    assert orders.read().where("note = 'second'").count() == 10 and orders.read().count() == 20_000


def test_removing_everything_empties_the_table(spark):
    orders = table(spark)
    orders.upsert(spark.createDataFrame([("a", None, 1)], LAYOUT.schema), 0)
    orders.remove(spark.createDataFrame([("a",), ("b",)], "id string"), 1)
    orders.compact()
    assert orders.read().count() == 0 == orders.wh.read("orders").count()
