import random

from parcelhouse.llm.components import connected_components
from parcelhouse.llm.scratch import Scratch


def test_equals_union_find(spark, make):
    rng = random.Random(1)
    path = list(range(200, 260))
    rng.shuffle(path)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + list(zip(path, path[1:])) + [(300, i) for i in range(301, 400)] + [(5, 5), (-3, -2)]
    root = {n: n for e in edges for n in e}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = connected_components(make(edges, "a long, b long"), Scratch(spark, "t")).collect()
    alone = {n for n in root if all(a == b for a, b in edges if n in (a, b))}
    assert sorted(got) == sorted((n, find(n)) for n in root if n not in alone)
    assert connected_components(make([], "a long, b long"), Scratch(spark, "t")).collect() == []
