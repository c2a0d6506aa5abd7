import numpy as np

from parcelhouse.llm import embedding_dedup as E

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, threshold=0.93):
    links = {i: set() for i, _, _ in rows}
    good = [(i, np.array(v, float), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for n, (i, v, k) in enumerate(good):
        for j, w, m in good[:n]:
            if k == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in sorted(links):
        if i not in out:
            todo = [i]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = i
                    todo += links[x]
    return {i: (len(links[i]), out[i], out[i] == i) for i in links}


def test_equals_brute_force(make, monkeypatch):
    monkeypatch.setattr(E, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = []
    for i in range(400):
        v = centres[i % 12] + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.35])
        rows.append((i, [float(np.float32(x)) for x in v], int(i % 12 % 3)))
    rows += [(1000 + i, rows[4][1], 1) for i in range(60)] + [(2000, [2 * x for x in rows[4][1]], 1), (2001, rows[4][1][:8], 1)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)] + [(3100 + i, rows[4][1], None) for i in range(3)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in E.link_vectors(make(rows, SCHEMA), recall=0.9999).collect()}
    assert got == brute(rows)


def test_empty(make):
    assert E.link_vectors(make([], SCHEMA)).collect() == []
