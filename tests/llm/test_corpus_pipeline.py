import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, make, tmp_path):
    rng = random.Random(2)
    words = "the of and house river stone walked quickly under old bridge morning light green field where people talk about weather".split()
    line = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))
    passage = line(30)
    rows = [(i, line(80), "en", f"s{i % 3}", 1) for i in range(200)]
    rows += [(300, rows[0][1], "en", "s0", 1), (301, rows[1][1] + " end", None, None, None), (302, None, "en", "s0", None), (303, "12 34", "en", "s0", 5)]
    rows += [(304, passage, "en", "s1", 1), (305, line(60) + " " + passage + " " + line(60), "en", "s1", 1)]
    docs = make(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sizes = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        sizes[name] = docs.count()
        if name != "sharding":
            assert docs.columns == before.columns
    assert [sizes[n] for n, _ in corpus_pipeline.STAGES[:3]] == [204, 202, 201]
    assert 120 < sizes["source mix"] == sizes["sharding"] < 195
    assert all(passage not in r.text for r in docs.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == sizes["sharding"]
