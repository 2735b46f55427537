"""Benchmark passages, nearest vectors, components and the whole pipeline. All texts are made up."""

import random

import numpy as np
import pytest

from ledgerframe.llm.decontaminate import align, leaks, limit
from ledgerframe.llm.vector_search import nearest
from ledgerframe.operators.components import components


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def plain_alignment(a, b):
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        new = [0]
        for j, y in enumerate(b, 1):
            new.append(max(0, row[j - 1] + (2 if x == y else -1), row[j] - 1, new[j - 1] - 1))
        row, best = new, max(best, *new)
    return best


def test_alignment_scores():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 15))
        assert align(a, b)[0] == plain_alignment(a.tolist(), b.tolist()) <= limit(a, b)


def test_finds_copied_and_edited_items(spark):
    rng = random.Random(8)
    items = [words(rng, 30) for _ in range(20)]
    changed = [w if i % 7 else "other" for i, w in enumerate(items[1])]
    docs = {1: words(rng, 200) + items[0] + words(rng, 50), 2: changed + words(rng, 10), 3: words(rng, 300),
            4: [w.upper() + "," for w in items[2]], 5: items[3][:6] + words(rng, 80),
            6: words(rng, 50_000) + items[4] + words(rng, 50_000)}
    table = spark.createDataFrame([(i, " ".join(d), 1, "x") for i, d in docs.items()] + [(7, None, 1, ""), (8, "", 1, "")],
                                  "doc_id long, text string, item_id int, seeds string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] * 2 + [(90, None), (91, "too short")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks(table, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (4, 2), (6, 4)}
    assert (found[1, 0].score, found[1, 0].first_word, found[1, 0].last_word) == (1.0, 200, 229)
    assert leaks(table.limit(0), bench).count() == 0 and leaks(table, bench.limit(0)).count() == 0


def test_finds_items_that_many_documents_hold(spark):
    """A short item, and a long one of which every copy keeps only four words in a row."""
    rng = random.Random(4)
    short, long = words(rng, 5), words(rng, 24)
    changed = [w if i < 4 or i % 4 else "other" for i, w in enumerate(long)]
    docs = [(i, " ".join(words(rng, 60) + (short if i % 2 else changed) + words(rng, 60))) for i in range(60)]
    docs += [(i + 100, text) for i, text in docs]
    found = leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                  spark.createDataFrame([(1, " ".join(short)), (0, " ".join(long))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(i, i % 2, 60) for i, _ in docs}


def test_nearest_vectors_reach_the_true_ones(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    vectors[7] = vectors[40]
    bad = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)] + [(5000 + 20 * i, v, 1, 1) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block int, part int")
    got = {}
    for r in nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, near in got.items():
        exact = vectors @ vectors[q]
        exact[q] = -np.inf
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in near], exact[[i for i, _ in near]])
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(3000), -exact))[:20]))
    assert hits / (20 * len(got)) >= 0.9
    few = table.where("vec_id in (0, 1, 2)")
    assert nearest(few, few).count() == 6 and nearest(few.limit(0), few).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(9, i) for i in range(10, 60)] + [(3, 2), (2, 3)]])
def test_components(spark, links):
    expected = {}
    for a, b in links:
        if a != b:
            group = expected.get(a, {a}) | expected.get(b, {b})
            expected.update(dict.fromkeys(group, group))
    got = {r.vertex: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()
           if r.vertex != r.component}
    assert got == {v: min(g) for v, g in expected.items() if v != min(g)}


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng, rows, labels = random.Random(9), [], []
    for i in range(200):
        text, toxic = words(rng, 60), i % 5 == 0
        rows.append((i, " ".join(text + ["numbskull"] * 6 * toxic), "en", "s", 1))
        labels.append((i, 1, int(toxic)))
    item = " ".join(words(rng, 30))
    rows += [(300, rows[1][1], None, "s", 1), (301, "start " + item, "en", None, 1), (302, None, None, None, None),
             (303, "password=abcdefgh1 " + " ".join(words(rng, 30)), "en", "s", 1)]
    folder = str(tmp_path)
    for name, data, schema in (
            ("documents", [(*r, r[0] / 2, f"blob {r[0]}", [r[0]]) for r in rows],
             "doc_id long, text string, lang string, source string, n_chars long, score double, blob string, "
             "findings array<long>"),
            ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == before, name
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    assert all((r.score, r.blob, r.findings) == (r.doc_id / 2, f"blob {r.doc_id}", [r.doc_id]) for r in docs.collect())
    kept = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(200) if i % 5}
    assert len(clean - set(kept)) <= 4 and not {0, 5, 10, 300, 301} & set(kept) and 302 in kept
    assert kept[303].startswith("[secret] ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(kept)
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{folder}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
