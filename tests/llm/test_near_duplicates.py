"""Near duplicates against a comparison of every pair of sets. All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, id int, node string, `group` string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = {i: shingle_set(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def found(spark, texts):
    rows = nd.near_duplicates(spark.createDataFrame([(i, t, 1, "x", None) for i, t in texts], SCHEMA)).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two  WORDS"), (6, "ÄB c d e f"), (7, "äb c d e f"),
       (8, "one two three four five"), (9, "one two three four five"), (10, "  x")]


@pytest.mark.parametrize("small", [512, 3])
def test_links_like_a_comparison_of_all_pairs(spark, monkeypatch, small):
    """A low limit for small nodes makes ordinary ones take the way of crowded nodes."""
    monkeypatch.setattr(nd, "SMALL", small)
    monkeypatch.setattr(nd, "BLOCK", small)
    rng, texts, passage = random.Random(5), list(ODD), [f"shared{i}" for i in range(60)]
    for group in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([20, 80, 200]))]
        for copy in range(rng.choice([1, 2, 8])):
            texts.append((len(texts) + 100, edited(rng, words, rng.randrange(4))))
    texts += [(1000 + i, " ".join(passage + [f"own{rng.random()}" for _ in range(30)])) for i in range(25)]
    assert found(spark, texts) == expected(texts)


def test_pairs_that_meet_only_in_crowded_nodes(spark, monkeypatch):
    """Most of each text is a passage that all share, so many pairs choose no branch of their own."""
    monkeypatch.setattr(nd, "SMALL", 50)
    monkeypatch.setattr(nd, "BLOCK", 50)
    passage, texts = [f"shared{i}" for i in range(84)], []
    for pair in range(250):
        own = [f"own{pair}.{i}" for i in range(18)]
        texts += [(2 * pair, " ".join(passage + own)), (2 * pair + 1, " ".join(passage + own + ["more"]))]
    assert {i: r[1] for i, r in found(spark, texts).items()} == {i: i - i % 2 for i, _ in texts}


def test_crowded_nodes_miss_different_pairs(spark):
    """Pairs that share eight crowded nodes and three quarters of their sketches meet in a child."""
    rng = np.random.default_rng(2)
    one = rng.integers(0, 2**31, (2000, nd.SKETCH))
    other = np.where(rng.random(one.shape) < 0.75, one, one + 1)
    rows = [(i, s.tolist()) for i, s in enumerate(np.stack([one, other], 1).reshape(-1, nd.SKETCH))]
    nodes = spark.createDataFrame(rows, "id long, sketch array<long>").withColumn(
        "node", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(8).cast("long"))))
    for level in range(1, nd.LEVELS):
        met = (nd._branch(nodes, level).groupBy("node", F.expr("id div 2").alias("pair"))
               .agg(F.count_distinct("id").alias("n")).where("n = 2").select("pair").distinct().count())
        assert met >= 1995


def test_work_grows_with_a_crowd_and_not_with_its_square(spark, monkeypatch):
    """Edited copies of one text, most of them too different from each other for a link."""
    monkeypatch.setattr(nd, "SMALL", 60)
    monkeypatch.setattr(nd, "BLOCK", 60)
    rng, store, rows = random.Random(3), nd.materialize, []

    def counted(df, name, *by):
        stored = store(df, name, *by)
        if name == "cells":
            rows[-1] += stored.count()
        return stored

    monkeypatch.setattr(nd, "materialize", counted)
    words = [f"w{i}" for i in range(200)]
    texts = [(i, edited(rng, words, rng.choice([2, 8, 14, 20]))) for i in range(1600)]
    for some in (texts[:800], texts):
        rows.append(0)
        got = found(spark, some)
        if len(some) == 800:
            groups = {i: r[1] for i, r in expected(some).items()}
            assert sum(got[i][1] == g for i, g in groups.items()) >= 0.99 * len(some)
    # Larger crowds take more levels, so a little more than twice as many rows; all pairs would be four times.
    assert rows[1] <= 3 * rows[0]


def test_very_long_text_and_its_copy(spark):
    rng = random.Random(1)
    words = [f"w{rng.random()}" for _ in range(150_000)]
    texts = [(5, " ".join(words)), (3, edited(rng, words, 1000)), (9, " ".join(words[:100]))]
    got = found(spark, texts)
    assert [got[i][1:] for i in (3, 5, 9)] == [(3, True), (3, False), (9, True)]


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_a_document_in_many_cells_meets_its_sketch_once(spark):
    rows = spark.range(2000).select((F.col("id") % 4).alias("id"), F.col("id").alias("cell"))
    found = nd._with(rows, spark.range(4).select("id", (F.col("id") * 10).alias("sketch")))
    assert {tuple(r) for r in found.collect()} == {(i % 4, i % 4 * 10, i) for i in range(2000)}
    todo, joined = [found._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        if "AdaptiveSparkPlan" in node.nodeName():
            todo.append(node.executedPlan())
        if node.getClass().getSimpleName().endswith("QueryStageExec"):
            todo.append(node.plan())
        if "Join" in node.nodeName():
            joined.append(node.metrics().apply("numOutputRows").value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    assert joined == [4]
