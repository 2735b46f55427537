"""Exact copies against a plain grouping. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm.exact_copies import chunk_store, chunks, exact_copies


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = {}
    for text, members in groups.items():
        keep = min(members)[1]
        out.update({d: (keep, len(members), d == keep, hashlib.sha256(text.encode()).hexdigest()) for _, d in members})
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    passage = [" ".join(rng.choice(["ab.", "cde", "f,", "día", "雪が。", "😀"]) for _ in range(n)) for n in (3, 90, 900, 9000)]
    texts = [None, "", " \t\r\n\x0b\x0c", "a", "a ", " a", " a", "x" * 20_000, "x" * 20_001, "x " * 20_000]
    for _ in range(120):
        text = "".join(rng.choices(passage, k=rng.randrange(1, 4)))
        texts += [text, text.replace(" ", "\n", 3), text + rng.choice(["", " ", "."])]
    return list(enumerate(texts + ["hot copy."] * 150, 100))


@pytest.mark.parametrize("size", [16, 2])
def test_groups_equal_a_plain_reading(spark, rows, size):
    """Marks of two bytes collide now and then, which calls for another attempt."""
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, length int, recipe string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs, size).collect()}
    assert got == plain(rows)


def test_chunks_rebuild_texts_and_survive_edits(spark, rows):
    texts = spark.createDataFrame([(t,) for _, t in rows if t], "text string")
    assert texts.where(F.array_join(chunks(F.col("text")), "") != F.col("text")).count() == 0
    rng = random.Random(2)
    text = " ".join(rng.choice(["one,", "two", "three", "four.", "five"]) for _ in range(5000))
    pair = spark.createDataFrame([(text,), ("Added. " + text,)], "text string").select(chunks(F.col("text")).alias("c"))
    first, second = (set(r.c) for r in pair.collect())
    assert len(first & second) > 0.9 * len(first)


def test_a_shared_mark_is_noticed(spark):
    texts = spark.createDataFrame([(f"text {i}",) for i in range(40)], "text string")
    attempt, store = chunk_store(texts, 1)
    assert attempt > 0 and store.select("mark").distinct().count() == 40


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "same"), (7, "same"), (3, "sa me"), (3, "sa me"), (None, "alone")], schema)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect())
    assert got == {(None, None, 1, True): 1, (None, 3, 4, False): 1, (3, 3, 4, True): 2, (7, 3, 4, False): 1}
    assert exact_copies(docs.limit(0)).count() == 0
