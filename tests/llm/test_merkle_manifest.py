"""Manifests against a tree built row by row. All rows are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import merkle_manifest as mm


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The root and each leaf's siblings."""
    row, siblings, place = digests, [[] for _ in digests], list(range(len(digests)))
    while len(row) > 1:
        for i, p in enumerate(place):
            siblings[i] += row[p ^ 1:][:1] if (p ^ 1) < len(row) else []
        row, place = [h(*row[i:i + 2]) for i in range(0, len(row), 2)], [p // 2 for p in place]
    return row[0], siblings


@pytest.mark.parametrize("band", [2, 10])
def test_proofs_equal_a_tree_built_row_by_row(spark, band):
    sizes = {None: 5, "": 1, "de": 37, "en": 64, "fr": 2, "é": 1}
    rows = [(part, k * 2**50, h(str(part), str(k)), h("altered") if k % 3 == 1 else h(str(part), str(k)))
            for part, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows[::-1], "part string, key long, digest string, found string")
    root, proofs = mm.manifest_proofs(table, band)
    parts = defaultdict(list)
    for part, _, digest, _ in rows:
        parts[part].append(digest)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree(parts[p]) for p in order}
    top, above = plain_tree([trees[p][0] for p in order])
    expected = {(p, k * 2**50): (trees[p][0], "".join(trees[p][1][k] + above[i]), k % 3 != 1)
                for i, p in enumerate(order) for k in range(sizes[p])}
    got = {(r.part, r.key): (r.root, r.siblings, r.folded == root)
           for r in proofs.withColumn("folded", mm.folded("found")).collect()}
    assert root == top
    assert got == expected


def test_digests_tell_missing_from_empty_values(spark):
    row = spark.createDataFrame([(None, "", "é:", 12)], "a string, b string, c string, d long")
    assert row.select(mm.row_digest(*[F.col(c) for c in "abcd"])).first()[0] == h("-0:3:é:2:12")


def test_one_row_repeated_rows_and_no_rows(spark):
    schema = "part string, key long, digest string, found string"
    one = [("x", 1, h("a"), h("a"))]
    root, proofs = mm.manifest_proofs(spark.createDataFrame(one, schema))
    assert (root, [tuple(r) for r in proofs.collect()]) == (h("a"), [("x", 1, h("a"), h("a"), h("a"), "", "")])
    root, proofs = mm.manifest_proofs(spark.createDataFrame(one * 2 + [("x", None, h("b"), h("b"))], schema))
    assert root == h(h(h("b"), h("a")), h(h("a")))
    assert proofs.where(mm.folded("found") == root).count() == 3
    root, proofs = mm.manifest_proofs(spark.createDataFrame([], schema))
    assert root is None and proofs.count() == 0
