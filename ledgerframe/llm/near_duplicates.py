"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its 5-word shingles. Several independent trees branch the documents by
their minwise shingles: two documents with similarity s choose the same branch with probability s.
Documents that meet in a node are compared by their sketches, and links are confirmed on the full
sets. A node that is too large to compare branches again by further minwise shingles, into 4/3
children on average: documents that are similar enough for a link stay together in one child, and
crowds of less similar ones get smaller with every level.

Copies never blow this up. Equal sets are one class from the start. Then each node's documents are
compared with one of them only, the one most like the others, which joins the bulk of every group.
After that only nodes that still hold different groups are searched, between the groups. Full sets
are made and moved only for documents whose sketches promise a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgerframe.llm.words import Words, chain, mix, word_slices
from ledgerframe.operators.components import components
from ledgerframe.session import materialize

SHINGLE = 5
# Minwise values of a sketch. The first TREES of them plant the trees: at similarity 0.75 two
# documents miss each other in all of these once in 65,000 times. A crowded node starts SUBTREES
# trees of its own, which branch by the other values.
SKETCH = 64
TREES = 8
SUBTREES = 4
LEVELS = 9
# Documents outside a node's largest group from which on the node is crowded, and those in a block.
SMALL = 1024
BLOCK = 512
# Sketches of two sets with similarity 0.75 agree in fewer places than this once in 30,000 times.
AGREE = 34

_MIX = np.random.default_rng(7).integers(1, 2**63, (SKETCH, 2), dtype=np.uint64) | np.uint64(1)


def shingles(w: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, ordered by text and key, and the texts they belong to.

    A text of fewer words than a shingle has one key for its whole sequence, one without words none.
    """
    size = np.bincount(w.text, minlength=texts)
    first = np.cumsum(size) - size
    key = w.key.copy()
    place = np.arange(len(key)) - first[w.text]
    for j in range(1, SHINGLE):
        more = np.flatnonzero(place + j < size[w.text])
        key[more] = chain(key[more], w.key[more + j])
    whole = place + SHINGLE <= size[w.text]
    whole |= (place == 0) & (size[w.text] < SHINGLE)
    key, text = key[whole], w.text[whole]
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[new], text[new]


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, two checksums and the sketch of each document's set."""
    for batch in batches:
        for lo, hi, w in word_slices(batch["text"].tolist()):
            key, text = shingles(w, hi - lo)
            size = np.bincount(text, minlength=hi - lo)
            has = np.flatnonzero(size)
            first = (np.cumsum(size) - size)[has]
            sums, sketch = np.zeros((hi - lo, 2), np.uint64), np.zeros((hi - lo, SKETCH), np.int32)
            if len(has):
                sums[has, 0] = np.add.reduceat(mix(key), first)
                sums[has, 1] = np.add.reduceat(mix(key ^ np.uint64(0xABCDEF)), first)
                for i, (a, b) in enumerate(_MIX):
                    least = np.minimum.reduceat((key ^ a) * b, first)
                    sketch[has, i] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[lo:hi], "n_shingles": size,
                                "sum_a": sums[:, 0].view(np.int64), "sum_b": sums[:, 1].view(np.int64),
                                "sketch": list(sketch)})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo, hi, w in word_slices(batch["text"].tolist()):
            key, text = shingles(w, hi - lo)
            parts = np.split(key.view(np.int64), np.searchsorted(text, np.arange(1, hi - lo)))
            parts = [np.sort(p) for p in parts]
            yield pd.DataFrame({"id": batch["doc_id"].to_numpy()[lo:hi], "keys": parts})


def _joining(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join different groups within one cell; enough of them, not every one."""
    ids, group, outside = (rows[c].to_numpy().copy() for c in ("id", "group", "outside"))
    sketch, keys = np.stack(rows["sketch"].to_numpy()), rows["keys"].to_numpy()
    size = np.array([len(k) for k in keys])
    links = []
    for i in np.flatnonzero(outside):
        # Each pair once: all of the largest group, and the outsiders behind this one.
        others = np.flatnonzero((group != group[i]) & (~outside | (np.arange(len(ids)) > i)))
        agree = (sketch[others] == sketch[i]).sum(axis=1)
        others = others[agree >= AGREE]
        if not len(others):
            continue
        own, all_keys = keys[i], np.concatenate(keys[others])
        at = np.minimum(np.searchsorted(own, all_keys), len(own) - 1)
        shared = np.add.reduceat(own[at] == all_keys, np.cumsum(size[others]) - size[others],
                                 dtype=np.int64)
        for j in others[100 * shared >= percent * (size[others] + size[i] - shared)]:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _promising(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of one cell whose sketches come close to that of another group."""
    group, outside = rows["group"].to_numpy(), rows["outside"].to_numpy()
    sketch, found = np.stack(rows["sketch"].to_numpy()), np.zeros(len(rows), bool)
    for i in np.flatnonzero(outside):
        near = ((sketch == sketch[i]).sum(axis=1) >= AGREE) & (group != group[i])
        found |= near
        found[i] |= near.any()
    return rows.loc[found, ["id", "group", "outside", "cell"]]


def _branch(rows: DataFrame, level: int) -> DataFrame:
    """Send each row (node, id, sketch) to the children that its sketch chooses.

    Crowded nodes pick their places in the sketch by their own keys. If all used the same ones, a
    pair that differs there would be missed in every tree at once.
    """
    if level:
        # Each subtree has one child for certain, and a second one in a third of all nodes.
        ways = F.filter(F.sequence(F.lit(0), F.lit(2 * (SUBTREES if level == 1 else 1) - 1)), lambda way: (
            (way % 2 == 0) | (F.pmod(F.xxhash64("node", way, F.lit("second")), F.lit(3)) == 0)))
        place = TREES + F.pmod(F.xxhash64("node", "way", F.lit("place")), F.lit(SKETCH - TREES)).cast("int")
    else:
        ways, place = F.sequence(F.lit(0), F.lit(TREES - 1)), F.col("way")
    return (rows.select("node", "id", "sketch", F.explode(ways).alias("way"))
            .select(F.xxhash64("node", F.lit(level), "way", F.get("sketch", place)).alias("node"), "id"))


def _with(rows: DataFrame, own: DataFrame) -> DataFrame:
    """Rows with the columns that ``own`` has for their id.

    A document stands in many nodes and cells. It meets its sketch once, with all its rows in one list, so
    the join makes no more rows than there are documents, however large their groups are.
    """
    listed = rows.groupBy("id").agg(F.collect_list(F.struct(*[c for c in rows.columns if c != "id"])).alias("rows"))
    return listed.join(own, "id").select(*own.columns, F.inline("rows"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    shared = F.size(F.array_intersect("keys_a", "keys_b"))
    union = F.size("keys_a") + F.size("keys_b") - shared
    side = [sets.select(F.col("id").alias(c), F.col("keys").alias(f"keys_{c}")) for c in "ab"]
    return (pairs.join(side[0], "a").join(side[1], "b").where(100 * shared >= percent * union)
            .select("a", "b"))


def _cells(nodes: DataFrame, least: int = 2) -> tuple[DataFrame, DataFrame]:
    """Rows (node, id, group) of nodes with several groups: those to compare, those to branch.

    Nodes of fewer than ``least`` documents are left out. ``outside`` marks the rows that are not in
    the node's largest group.
    """
    sizes = (nodes.groupBy("node", "group").count().groupBy("node")
             .agg(F.sum("count").alias("n"), F.max(F.struct("count", "group")).alias("top"))
             .where((F.col("n") >= least) & (F.col("top.count") < F.col("n"))))
    rows = (nodes.join(sizes, "node")
            .select("node", "id", "group", (F.col("group") != F.col("top.group")).alias("outside"),
                    F.col("top.count").alias("inner"), (F.col("n") - F.col("top.count")).alias("outer")))
    return rows.where(F.col("outer") <= SMALL), rows.where(F.col("outer") > SMALL)


def _dealt(rows: DataFrame) -> DataFrame:
    """Deal the rows of each node into cells of bounded size that together hold every pair needed.

    The largest group and the outsiders are cut into blocks; each block of outsiders meets every
    block of the largest group and every block of outsiders.
    """
    inner = F.ceil(F.col("inner") / (4 * BLOCK)).cast("int")
    outer = F.ceil(F.col("outer") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("outside"), outer).otherwise(inner)).cast("int")
    spread = rows.withColumn("own", own).select(
        "id", "group", "outside", "node", "own",
        F.explode(F.when(F.col("outside"), F.sequence(F.lit(0), inner + outer - 1))
                  .otherwise(F.sequence(F.lit(0), outer - 1))).alias("other"), inner.alias("inner"))
    # Blocks of the largest group are numbered first, those of the outsiders follow.
    mine = F.when(F.col("outside"), F.col("inner") + F.col("own")).otherwise(F.col("own"))
    theirs = F.when(F.col("outside"), F.col("other")).otherwise(F.col("inner") + F.col("other"))
    return spread.select("id", "group", "outside",
                         F.xxhash64("node", F.least(mine, theirs), F.greatest(mine, theirs))
                         .alias("cell"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document of ``docs`` (doc_id, text).

    Two documents are linked if their sets share at least ``percent`` hundredths of their union;
    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks the one document
    of each component that has it. A missing text, or one without words, has an empty set and no
    links. An empty table gives no rows; other columns are not read. ``doc_id`` must be unique.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = materialize(texts.mapInPandas(
        _describe, "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<int>"), "sets")
    same = ["sum_a", "sum_b", "n_shingles"]
    classes = materialize(described.where("n_shingles > 0").groupBy(*same)
                          .agg(F.min("doc_id").alias("id")), "classes")
    sketches = materialize(described.join(classes.select(F.col("id").alias("doc_id")), "doc_id")
                           .select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "sketches")

    rows = _branch(sketches.withColumn("node", F.lit(0)), 0)
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    nodes = materialize(rows.join(sizes, "node"), "nodes")
    # A document in the largest nodes of all trees is the most like the others. Among several such, each
    # node picks its own, so a large group gets many centres.
    common = nodes.withColumn("common", F.sum("n").over(Window.partitionBy("id")))
    centre = F.max(F.struct("common", F.xxhash64("node", "id"), "id"))
    nodes = materialize(nodes.join(common.groupBy("node").agg(centre.alias("top"))
                                   .select("node", F.col("top.id").alias("first")), "node"), "nodes")

    def sets_of(ids: DataFrame) -> DataFrame:
        # Stored, so that Spark knows how few they are and does not move all texts to meet them.
        wanted = materialize(ids.select(F.col("id").alias("doc_id")).distinct(), "wanted")
        return materialize(texts.join(wanted, "doc_id", "left_semi").mapInPandas(_sets, "id long, keys array<long>"),
                           "keys")

    side = [sketches.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                            F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    first = materialize(
        nodes.where("id <> first").select(F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b"))
        .distinct().join(side[0], "a").join(side[1], "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(_agreement("sketch_a", "sketch_b") >= AGREE).select("a", "b"), "first-pairs")
    links = materialize(_confirmed(first, sets_of(first.select(F.explode(F.array("a", "b")).alias("id"))), percent),
                        "first-links")
    groups = materialize(components(links), "groups")

    def grouped(some: DataFrame) -> DataFrame:
        return (some.select("node", "id").join(groups, F.col("id") == F.col("vertex"), "left")
                .select("node", "id", F.coalesce("component", "id").alias("group")))

    own = sketches.select("id", "sketch")
    # The first nodes' pairs have been compared already; those of later nodes have not.
    small, large = _cells(grouped(nodes), least=3)
    cells = [materialize(_dealt(small), "cells")]
    for level in range(1, LEVELS):
        large = materialize(large, "large")
        if large.isEmpty():
            break
        small, large = _cells(grouped(_branch(_with(large.select("node", "id"), own), level)))
        cells.append(materialize(_dealt(small), "cells"))
    cells.append(materialize(_dealt(large), "cells"))
    dealt = reduce(DataFrame.unionByName, cells)

    def by_cell(rows: DataFrame) -> GroupedData:
        # A bucket takes many cells, since most are tiny.
        return rows.groupBy(F.pmod("cell", F.lit(1 + dealt.count() // 10_000)).alias("bucket"))

    def promising(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_promising(cell) for _, cell in rows.groupby("cell")])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, cell in rows.groupby("cell") for link in _joining(cell, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    close = materialize(by_cell(_with(dealt, own)).applyInPandas(
        promising, "id long, group long, outside boolean, cell long"), "promising")
    between = by_cell(_with(close, own.join(sets_of(close), "id"))).applyInPandas(compare, "a long, b long")
    links = links.unionByName(between)

    joined = components(links)
    return (described.join(classes, same, "left")
            .join(joined, F.col("id") == F.col("vertex"), "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _agreement(a: str, b: str) -> Column:
    """Number of places in which two sketches are equal."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0),
                       lambda total, x: total + x)
