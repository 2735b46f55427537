"""A Merkle manifest of a dataset: one digest for all of it, and short proofs for each row.

Rows are the leaves of one tree per part of the dataset (a language, say), and the parts' roots are the
leaves of a tree above them. Every node carries the interval of leaf ranks that it covers. That alone
relates the nodes: an ancestor's interval contains those below it, and what a parent covers besides a
node is the node's sibling. Nodes meet their ancestors by a join on the bucket of ranks that an ancestor
of that level can cover.

A band of ten levels is handled at a time. So a bucket holds 1,024 nodes at its bottom at most, with those
between them and its top, and a dataset of any size takes few steps.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import materialize

BAND = 10
_INNER = "part string, level int, lo long, hi long, total long, digest string"


class Manifest(NamedTuple):
    """``leaves`` are nodes of level 0 with the key and the found digest of their rows; ``inner`` are all others.

    Nodes have part, level, lo, hi (the leaf ranks from lo to before hi), total (leaves of the part) and
    digest.
    """

    leaves: DataFrame
    inner: DataFrame
    height: int
    band: int

    @property
    def roots(self) -> DataFrame:
        """The lowest node of each part that covers all of it."""
        return self.leaves.select(*self.inner.columns).unionByName(self.inner).where("hi - lo = total")


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values as text, each with its length in bytes before it; ``-`` stands for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """Leaves in the order of their keys. Ranges of rows are counted apart, so a part may be of any size."""
    order = ["part", "key", "digest"]
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = materialize(rows.select(*order, "found").repartitionByRange(count, *order)
                       .withColumn("run", F.spark_partition_id()), "leaves")
    part = Window.partitionBy("part")
    before = F.sum("count").over(part.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    sizes = runs.groupBy("part", "run").count().select(
        "part", "run", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(part).alias("total"))
    lo = F.col("before") + F.row_number().over(Window.partitionBy("part", "run").orderBy("key", "digest")) - 1
    return (runs.join(sizes, ["part", "run"]).withColumn("lo", lo)
            .select("part", F.lit(0).alias("level"), "lo", (F.col("lo") + 1).alias("hi"), "total", "digest", "key",
                    "found"))


def _grow(band: int, nodes: pd.DataFrame) -> pd.DataFrame:
    """All nodes above those of one bucket, up to the one that covers the bucket or the whole part."""
    nodes = nodes.sort_values("lo")
    part, level, total = nodes.loc[nodes.index[0], ["part", "level", "total"]]
    lo, hi, digest = (nodes[c].tolist() for c in ("lo", "hi", "digest"))
    out = []
    for level in range(level + 1, level + band + 1):
        if hi[0] - lo[0] == total:
            break
        hi = hi[1::2] + hi[len(hi) - len(hi) % 2:]
        lo = lo[::2]
        digest = [sha256("".join(digest[i:i + 2]).encode()).hexdigest() for i in range(0, len(digest), 2)]
        out += [(part, level, *node, total, d) for *node, d in zip(lo, hi, digest)]
    return pd.DataFrame(out, columns=["part", "level", "lo", "hi", "total", "digest"])


def build(rows: DataFrame, band: int = BAND) -> Manifest:
    """The trees over ``rows``: part, key, digest and found.

    Leaves are ordered by key, missing ones first, and rows that share a key by their digests. ``found`` is
    the digest that a row has now, which a proof can be tested with. Two consecutive nodes become one, a last
    odd node becomes one by itself, until one node covers the part; a lone leaf is its own root. Without rows
    there are no nodes.
    """
    leaves = materialize(_ranked(rows), "manifest")
    height = max((leaves.agg(F.max("total")).first()[0] or 1) - 1, 0).bit_length()
    grown, top = [rows.sparkSession.createDataFrame([], _INNER)], leaves
    for level in range(0, height, band):
        top = materialize(top.where((F.col("level") == level) & (F.expr("hi - lo < total")))
                          .select("part", "level", "lo", "hi", "total", "digest")
                          .groupBy("part", F.shiftright("lo", level + band).alias("bucket"))
                          .applyInPandas(lambda nodes: _grow(band, nodes), _INNER), "manifest")
        grown.append(top)
    return Manifest(leaves, reduce(DataFrame.unionByName, grown), height, band)


def _attach(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The proofs of a bucket's lowest nodes, from the proof of the node ``above`` that covers them all."""
    lowest = nodes[nodes["level"] == nodes["level"].min()]
    if nodes.empty or above.empty:
        return lowest.assign(root="", siblings="", sides="").drop(columns=["level", "total"])
    top = above.iloc[0]
    rows = {level: row for level, row in nodes.groupby("level")}
    parents = {top["lo"] >> top["level"]: (top["lo"], top["hi"], top["siblings"], top["sides"])}
    for level in range(top["level"] - 1, lowest["level"].iloc[0] - 1, -1):
        lo, hi, digest = (rows[level][c].tolist() for c in ("lo", "hi", "digest"))
        at, here = dict(zip(lo, digest)), {}
        for a, b in zip(lo, hi):
            from_, to, siblings, sides = parents[a >> (level + 1)]
            # What the parent covers besides this node belongs to the sibling.
            if from_ < a:
                siblings, sides = at[from_] + siblings, "<" + sides
            elif b < to:
                siblings, sides = at[b] + siblings, ">" + sides
            else:
                sides = "-" + sides
            here[a >> level] = a, b, siblings, sides
        parents = here
    proofs = [parents[a >> lowest["level"].iloc[0]] for a in lowest["lo"]]
    return lowest.assign(root=top["root"], siblings=[p[2] for p in proofs],
                         sides=[p[3] for p in proofs]).drop(columns=["level", "total"])


def prove(manifest: Manifest, roots: DataFrame) -> DataFrame:
    """Each leaf's part, key, digest, found, root (of its part) and proof.

    ``roots`` are the parts' roots with their own proofs. A proof has the ``siblings`` on the way up, lowest
    first, as one text of digests, and ``sides``: for each level ``<`` for a sibling before the node, ``>`` for
    one behind it and ``-`` for none.
    """
    leaf = ["part", "level", "lo", "hi", "total", "digest", "key", "found"]
    band, key_type = manifest.band, manifest.leaves.schema["key"].dataType.simpleString()
    proven = ("part string, lo long, hi long, digest string, key string, found string, root string, "
              "siblings string, sides string")
    # Keys travel as text, since pandas has no missing whole numbers.
    nodes = (manifest.leaves.withColumn("key", F.col("key").cast("string"))
             .unionByName(manifest.inner, allowMissingColumns=True).where("hi - lo < total"))
    known = ["part", "level", "lo", "hi", "root", "siblings", "sides"]
    above = roots.select(*known)
    covering = above.where(F.col("level") > manifest.height)
    for level in reversed(range(0, manifest.height, band)):
        tops = covering.unionByName(above.where((F.col("level") > level) & (F.col("level") <= level + band)))
        bucket = F.shiftright("lo", level + band).alias("bucket")
        found = (nodes.where((F.col("level") >= level) & (F.col("level") < level + band)).select(*leaf)
                 .groupBy("part", bucket).cogroup(tops.groupBy("part", bucket)).applyInPandas(_attach, proven))
        if level == 0:
            covering = found
        else:
            covering = materialize(found.withColumn("level", F.lit(level)).select(*known), "proofs")
    alone = manifest.leaves.where("total = 1").join(roots.select("part", "root", "siblings", "sides"), "part")
    columns = ["part", "key", "digest", "found", "root", "siblings", "sides"]
    if not manifest.height:
        return alone.select(*columns)
    return alone.select(*columns).unionByName(
        covering.withColumn("key", F.col("key").cast(key_type)).select(*columns))


def manifest_proofs(rows: DataFrame, band: int = BAND) -> tuple[str | None, DataFrame]:
    """The digest of the whole dataset (None without rows), and every row's proof up to it.

    ``rows`` has part, key, digest and found, see :func:`build`. Parts follow each other by name, a missing one
    first. The result has part, key, digest, found, root (of the part), siblings and sides, see :func:`prove`.
    """
    named = F.coalesce(F.concat(F.lit("="), "part"), F.lit("-"))  # keeps the order, with NULL first
    parts = build(rows.withColumn("part", named), band)
    tops = parts.roots
    whole = build(tops.select(F.lit("").alias("part"), F.col("part").alias("key"), "digest",
                              F.lit(None).cast("string").alias("found")), band)
    root = whole.roots.select("digest").first()
    above = materialize(whole.roots.select("part", "level", "lo", "hi", F.col("digest").alias("root"),
                                           F.lit("").alias("siblings"), F.lit("").alias("sides")), "roots")
    ways = prove(whole, above).select(F.col("key").alias("part"), "siblings", "sides")
    proofs = prove(parts, materialize(tops.withColumnRenamed("digest", "root").join(ways, "part"), "roots"))
    plain = F.when(F.col("part") != "-", F.substring("part", 2, 2**31 - 1))
    return root and root[0], proofs.withColumn("part", plain)


def folded(digest: str, siblings: str = "siblings", sides: str = "sides") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    begin = F.struct(F.col(digest).alias("digest"), F.lit(1).alias("at"))

    def step(done: Column, side: Column) -> Column:
        other = F.substring(F.col(siblings), done["at"], F.lit(64))
        both = (F.when(side == "<", F.concat(other, done["digest"])).when(side == ">", F.concat(done["digest"], other))
                .otherwise(done["digest"]))
        return F.struct(F.sha2(both, 256).alias("digest"),
                        (done["at"] + F.when(side == "-", 0).otherwise(64)).alias("at"))

    return F.aggregate(F.regexp_extract_all(F.col(sides), F.lit("."), F.lit(0)), begin, step,
                       lambda done: done["digest"])
