"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same result.

Each round arranges the centroids in a vantage-point tree and sends it to the executors. A node of the
tree stands for a centroid and knows how near and how far the centroids below it are. A vector opens the
most promising node first and stops when no other can hold a centroid as near as the best one found. All
vectors of a batch search at the same time, each in its own order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICE = 8192


class CentroidTree:
    """A vantage-point tree: node i has a centroid and two children, the nearer and the farther half."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.owner: list[int] = []
        # Per node and child: the child's node (-1: none), and its least and greatest distance.
        self.child, self.least, self.most = [], [], []
        if len(centroids):
            self._plant(np.arange(len(centroids)))
        self.owner, self.child, self.least, self.most = map(
            np.array, (self.owner, self.child, self.least, self.most))

    def _plant(self, members: np.ndarray) -> int:
        node, first, rest = len(self.owner), members[0], members[1:]
        away = np.sqrt(((self.centroids[rest] - self.centroids[first]) ** 2).sum(axis=1))
        rest, away = rest[np.argsort(away, kind="stable")], np.sort(away)
        self.owner.append(first)
        halves = [slice(0, (len(rest) + 1) // 2), slice((len(rest) + 1) // 2, len(rest))]
        self.least.append([away[h].min(initial=np.inf) for h in halves])
        self.most.append([away[h].max(initial=-np.inf) for h in halves])
        self.child.append([-1, -1])
        for i, half in enumerate(halves):
            if len(rest[half]):
                self.child[node][i] = self._plant(rest[half])
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and the squared distance; ties go to the smaller number."""
        who = np.full(len(vectors), len(self.centroids))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        # How near a node's centroids can be at best; infinite for nodes that are not open.
        bound = np.full((len(vectors), len(self.owner)), np.inf)
        bound[:, 0] = 0
        left = np.arange(len(vectors))
        while len(left):
            node = bound[left].argmin(axis=1)
            low = bound[left, node]
            # The radius is inclusive: a centroid just as near may have a smaller number.
            go = low <= np.sqrt(best[left])
            left, node, low = left[go], node[go], low[go]
            bound[left, node] = np.inf
            centre = self.owner[node]
            square = ((vectors[left] - self.centroids[centre]) ** 2).sum(axis=1)
            better = (square < best[left]) | ((square == best[left]) & (centre < who[left]))
            best[left[better]], who[left[better]] = square[better], centre[better]
            away = np.sqrt(square)
            for i in range(2):
                has = np.flatnonzero(self.child[node, i] >= 0)
                at, d = node[has], away[has]
                gap = np.maximum(self.least[at, i] - d, d - self.most[at, i])
                # Roots are rounded, so a bound gives way by more than that.
                gap -= 1e-9 * (d + self.most[at, i])
                bound[left[has], self.child[at, i]] = np.maximum(gap, low[has])
        return who, best


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and embedding (as doubles) of the vectors that can be clustered.

    They have ``width`` components, none missing or infinite, and none so large that a squared distance
    would not fit 64 bits.
    """
    limit = 2.0 ** ((60 - width.bit_length()) // 2) / scale
    x = F.col("embedding").cast("array<double>")
    return (vectors.select(F.col("vec_id").cast("long"), x.alias("embedding")).where(F.size("embedding") == width)
            .where(F.forall("embedding", lambda c: F.coalesce(F.abs(c) <= limit, F.lit(False)))))


def _whole(embeddings: pd.Series, scale: int) -> Iterator[np.ndarray]:
    """The vectors in whole numbers, slice by slice."""
    for i in range(0, len(embeddings), _SLICE):
        yield np.floor(scale * np.stack(embeddings.iloc[i:i + _SLICE].to_numpy())).astype(np.int64)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
            seed: int = 1) -> tuple[np.ndarray, DataFrame]:
    """Final centroids (one row each), and vec_id, cluster and squared distance of every vector.

    ``vectors`` has vec_id and embedding. Components are scaled and rounded down to whole numbers; a centroid
    becomes the mean of its vectors, rounded down, and stays where it is without vectors. The first centroids
    are ``k`` vectors chosen by a hash of ``seed`` and vec_id, all of them if there are fewer. Vectors of another
    length than ``width``, and those with missing, infinite or huge components, take no part. Rows with the same
    vec_id are vectors of their own. Without vectors there are no centroids and no rows.
    """
    good = whole_vectors(vectors, width, scale)
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = good.orderBy(chosen.asc_nulls_last(), "embedding").limit(k).toPandas()
    centroids = np.concatenate([np.zeros((0, width), np.int64), *_whole(first["embedding"], scale)])

    def sums(tree: CentroidTree):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            count, total = np.zeros(len(tree.centroids), np.int64), np.zeros_like(tree.centroids)
            for batch in batches:
                for x in _whole(batch["embedding"], scale):
                    who, _ = tree.nearest(x)
                    count += np.bincount(who, minlength=len(count))
                    np.add.at(total, who, x)
            yield pd.DataFrame({"cluster": np.arange(len(count)), "n": count, "total": list(total)})
        return add

    for _ in range(rounds if len(centroids) else 0):
        parts = good.select("embedding").mapInPandas(sums(CentroidTree(centroids)), "cluster int, n long, total array<long>")
        # k rows of ``width`` sums come to the driver, however many vectors there are.
        exact = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(width)]
        for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).collect():
            if row["n"]:
                centroids[row["cluster"]] = [int(t) // row["n"] for t in row["total"]]
    tree = CentroidTree(centroids)

    @F.pandas_udf("cluster int, distance long")
    def assigned(embeddings: pd.Series) -> pd.DataFrame:
        found = [tree.nearest(x) for x in _whole(embeddings, scale)]
        return pd.DataFrame({"cluster": np.concatenate([w for w, _ in found]),
                             "distance": np.concatenate([d for _, d in found])})

    return centroids, (good.select("vec_id", assigned("embedding").alias("found"))
                       .select("vec_id", "found.cluster", "found.distance"))
