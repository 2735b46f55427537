"""Clusters against comparing every vector with every centroid. All vectors are made up."""

from hashlib import sha256

import numpy as np
import pytest

from ledgerframe.llm.centroid_clusters import CentroidTree, cluster


def plain_nearest(vectors, centroids):
    square = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return square.argmin(axis=1), square.min(axis=1)


@pytest.mark.parametrize("k,width,spread", [(1, 3, 5), (2, 1, 2), (16, 4, 3), (40, 64, 100), (16, 2, 2**24)])
def test_tree_finds_the_nearest_centroid_and_settles_ties(k, width, spread):
    rng = np.random.default_rng(k + width)
    centroids = rng.integers(-spread, spread + 1, (k, width))
    vectors = np.concatenate([rng.integers(-spread, spread + 1, (3000, width)), centroids])
    who, square = CentroidTree(centroids).nearest(vectors)
    expected = plain_nearest(vectors, centroids)
    assert (who == expected[0]).all() and (square == expected[1]).all()


def test_rounds_equal_a_plain_reading(spark):
    rng = np.random.default_rng(3)
    data = np.round(rng.normal(size=(300, 4)), 2)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(data)]
    odd = [(900, None, 0), (901, [1.0, None, 0.0, 0.0], 0), (902, [float("nan")] * 4, 0), (903, [1.0], 0),
           (904, [float("-inf"), 0.0, 0.0, 0.0], 0), (905, [1e300, 0.0, 0.0, 0.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    centroids, found = cluster(table, k=7, rounds=3, width=4)
    x = np.floor(64 * data).astype(np.int64)
    start = sorted(range(300), key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:7]
    expected = x[start].copy()
    for _ in range(3):
        who, _ = plain_nearest(x, expected)
        for c in set(who.tolist()):
            expected[c] = x[who == c].sum(axis=0) // (who == c).sum()
    who, square = plain_nearest(x, expected)
    assert (centroids == expected).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(300), who.tolist(), square.tolist()))


def test_few_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(None, [0.5, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0])], schema)
    centroids, found = cluster(same, width=2)
    assert centroids.tolist() == [[32, 0]] * 3
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 0, 0), (2, 0, 0), (2, 0, 0)]
    centroids, found = cluster(same.limit(0), width=2)
    assert len(centroids) == 0 and found.count() == 0
