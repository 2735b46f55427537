"""Nearest vectors through a permutation index.

A vector is represented by its nearest pivots in order. Each block of the index keeps an inverted
file: for every pivot, the vectors that name it and how early. Vectors that name the same pivots at
similar places as the query (footrule distance) are likely near, and the best of them are ranked by
their true inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 512
NAMED = 64
# Share of a block whose true products are computed for a query.
RERANKED = 0.1
_BLOCK, _QUERIES = 8192, 4096


def _named(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :min(NAMED, len(pivots))]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one block for each query; rows must be ordered by id."""
    named = _named(vectors, pivots)
    depth = named.shape[1]
    order = np.argsort(named, axis=None, kind="stable")
    post = np.searchsorted(named.ravel()[order], np.arange(len(pivots) + 1))
    row, weight = order // depth, (depth - order % depth).astype(np.int32)
    most = min(len(ids), int(len(ids) * RERANKED) + 10 * k)
    tie = np.arange(len(ids))
    out = []
    for query_id, query, names in zip(query_ids, queries, _named(queries, pivots)):
        # Footrule distance is a constant less twice this overlap of the two lists.
        overlap = np.zeros(len(ids), np.int32)
        for place, pivot in enumerate(names):
            some = slice(post[pivot], post[pivot + 1])
            overlap[row[some]] += np.minimum(weight[some], depth - place)
        rank = tie - overlap.astype(np.int64) * len(ids)
        near = np.argpartition(rank, most - 1)[:most]
        near = near[ids[near] != query_id]
        score = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best],
                                 "score": score[best]}))
    return pd.concat(out, ignore_index=True)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction: no null or non-finite component,
    and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("embedding").isNotNull()).where(~bad)
            .where(F.exists("embedding", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the largest inner products.

    Both tables have vec_id and embedding; a query does not find the row with its own vec_id. Ties
    go to the smaller vec_id. Vectors without a direction, and those of another length than the
    pivots, take no part; without usable vectors there are no rows. The pivots are a bounded sample
    of different vectors; every vector is indexed.
    """
    good, asked = usable(vectors), usable(queries)
    sample = good.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(4 * PIVOTS).toPandas()
    schema = "query_id long, vec_id long, score double"
    width = int(sample["embedding"].map(len).mode().iloc[0]) if len(sample) else 0
    distinct = {tuple(v): v for v in sample["embedding"] if len(v) == width}
    pivots = np.array(list(distinct.values())[:PIVOTS]).reshape(min(len(distinct), PIVOTS), width)
    good, asked = (t.where(F.size("embedding") == width) for t in (good, asked))
    blocks, parts = 1 + good.count() // _BLOCK, 1 + asked.count() // _QUERIES

    def dealt(table: DataFrame, own: int, others: int, names: list[str]) -> DataFrame:
        """Each row in its own block, once for every block of the other table."""
        return table.select("vec_id", "embedding",
                            F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(names[0]),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1]))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("vec_id")
        return search_block(block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy()),
                            asking["vec_id"].to_numpy(), np.stack(asking["embedding"].to_numpy()),
                            pivots, k)

    found = (dealt(good, blocks, parts, ["block", "part"]).groupBy("block", "part")
             .cogroup(dealt(asked, parts, blocks, ["part", "block"]).groupBy("block", "part"))
             .applyInPandas(search, schema))
    # Each block sends at most k rows for a query.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))),
                   1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id",
                    (-F.col("one.far")).alias("score")))
