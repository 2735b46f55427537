"""Passages of benchmark items in documents, also edited or paraphrased ones.

Sequences of four words that a document shares with an item are seeds. The passage around them is
aligned with every item that has one of them (Smith-Waterman over words), and the alignment's score
decides. Passages that are equal are aligned once, so copies cost little, and pairs with too few words
in common for the score are passed over. Case and punctuation do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.words import U64, Words, chain, slices, words
from ledgerframe.session import materialize

SEED = 4
MATCH, MISMATCH, GAP = 2, -1, -1
# The filter for seeds has this many bits, whatever the size of the benchmark.
_SLOTS = 1 << 26
_BLOCK = 32768
_SIGNS = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def _plain_words(texts) -> Iterator[tuple[int, int, Words]]:
    data = [t.lower().encode("utf-8", "replace").translate(_SIGNS) if isinstance(t, str) else b""
            for t in texts]
    for lo, hi in slices(np.fromiter(map(len, data), np.int64, len(data))):
        yield lo, hi, words(data[lo:hi])


def _seeds(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all seeds and the positions of their first words."""
    key = w.key
    if len(key) < SEED:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    out = key[:-SEED + 1]
    for j in range(1, SEED):
        out = chain(out, key[j:len(key) - SEED + 1 + j])
    at = np.flatnonzero(w.text[:-SEED + 1] == w.text[SEED - 1:])
    return out[at], at


def _short(keys: np.ndarray) -> bytes:
    return (keys >> U64(32)).astype("<u4").tobytes()


def _items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo, hi, w in _plain_words(batch["text"].tolist()):
            seed, at = _seeds(w)
            owner = w.text[at]
            yield pd.DataFrame({
                "item_id": batch["item_id"].to_numpy()[lo:hi],
                "item": [_short(w.key[w.text == i]) for i in range(hi - lo)],
                "seeds": [np.unique(seed[owner == i]).view(np.int64) for i in range(hi - lo)]})


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the end of its part of ``passage``."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def limit(item: np.ndarray, passage: np.ndarray) -> int:
    """What the alignment score cannot exceed: each word that the passage lacks costs something."""
    total = np.cumsum(np.where(np.isin(item, passage), MATCH, max(MISMATCH, GAP)))
    before = np.minimum.accumulate(np.append(0, total))[:-1]
    return int((total - before).max(initial=0))


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, long: int = 40) -> DataFrame:
    """doc_id, item_id, score, first_word and last_word of each benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``score`` is the alignment's share
    of a perfect copy of the item. An item is found from a score of ``least`` on, and also where
    ``long`` words of a longer item are copied. The best place in a document counts. Missing texts
    and items of fewer than four words find nothing, as do empty tables; rows that are repeated in
    the benchmark count once.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                        .where("text is not null").distinct()
                        .mapInPandas(_items, "item_id long, item binary, seeds array<long>"), "items")
    reach = items.agg(F.max(F.octet_length("item")) / 4).first()[0] or 0
    reach = int(reach * 1.25) + 8
    slot = F.pmod("seed", F.lit(_SLOTS)) + 1
    filled = (items.select(F.explode("seeds").alias("seed"))
              .groupBy(F.bitmap_bucket_number(slot).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros(_SLOTS // 8, np.uint8)  # at most 8 MB for any benchmark
    for block, some in filled:
        bits[(block - 1) * _BLOCK // 8:block * _BLOCK // 8] = np.frombuffer(some, np.uint8)

    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, out = batch["doc_id"].to_numpy(), []
            for lo, hi, w in _plain_words(batch["text"].tolist()):
                seed, at = _seeds(w)
                low = (seed & U64(_SLOTS - 1)).astype(np.int64)
                hit = np.flatnonzero(bits[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                seed, at = seed[hit], at[hit]
                size = np.bincount(w.text, minlength=hi - lo)
                begin = np.cumsum(size) - size
                apart = (np.diff(at) > reach) | (np.diff(w.text[at]) > 0)
                cuts = np.flatnonzero(apart) + 1
                for part in np.split(np.arange(len(at)), cuts) if len(at) else []:
                    doc = w.text[at[part[0]]]
                    first = max(at[part[0]] - reach, begin[doc])
                    last = min(at[part[-1]] + SEED + reach, begin[doc] + size[doc])
                    out.append((ids[lo + doc], first - begin[doc], _short(w.key[first:last]),
                                np.unique(seed[part]).view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "start", "passage", "seeds"])

    found = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .mapInPandas(regions, "doc_id long, start long, passage binary, "
                                              "seeds array<long>")
                        .withColumn("copy", F.md5("passage")), "passages")
    passages = materialize(found.select("copy", "passage", "seeds").dropDuplicates(["copy"]), "different")
    pairs = (passages.select("copy", F.explode("seeds").alias("seed"))
             .join(items.select("item_id", F.explode("seeds").alias("seed")), "seed")
             .select("copy", "item_id").distinct())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for copy, item_id, passage, item in batch.itertuples(index=False):
                a, b = np.frombuffer(item, "<u4"), np.frombuffer(passage, "<u4")
                enough = min(least * MATCH * len(a), MATCH * long)
                if limit(a, b) < enough:
                    continue
                best, end = align(a, b)
                if best >= enough:
                    _, back = align(a[::-1], b[:end][::-1])
                    out.append((copy, item_id, best / (MATCH * len(a)), end - back, end - 1))
            yield pd.DataFrame(out, columns=["copy", "item_id", "score", "first", "last"])

    aligned = (pairs.join(passages.drop("seeds"), "copy").join(items.drop("seeds"), "item_id")
               .select("copy", "item_id", "passage", "item")
               .mapInPandas(score, "copy string, item_id long, score double, first long, last long"))
    return (found.select("doc_id", "start", "copy").join(aligned, "copy").groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", (F.col("start") + F.col("first")).alias("first_word"),
                                (F.col("start") + F.col("last")).alias("last_word"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))
