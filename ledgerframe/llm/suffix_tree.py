"""Scores of texts by a probabilistic suffix tree over their words.

The tree keeps contexts, which are one or more preceding words: each only if its next words are
distributed differently from those of the context without its oldest word. Every word of a text is
predicted by the longest context that the tree holds, smoothed by the shorter ones; the end of a
text is predicted like a word. So known passages become likely wherever they stand, and the same
words in another order do not.

An occurrence never counts for itself: each sequence gives up one of its occurrences to the shorter
context. So sequences that occur once need not be kept, and texts that taught the tree can be
compared with others.

Words never seen in learning are spelled from their beginning by a second tree, over letters, which
every different word teaches once.

Smoothing multiplies the chances of shorter contexts by factors that belong to single sequences of
words. So the score of a text is a sum over its sequences, and the tree is a table of their
values. The frequent ones go to every executor; there can be only so many of them. All others are
joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerframe.llm.words import (
    Words,
    chain,
    distinct,
    gram_keys,
    look_up,
    mix,
    spell,
    word_slices,
    words,
)
from ledgerframe.session import materialize

# Preceding words in the longest context, and what a context must save in all, in powers of ten.
WORDS = 2
SAVING = 2.0
# Letters in the longest context for spelling.
DEPTH = 6
# A context of letters is a candidate if it holds at least this share of all symbols, so that there
# are at most DEPTH / SHARE of them; it stays if it saves this many nats in all.
SHARE = 5e-6
GAIN = 20.0
SMOOTH = 2.0
# Sequences with at least this share of all tokens are sent to the executors: 4 million at most.
FREQUENT = (WORDS + 1) / 4_000_000
# What each seen word gives up of its count, for words that are spelled.
DISCOUNT = 0.75
# Stands for the end of a text among the keys of words.
END = 1
# Tokens whose sequences are counted together before they are sent on.
TOGETHER = 4_000_000
# Words that are spelled together, since most sequences of letters come back all the time.
WORDS_TOGETHER = 200_000


def _spelled(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    w = words(table["word"].tolist())
    return *spell(w, np.arange(len(w.start))), w


def _tokens(w: Words, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words of each text and then its end, their texts and their places there."""
    size = np.bincount(w.text, minlength=texts) + 1
    last = np.cumsum(size) - 1
    key = np.insert(w.key, last - np.arange(texts), np.uint64(END))
    return key, np.repeat(np.arange(texts), size), np.arange(len(key)) - np.repeat(last + 1 - size, size)


def _longer(key: np.ndarray) -> np.ndarray:
    """Keys of sequences with one more word before, from those that end at each place."""
    return np.concatenate([key[:1], chain(key[1:], key[:-1])])


def _vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Different words of texts, and how often the texts to learn from have them."""
    for batch in batches:
        learn = batch["learn"].to_numpy(bool)
        key, word, n = [np.zeros(0, np.uint64)], [], [np.zeros(0)]
        for lo, hi, w in word_slices(batch["text"].tolist()):
            first, code = distinct(w.key)
            data = w.buffer.tobytes()
            key.append(w.key[first])
            word += [data[a:b] for a, b in zip(w.start[first].tolist(), w.end[first].tolist())]
            n.append(np.bincount(code, learn[lo:hi][w.text], len(first)))
        # Most words come back in every slice of the texts.
        key = np.concatenate(key)
        first, code = distinct(key)
        yield pd.DataFrame({"key": key[first].view(np.int64), "word": [word[i] for i in first.tolist()],
                            "n": np.bincount(code, np.concatenate(n), len(first)).astype(np.int64)})


class Sieve:
    """Tells most keys outside a table from those in it, in 16 MB for any number of keys.

    It lets every key of the table pass. The larger the table, the more others pass too.
    """

    def __init__(self, table: DataFrame):
        rows = (table.groupBy(F.expr("shiftrightunsigned(key, 43)").alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(key, 37) & 63 as int)))").alias("bits"))
                .toArrow())
        self.bits = np.zeros(2**21, np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def passes(self, key: np.ndarray) -> np.ndarray:
        bit = (key >> np.uint64(37)) & np.uint64(63)
        return (self.bits[key >> np.uint64(43)] >> bit & np.uint64(1)).astype(bool)


@F.pandas_udf(LongType())
def _sequence(shorter: pd.Series, context: pd.Series) -> pd.Series:
    return pd.Series(chain(shorter.to_numpy(np.int64).view(np.uint64),
                           context.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def _repeated(texts: DataFrame, known: DataFrame, depth: int) -> DataFrame:
    """Sequences of ``depth`` words and a next one that ``texts`` hold more than once.

    ``known`` has the keys of the repeated sequences that are one word shorter. A sequence is made
    of two of them: its context, and itself without its oldest word.
    """
    sieve = Sieve(known)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            context, shorter = (np.concatenate(x) for x in zip(*held))
            first, code = distinct(chain(shorter, context))
            return pd.DataFrame({"context": context[first].view(np.int64),
                                 "shorter": shorter[first].view(np.int64),
                                 "n": np.bincount(code, minlength=len(first)).astype(np.int64)})

        held, size = [], 0
        for batch in batches:
            for lo, hi, w in word_slices(batch["text"].tolist()):
                key, _, place = _tokens(w, hi - lo)
                for _ in range(depth - 1):
                    key = _longer(key)
                passes = sieve.passes(key)
                at = np.flatnonzero(passes[1:] & passes[:-1] & (place[1:] >= depth))
                held.append((key[at], key[at + 1]))
                size += len(at)
                if size > TOGETHER:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (texts.select("text").mapInPandas(pairs, "context long, shorter long, n long")
            .groupBy("context", "shorter").agg(F.sum("n").alias("n")).where("n > 1")
            .withColumn("key", _sequence("shorter", "context")))


def _contexts(texts: DataFrame, words: DataFrame) -> Iterator[DataFrame]:
    """Values (key, n, tree) of the sequences in contexts that the tree keeps, and of the contexts.

    ``words``: key, n and chance (log10) of single words and the end.
    """
    known = words.where("n > 1")
    for depth in range(1, WORDS + 1):
        found = materialize(
            _repeated(texts, known, depth)
            .join(known.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
            .join(known.select(F.col("key").alias("shorter"), F.col("chance").alias("less")), "shorter")
            .select("key", "context", "n", "total", "less"), "sequences")
        # All other next words occurred once.
        kinds = found.groupBy("context").agg(
            (F.any_value("total") - F.sum("n") + F.count("*")).alias("kinds"))
        left = F.col("kinds") / F.col("total")
        rated = found.join(kinds, "context").withColumn(
            "chance", F.log10((F.col("n") - 1) / F.col("total") + left * F.pow(F.lit(10.0), "less")))
        back = F.any_value(F.log10(left))
        saved = (F.sum(F.col("n") * (F.col("chance") - F.col("less")))
                 + (F.any_value("kinds") - F.count("*")) * back)
        kept = materialize(rated.groupBy("context").agg(saved.alias("saved"), back.alias("back"))
                           .where(F.col("saved") >= SAVING).select("context", "back"), "contexts")
        known = materialize(rated.join(kept, "context", "left").select(
            "key", "n", F.when(F.col("back").isNull(), F.col("less")).otherwise(F.col("chance")).alias("chance"),
            (F.col("chance") - F.col("less") - F.col("back")).alias("tree")), "known")
        yield known.where("tree is not null").select("key", "n", "tree")
        yield kept.select(F.col("context").alias("key"), F.lit(0).cast("long").alias("n"),
                          F.col("back").alias("tree"))


def _gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at least ``rows``, but for the last one."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each context with each next symbol."""
    for batch in _gathered(batches, WORDS_TOGETHER):
        symbol, place, owner, _ = _spelled(batch)
        weight = batch["n"].to_numpy()[owner]
        before = np.zeros(len(symbol), np.uint64)
        for depth, key in enumerate(gram_keys(symbol, DEPTH + 1)):
            at = np.flatnonzero(place >= max(depth, 1))
            first, code = distinct(key[at])
            shorter = np.zeros(len(first), np.uint64) if depth < 2 else older[at][first]
            yield pd.DataFrame({
                "depth": depth, "gram": key[at][first].view(np.int64),
                "context": before[at][first].view(np.int64), "parent": shorter.view(np.int64),
                "symbol": symbol[at][first].astype(np.int64),
                "n": np.bincount(code, weight[at], len(first)).astype(np.int64)})
            # The context without its oldest symbol is the one that the last round looked at.
            older = before
            before = np.concatenate([np.zeros(1, np.uint64), key[:-1]])


class Spelling:
    """Retained contexts of letters and their next symbols, in sorted arrays."""

    def __init__(self, grams: pd.DataFrame):
        """``grams``: depth, gram, context and n of the retained contexts."""
        self.levels = []
        for depth in range(DEPTH + 1):
            some = grams[grams["depth"] == depth]
            gram = some["gram"].to_numpy().view(np.uint64)
            order = np.argsort(gram)
            context, code = np.unique(some["context"].to_numpy().view(np.uint64), return_inverse=True)
            self.levels.append((gram[order], np.append(some["n"].to_numpy()[order], 0), context,
                                np.append(np.bincount(code, some["n"], len(context)), -1)))

    def log10(self, table: pd.DataFrame) -> np.ndarray:
        """log10 of the probability of each word of ``table``, its end included."""
        symbol, place, owner, _ = _spelled(table)
        chance = np.full(len(symbol), 1 / 256)
        before = np.zeros(len(symbol), np.uint64)
        for depth, key in enumerate(gram_keys(symbol, DEPTH + 1)):
            gram, n, context, total = self.levels[depth]
            at = np.flatnonzero(place >= max(depth, 1))
            mass = total[look_up(context, before[at])]
            known = mass >= 0
            at, mass = at[known], mass[known]
            chance[at] = (n[look_up(gram, key[at])] + SMOOTH * chance[at]) / (mass + SMOOTH)
            before = np.concatenate([np.zeros(1, np.uint64), key[:-1]])
        chance[place == 0] = 1
        return np.bincount(owner, np.log10(chance), len(table))


def grow(vocabulary: DataFrame) -> Spelling:
    """Learn spelling from words and their counts n."""
    learned = vocabulary.where("n > 0")
    # Each word has its letters and an end.
    least = (learned.agg(F.sum(F.col("n") * (F.octet_length("word") + 1))).first()[0] or 0) * SHARE
    grams = (learned.select("word", "n")
             .mapInPandas(_grams, "depth int, gram long, context long, parent long, symbol long, n long")
             .groupBy("depth", "gram", "context", "parent", "symbol").agg(F.sum("n").alias("n")))
    frequent = grams.groupBy("depth", "context").agg(F.sum("n").alias("total")).where(
        (F.col("total") >= least) | (F.col("depth") == 0))
    # Few of all contexts are frequent, so only they are stored.
    seen = materialize(grams.join(frequent, ["depth", "context"]), "grams")
    # What the longer context saves over the shorter one: its count times the divergence.
    above = seen.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("parent"), "symbol",
                        (F.col("n") / F.col("total")).alias("expected"))
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected")))
    kept = (seen.join(above, ["depth", "parent", "symbol"]).groupBy("depth", "context")
            .agg(gain.alias("gain")).where(F.col("gain") >= GAIN).select("depth", "context"))
    root = seen.where("depth = 0").select("depth", "context").distinct()
    # At most DEPTH / SHARE contexts with no more than 256 symbols each, and far fewer in any language.
    return Spelling(seen.join(kept.unionByName(root), ["depth", "context"])
                      .select("depth", "gram", "context", "n").toArrow().to_pandas())


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text and the boolean column named by ``learn``).

    The model and the counts come from the rows where ``learn`` is true. Returns doc_id, n_tokens
    (words and one end), n_known (tokens seen in learning), train_tokens, base_score (log10
    probability by token counts with one added) and score (log10 probability by the suffix tree). A
    missing text counts as empty: only its end is scored. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = materialize(texts.select("text", "learn")
                          .mapInPandas(_vocabulary, "key long, word binary, n long")
                          .groupBy("key", "word").agg(F.sum("n").alias("n")), "vocabulary")
    ends = texts.where("learn").count()
    known, seen = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, kinds = seen + ends, known + (ends > 0)
    stop = (ends + 1) / (total + 2)
    new = float(np.log10((1 - stop) * (DISCOUNT * known / seen if seen else 1)))
    spelling = grow(counted.select("word", F.least("n", F.lit(1)).alias("n")))

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A very long word's chance is too small for a double, so it stays in logs.
            yield pd.DataFrame({"key": batch["key"], "n": 0, "chance": spelling.log10(batch) + new})

    own = F.log10((F.col("n") - DISCOUNT) * (1 - stop) / max(seen, 1))
    end = docs.sparkSession.range(1).select(F.lit(END).cast("long").alias("key"), F.lit(ends).cast("long").alias("n"),
                                            F.lit(float(np.log10(stop))).alias("chance"))
    words = materialize(
        counted.where("n > 0").select("key", "n", own.alias("chance")).unionByName(end).unionByName(
            counted.where("n = 0").select("key", "word").mapInPandas(spelled, "key long, n long, chance double")),
        "words")
    base = F.log10((F.col("n") + 1) / (total + kinds + 1))
    values = words.select("key", "n", (F.col("n") > 0).cast("int").alias("known"), base.alias("base"),
                          F.col("chance").alias("tree"))
    longer = [part.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "tree")
              for part in _contexts(texts.where("learn"), words)]
    for part in longer:
        values = values.unionByName(part)
    values = materialize(values.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "known", "base", "tree")]),
                         "values")
    top = (values.where((F.col("n") >= max(1, total * FREQUENT)) | (F.col("key") == END)).toArrow().to_pandas()
           .assign(key=lambda t: t["key"].to_numpy().view(np.uint64)).sort_values("key"))
    keys = top["key"].to_numpy()
    value = np.vstack([top[["known", "base", "tree"]].to_numpy(float), [0, 0, 0]])
    sieve = Sieve(values.where("base = 0"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each text, sums over its frequent sequences and a list of the others."""
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for lo, hi, w in word_slices(batch["text"].tolist()):
                key, text, place = _tokens(w, hi - lo)
                sums, rare, owner = np.zeros((3, hi - lo)), [], []
                for depth in range(WORDS + 1):
                    use = np.flatnonzero((place >= depth) & sieve.passes(key)) if depth else np.arange(len(key))
                    first, code = distinct(key[use])
                    at = look_up(keys, key[use][first])[code]
                    sums += [np.bincount(text[use], column[at], hi - lo) for column in value.T]
                    late = use[at == len(keys)]
                    rare.append(key[late])
                    owner.append(text[late])
                    key = _longer(key)
                owner = np.concatenate(owner)
                order = np.argsort(owner, kind="stable")
                yield pd.DataFrame({
                    "doc_id": ids[lo:hi], "n_tokens": np.bincount(text, minlength=hi - lo),
                    "known": sums[0].astype(np.int64), "base": sums[1], "tree": sums[2],
                    "rare": np.split(np.concatenate(rare)[order].view(np.int64),
                                     np.searchsorted(owner[order], np.arange(1, hi - lo)))})

    parts = texts.select("doc_id", "text").mapInPandas(
        split, "doc_id long, n_tokens long, known long, base double, tree double, rare array<long>")
    # Texts are told apart by a number of their own, since ids may repeat. The first row of a text has its id
    # and sums, so that the texts are read only once.
    rows = (parts.withColumn("text_no", F.monotonically_increasing_id())
            .select("*", F.posexplode_outer("rare").alias("at", "key")).drop("rare"))
    sums = [F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).alias(c)
            for c in ("doc_id", "n_tokens", "known", "base", "tree")]
    more = values.select("key", *[F.col(c).alias(f"rare_{c}") for c in ("known", "base", "tree")])

    def both(name: str) -> Column:
        return F.sum(name) + F.coalesce(F.sum(f"rare_{name}"), F.lit(0))

    return (rows.select("text_no", "key", *sums).join(more, "key", "left").groupBy("text_no")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), both("known").alias("n_known"),
                 F.lit(total).cast("long").alias("train_tokens"), both("base").alias("base_score"),
                 both("tree").alias("score")).drop("text_no"))
