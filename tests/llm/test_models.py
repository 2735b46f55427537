"""Toxicity, language and text scores on small made-up texts, with held-out accuracy."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerframe.llm.char_models import CharModels
from ledgerframe.llm.language_id import fit_languages, language_of
from ledgerframe.llm.suffix_tree import score_texts
from ledgerframe.llm.toxicity import fit_toxicity, toxicity_of
from ledgerframe.llm.words import words

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su"], "bb": ["schl", "ung", "er", "ge", "wi"]}
INSULTS = ["blockhead", "numbskull", "dimwit"]
ODD = [(9001, None), (9002, ""), (9003, "12 -- !"), (9004, "ka " * 60_000)]


def sentence(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_probabilities_of_all_words_sum_to_at_most_one():
    w = words([b"ab", b"ba", b"abb"])
    model = CharModels(w, np.array([[3.0, 0], [1, 2], [0, 1]]), order=3)
    every = words([" ".join(a + b + c for a in "ab" for b in ["", *"ab"] for c in ["", *"ab"]).encode()])
    different = np.unique(every.key, return_index=True)[1]
    total = np.exp(model.log_likelihoods(every, different)).sum(axis=0)
    assert (total <= 1 + 1e-6).all()


def test_toxicity_of_texts_not_seen(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        text, toxic = sentence(rng, rng.choice(["aa", "bb"])).split(), i % 4 == 0
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), int(toxic), "x"))
    docs = spark.createDataFrame([r[:2] + ("y",) for r in rows] + [o + ("y",) for o in ODD],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None), (5, 7)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(docs.where("doc_id < 400"), labels)
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity_of(model)("text")).collect()}
    held_out = [(got[r[0]] >= 0.7) == r[2] for r in rows if r[0] >= 400]
    assert np.mean(held_out) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and all(got[o[0]] < 0.7 for o in ODD)
    without = toxicity_of(fit_toxicity(docs, labels.limit(0)))
    assert docs.select(without("text").alias("s")).where("s >= 0.7").count() == 0


def test_labels_of_other_documents_change_nothing(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, sentence(rng, "aa") + " slur" * (i % 2)) for i in range(120)], "doc_id long, text string")
    labels = [(i, i % 2) for i in range(120)]
    scores = []
    for more in ([], [(i, 1) for i in range(1000, 9000)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels + more, "doc_id long, toxic int"), per_class=30)
        scores.append(docs.select(toxicity_of(model)("text")).collect())
    assert scores[0] == scores[1]


def test_signs_that_are_no_letters_have_no_language(spark):
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, sentence(rng, "aa"), "xx") for i in range(60)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([("\u00bd \u00b2 \u32bf 12 _",), ("\u00aa",)], "text string")
    assert [r[0].lang for r in odd.select(language_of(fit_languages(docs))("text")).collect()] == ["und", "xx"]


def test_language_of_texts_not_seen(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, 12), lang) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    found = language_of(fit_languages(docs.where("doc_id < 200")))
    got = {r[0]: r[1] for r in docs.select("doc_id", found("text")).collect()}
    assert np.mean([got[i]["lang"] == lang for i, _, lang in rows if i >= 200]) > 0.97
    assert [(got[i]["lang"], got[i]["score"]) for i in (9001, 9002, 9003)] == [("und", 0.0)] * 3
    assert got[9004]["lang"] == "aa" and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_of(fit_languages(docs.limit(0)))
    assert {r[0]["lang"] for r in docs.select(nothing("text")).collect()} == {"und"}


def test_scores_of_texts(spark):
    rng = random.Random(6)
    texts = [(i, sentence(rng, "aa", 40).replace("ka", "Ka"), i % 5 != 0) for i in range(150)]
    # The same letters in any order, which the model must find less likely.
    texts += [(i + 500, "".join(rng.sample(t, len(t))), False) for i, t, use in texts if not use]
    texts += [(i, t, True) for i, t in ODD[:3]] + [(9010, "qqq zzz", False), (9011, "É é x", None)]
    docs = spark.createDataFrame([t + (1, "x") for t in texts], "doc_id long, text string, use boolean, n int, line string")
    got = {r.doc_id: r for r in score_texts(docs, "use").collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for i, t, _ in texts}
    count = Counter(w for i, _, use in texts if use for w in tokens[i])
    total = sum(count.values())
    for i, some in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in some)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(some), sum(w in count for w in some), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    held_out = [i for i, _, use in texts[:150] if not use]
    assert all(got[i].score / got[i].n_tokens > got[i + 500].score / got[i + 500].n_tokens for i in held_out)
    assert score_texts(docs.limit(0), "use").count() == 0


def test_words_are_scored_by_the_words_before_them(spark):
    rng = random.Random(8)
    word = [f"w{i}" for i in range(40)]
    passage = rng.sample(word, 12)
    # Words in any order, some of them with a passage that stands inside other lines.
    texts = [rng.choices(word, k=20) + (passage if i % 4 == 0 else []) + rng.choices(word, k=9) for i in range(200)]
    shuffled = passage[::-1]
    new = rng.choices(word, k=8)
    rows = [(i, " ".join(t), True) for i, t in enumerate(texts)] + [
        (1000, " ".join(new + passage + new), False), (1001, " ".join(new + shuffled + new), False),
        (1002, "", False), (1002, " ".join(passage), False), (None, "w1", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean")
    found = score_texts(docs, "use").collect()
    got = {r.doc_id: r for r in found}
    # Eleven words follow one that leads to them in most cases: more than a power of ten for each.
    assert got[1000].score > got[1001].score + 10
    assert math.isclose(got[1000].base_score, got[1001].base_score, rel_tol=1e-9)
    # Each row is scored by itself, also where ids repeat or are missing.
    assert len(found) == len(rows) and sorted(r.n_tokens for r in found if r.doc_id == 1002) == [1, 13]
    assert (got[1000].n_tokens, got[None].n_tokens) == (29, 2)
