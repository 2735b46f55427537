"""Toxicity of texts from class-conditional Kneser-Ney models.

Two models, of toxic and of ordinary texts, give every word two log-likelihoods. Their lower
orders share one set of continuation counts, so an expression that is rare in both classes gets
nearly the same likelihood from each and says nothing. A text is judged by how far its words favour
the toxic model, per word of the text; a logistic curve fitted on texts that the models have not
seen turns this into a probability.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.char_models import CharModels
from ledgerframe.llm.samples import per_label
from ledgerframe.llm.words import Words, distinct, encoded, word_slices, words

ORDER = 4
# A word counts as evidence by what its log-likelihood ratio exceeds this many nats.
MARGIN = 3.0


class ToxicityModel:
    """The two models and the curve from evidence to probability."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        """Fit on ``texts`` with ``toxic`` 0 or 1; every fourth text of a class sets the curve."""
        toxic = np.asarray(toxic, np.int64)
        rank = np.zeros(len(toxic), np.int64)
        for value in (0, 1):
            rank[toxic == value] = np.arange((toxic == value).sum())
        apart = rank % 4 == 3
        learn = np.flatnonzero(~apart)
        w = words(encoded([_lower(texts[i]) for i in learn]))
        first, code = distinct(w.key)
        # A word counts once per text, so that what one text repeats does not look typical.
        code, text = np.unique(np.stack([code, w.text]), axis=1)
        counts = np.zeros((len(first), 2))
        np.add.at(counts, (code, toxic[learn][text]), 1)
        self.models = CharModels(Words(w.buffer, w.text[first], w.start[first], w.end[first],
                                       w.key[first]), counts, ORDER, shared=True, discount=1.5)
        self.curve = np.array([-4.0, 0.0, 0.0])
        known = toxic[apart]
        if 0 < known.sum() < len(known):
            self.curve = _logistic(self._features([texts[i] for i in np.flatnonzero(apart)]), known)

    def _features(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        for lo, hi, w in word_slices([_lower(t) for t in texts]):
            first, code = distinct(w.key)
            likely = self.models.log_likelihoods(w, first)
            ratio = (likely[:, 1] - likely[:, 0])[code]
            n = np.maximum(np.bincount(w.text, minlength=hi - lo), 1)
            excess = np.bincount(w.text, np.maximum(ratio - MARGIN, 0), hi - lo) / n
            out[lo:hi, 1] = np.log(excess + 0.003) + 4
            out[lo:hi, 2] = np.clip(np.bincount(w.text, ratio, hi - lo) / n, -3, 3)
        return out

    def scores(self, texts) -> np.ndarray:
        """Probability that each text is toxic; a missing or empty text is judged as one without
        any evidence."""
        return 1 / (1 + np.exp(-np.clip(self._features(texts) @ self.curve, -30, 30)))


def _lower(text) -> str:
    return text.lower() if isinstance(text, str) else ""


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Weights of a logistic regression in which both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * b * [0, 1, 1]
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        step = np.linalg.solve(bend, slope)
        b = b + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return b


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000,
                 longest: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of labelled texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other values are left out).
    About ``per_class`` texts of each class, none longer than ``longest`` characters, come to the
    driver; that bounds the model, which is sent to the executors. Without usable labels every
    text scores low.
    """
    # Labels of other documents do not even count towards the shares of the sample.
    known = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = F.broadcast(per_label(known, "toxic", "doc_id", per_class))  # bounded by per_class
    sample = (docs.select("doc_id", "text").join(chosen, "doc_id")
              .where(F.length("text") <= longest).select("doc_id", "text", "toxic").toPandas()
              .sort_values(["doc_id", "toxic"]).drop_duplicates("text"))
    return ToxicityModel(list(sample["text"]), sample["toxic"].to_numpy())


def toxicity_of(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity, a double from 0 to 1."""
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return toxicity.asNondeterministic()  # so that a filter on the result does not run it again
