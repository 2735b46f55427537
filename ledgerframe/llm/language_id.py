"""Language of texts from one Kneser-Ney character model per language.

The language whose model needs the fewest nats per symbol wins. The same figure tells whether the
text looks like that language at all: it is accepted up to the value that nearly all texts of the
language stay below, which is read from texts that the models have not seen.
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

ORDER = 5
UNKNOWN = "und"


class LanguageModel:
    """Character models of several languages."""

    def __init__(self, texts: list[str], langs: list[str], keep: float = 0.995):
        """``keep``: share of a language's texts that the limit for acceptance lets through."""
        self.langs = sorted(set(langs))
        code_of = {lang: i for i, lang in enumerate(self.langs)}
        lang = np.array([code_of[x] for x in langs], np.int64)
        learn = np.arange(len(lang)) % 5 != 4
        w = words(encoded([t.lower() for t, use in zip(texts, learn) if use]))
        first, code = distinct(w.key)
        counts = np.zeros((len(first), len(self.langs)))
        np.add.at(counts, (code, lang[learn][w.text]), 1)
        self.limits = np.full(len(self.langs), np.inf)
        self.models = CharModels(Words(w.buffer, w.text[first], w.start[first], w.end[first],
                                       w.key[first]), counts, ORDER)
        entropy, _ = self._entropies([t for t, use in zip(texts, learn) if not use])
        for i in range(len(self.langs)):
            own = entropy[lang[~learn] == i, i]
            if len(own) >= 20:
                self.limits[i] = np.quantile(own, keep) * 1.1

    def _entropies(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol in each language, and the number of symbols."""
        out, size = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        for lo, hi, w in word_slices([t.lower() if isinstance(t, str) else "" for t in texts]):
            first, code = distinct(w.key)
            likely = self.models.log_likelihoods(w, first)
            size[lo:hi] = np.bincount(w.text, w.end - w.start + 1, hi - lo)
            for i in range(len(self.langs)):
                out[lo:hi, i] = -np.bincount(w.text, likely[code, i], hi - lo)
        return out / np.maximum(size, 1)[:, None], size

    def identify(self, texts) -> pd.DataFrame:
        """lang, score and accepted of each text.

        ``score`` is the winner's share of the evidence, of which a text carries no more than 40
        symbols' worth. A missing text and one without a letter are ``und`` with score 0.
        """
        blank = np.array([not isinstance(t, str) or not any(map(str.isalpha, t)) for t in texts], bool)
        if not self.langs:
            blank[:] = True
            return pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(blank)),
                                 "accepted": ~blank})
        entropy, size = self._entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1, initial=np.inf)
        share = np.exp(-(entropy - least[:, None]) * np.minimum(size, 40)[:, None])
        return pd.DataFrame({
            "lang": np.where(blank, UNKNOWN, np.array(self.langs, object)[best]),
            "score": np.where(blank, 0.0, 1 / np.maximum(share.sum(axis=1), 1)),
            "accepted": ~blank & (least <= self.limits[best])})


def fit_languages(docs: DataFrame, per_language: int = 1000, longest: int = 20_000) -> LanguageModel:
    """Fit on a bounded sample: about ``per_language`` texts of each value of ``lang``.

    ``docs`` has doc_id, text and lang; rows without a text or lang teach nothing, and texts
    longer than ``longest`` characters are not used as examples.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()
                        & (F.length("text") <= longest)).select("doc_id", "text", "lang")
    sample = (per_label(usable, "lang", "doc_id", per_language).toPandas()
              .sort_values(["doc_id", "lang", "text"]))
    return LanguageModel(list(sample["text"]), list(sample["lang"]))


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct of lang, score and accepted."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return model.identify(texts.tolist())

    return language.asNondeterministic()
