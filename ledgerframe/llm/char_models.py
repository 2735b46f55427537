"""Interpolated Kneser-Ney models of the symbols within words, for several classes at once.

Symbols are UTF-8 bytes; a word stands between two boundary symbols and contexts never reach
beyond it, so a text's log-likelihood is the sum over its words and each different word needs to
be scored only once. Counts are kept in sorted arrays of n-gram hashes, one column per class.
"""

from __future__ import annotations

import numpy as np

from ledgerframe.llm.words import Words, gram_keys, look_up, spell


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and their summed weights per class."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
    return keys[first], (np.add.reduceat(weights[order], first, axis=0) if len(keys)
                         else np.zeros((0, weights.shape[1])))


class CharModels:
    """One model per class over n-grams of up to ``order`` symbols.

    ``shared``: orders below the highest take their continuation counts from all classes
    together, so an n-gram that is rare in one class falls back on the same estimate in each, and
    only what a class really says differently separates the classes.
    """

    def __init__(self, w: Words, counts: np.ndarray, order: int = 5, shared: bool = False,
                 discount: float = 0.75):
        """``counts``: how often each of the (different) words ``w`` occurs in each class."""
        symbol, place, owner = spell(w, np.arange(len(w.start)))
        grams = list(gram_keys(symbol, order))
        self.order, self.classes = order, counts.shape[1]
        self.tables = []
        for n in range(1, order + 1):
            full = place >= (max(n - 1, 1) if n == order else 1)
            key, context = grams[n - 1], np.concatenate([np.zeros(1, np.uint64), grams[n - 2][:-1]])
            # An n-gram at the start of a word has no longer one, so its own occurrences count.
            own = full & ((place == n - 1) | (n == order)) & (place >= n - 1)
            keys, weights, contexts = [key[own]], [counts[owner[own]]], [context[own]]
            if n < order:
                longer = np.flatnonzero(place >= max(n, 1))
                wide, seen = _sums(grams[n][longer], counts[owner[longer]])
                at = np.zeros(len(wide), np.int64)
                at[look_up(wide, grams[n][longer])] = longer
                keys.append(key[at])
                weights.append((seen > 0).astype(float))
                contexts.append(context[at])
            keys, weights, contexts = map(np.concatenate, (keys, weights, contexts))
            if n == 1:
                contexts = np.zeros(len(keys), np.uint64)
            grouped, total = _sums(keys, weights)
            back = np.zeros(len(grouped), np.uint64)
            back[look_up(grouped, keys)] = contexts
            if shared and n < order:
                total = np.repeat(total.sum(axis=1, keepdims=True), self.classes, axis=1)
            histories, mass = _sums(back, total)
            _, given_up = _sums(back, np.minimum(total, discount))
            mass_or_1 = np.maximum(mass, 1e-9)
            left = np.where(mass > 0, given_up / mass_or_1, 1.0)
            part = np.maximum(total - discount, 0) / mass_or_1[look_up(histories, back)]
            self.tables.append((grouped, np.vstack([part, np.zeros(self.classes)]).astype("f4"),
                                histories, np.vstack([left, np.ones(self.classes)]).astype("f4")))

    def log_likelihoods(self, w: Words, which: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each of the words ``which`` in each class."""
        symbol, place, owner = spell(w, which)
        chance = np.full((len(symbol), self.classes), 1 / 257)
        before = np.zeros(len(symbol), np.uint64)
        for n, (key, (grams, part, histories, left)) in enumerate(
                zip(gram_keys(symbol, self.order), self.tables), 1):
            at = np.flatnonzero(place >= max(n - 1, 1))
            chance[at] = (part[look_up(grams, key[at])]
                          + left[look_up(histories, before[at])] * chance[at])
            before = np.concatenate([np.zeros(1, np.uint64), key[:-1]])
        chance[place == 0] = 1
        first = np.flatnonzero(place == 0)
        return np.add.reduceat(np.log(chance), first, axis=0) if len(first) else np.zeros(
            (0, self.classes))
