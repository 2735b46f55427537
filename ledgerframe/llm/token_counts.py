"""Token counts of whole texts by merging many sequences at the same time.

For a count no ids are needed. All new pre-tokens of a batch lie in one flat numpy array of
symbols; in each step every pre-token merges its own lowest-ranked pair wherever it occurs, so a
batch is done after as many steps as its most merged pre-token needs. Very long ones merge the lowest
pair of each neighbourhood, which gives the same symbols in fewer steps. What survives is counted.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.llm.token_ids import BLANK_LED, plain

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level tokenizers split a text before merging: endings, words, numbers, signs, blanks.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
             rf"| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def _check_kind(parts: dict, path: str) -> None:
    """Refuse a tokenizer that changes or splits texts in another way, rather than count wrongly."""
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    expected = [parts.get("normalizer") is None, split.get("type") == "ByteLevel", not split.get("add_prefix_space"),
                split.get("use_regex", True), model.get("type", "BPE") == "BPE",
                not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                               "ignore_merges"))]
    if not all(expected):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


class TokenCounter:
    """Counts tokens as a byte-level BPE file of the tokenizers library gives them.

    Other kinds of tokenizer files are refused.
    """

    def __init__(self, path: str, remember: int = 800_000):
        """``remember``: number of stretches whose counts are kept before starting anew."""
        import regex

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        _check_kind(parts, path)
        vocabulary = parts["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.bytes = np.array([vocabulary.get(c, -1) for c in byte_symbols()], np.int64)
        # In bytes: each stands for one character here.
        self.longest = max(map(len, vocabulary))
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}
        self.remember = remember

    def merge(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols that are left of each (non-empty) pre-token."""
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        left = size.copy()
        symbol = self.bytes[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), size)
        while len(symbol) > 1:
            pair = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            fits = (self.pairs[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.where(fits, self.ranks[at], len(self.ranks))
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(np.append(rank, len(self.ranks)), first)
            run = np.repeat(lowest, np.diff(np.append(first, len(owner))))[:-1]
            if np.diff(np.append(first, len(owner))).max() > 2 * self.longest:
                run = self._lowest_around(rank, owner, first)
            can = fits & (rank == run)
            # A row of equal symbols merges from its beginning, so a later part has to wait for that.
            late = can & np.concatenate([[False], ~can[:-1] & fits[:-1] & (rank[:-1] == rank[1:])])
            if late.any():
                begins = can & ~np.concatenate([[False], can[:-1] & (rank[:-1] == rank[1:])])
                can &= ~late[np.maximum.accumulate(np.where(begins, np.arange(len(can)), 0))]
            here = np.flatnonzero(can)
            if not len(here):
                break
            # In a row of equal symbols, only every other pair can merge.
            start = np.concatenate([[True], np.diff(here) > 1])
            here = here[(np.arange(len(here)) - np.flatnonzero(start)[np.cumsum(start) - 1]) % 2 == 0]
            symbol[here] = self.merged[rank[here]]
            np.subtract.at(left, owner[here], 1)
            stay = np.ones(len(symbol), bool)
            stay[here + 1] = False
            # A pre-token that has nothing left to merge is finished.
            stay &= np.repeat(lowest < len(self.ranks), np.diff(np.append(first, len(owner))))
            symbol, owner = symbol[stay], owner[stay]
        return left

    def _lowest_around(self, rank: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each pair, the lowest rank in its pre-token as far away as the longest token reaches, or farther.

        Nothing beyond that can take part in a merge that changes the pair before its own turn comes. So
        a long pre-token merges in many places at once.
        """
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        start = np.flatnonzero(place % self.longest == 0)
        none = len(self.ranks)
        lowest = np.minimum.reduceat(np.append(rank, none), start)
        same = owner[start][1:] == owner[start][:-1]
        around = lowest.copy()
        around[1:] = np.minimum(around[1:], np.where(same, lowest[:-1], none))
        around[:-1] = np.minimum(around[:-1], np.where(same, lowest[1:], none))
        return np.repeat(around, np.diff(np.append(start, len(owner))))[:-1]

    def _learn(self, stretches: set[str]) -> None:
        new = list(stretches)
        tokens = [[p.encode("utf-8", "replace") for p in self.pre_token.findall(s)] for s in new]
        flat = list({p for some in tokens for p in some})
        count = dict(zip(flat, self.merge(flat).tolist())) if flat else {}
        for stretch, some in zip(new, tokens):
            self.known[stretch] = sum([count[p] for p in some])

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text; a missing text has none."""
        out = []
        for lo in range(0, len(texts), 500):
            parts, extra = [], []
            for text in texts[lo:lo + 500]:
                text, specials = text or "", 0
                if plain(text) and not any(s in text for s in self.special):
                    parts.append(BLANK_LED.findall(text))
                else:
                    between = self.at_special.split(text)
                    specials = len(between) - 1
                    parts.append([p for t in between for p in self.pre_token.findall(t)])
                extra.append(specials)
            if len(self.known) > self.remember:
                self.known.clear()
            new = set().union(*parts).difference(self.known)
            if new:
                self._learn(new)
            known = self.known
            out += [sum([known[p] for p in some]) + n for some, n in zip(parts, extra)]
        return out


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a file, which a Python worker keeps for all its tasks."""
    return TokenCounter(path)


def token_count(path: str) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens (long).

    ``path`` must lead to the same tokenizer file on every machine.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(path).counts(texts.tolist()), dtype="int64")

    return count.asNondeterministic()
