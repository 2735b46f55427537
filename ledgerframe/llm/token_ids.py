"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

A tokenizer works on each stretch of text between blanks by itself, and the same stretches come
back all the time. So texts are cut where the tokenizer cuts in any case, and each different
stretch is encoded once and then remembered. Texts in which such a cut could matter, and
tokenizers of another build, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np

_BLANKS = r" \t\n\r\f\v"
# White space other than that of ASCII, and the separators that not every library counts as such.
_OTHER = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
# Letters and digits up to a blank or an ASCII sign; else everything up to the next blank.
_WORD = rf"[^\W_]++(?![^{_BLANKS}!-/:-@\[-`{{-~])"
# With the one blank that byte-level tokenizers keep before a word, and the other blanks.
BLANK_LED = re.compile(rf" ?{_WORD}| ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
BLANK_FREE = re.compile(rf"{_WORD}|[^{_BLANKS}]+")
# New stretches that are encoded as one text.
TOGETHER = 200


def plain(text: str) -> bool:
    """Whether :data:`BLANK_LED` cuts ``text`` only where a byte-level tokenizer does."""
    return not _OTHER.search(text)


class Encoder:
    """Encodes texts with a file of the tokenizers library, without adding special tokens."""

    def __init__(self, path: str, remember: int = 800_000):
        """``remember``: number of stretches kept in memory. Of more, the half met first stays, which
        holds the frequent ones."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in parts["added_tokens"]]
        before, normal = parts["pre_tokenizer"] or {}, parts["normalizer"] or {}
        steps = before.get("pretokenizers", [{}])
        self.cut = None
        if before.get("type") == "ByteLevel" and before["use_regex"] and not (
                before["add_prefix_space"] or normal):
            self.cut = BLANK_LED
        elif (steps[0].get("behavior") == "Removed" and steps[0].get("invert")
              and r"[^\s" in steps[0]["pattern"].get("Regex", "")):
            self.cut = BLANK_FREE
        self.lower = any(n["type"] == "Lowercase" for n in normal.get("normalizers", []))
        # Byte-level tokenizers cut at a line feed and give it an id of its own, so stretches can share a text.
        self.feed = None
        if self.cut is BLANK_LED and not (parts["truncation"] or parts["padding"]) and not any(
                "\n" in s for s in self.special):
            feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
            self.feed = feed[0] if len(feed) == 1 else None
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _learn(self, stretches: list[str]) -> None:
        """Remember the ids of new stretches. Many in one text take the library less time than as many texts."""
        alone = [s for s in stretches if self.feed is None or "\n" in s]
        self.known.update(zip(alone, self._encode(alone)))
        others = [] if self.feed is None else [s for s in stretches if "\n" not in s]
        groups = [others[lo:lo + TOGETHER] for lo in range(0, len(others), TOGETHER)]
        for some, ids in zip(groups, self._encode(["\n".join(g) for g in groups])):
            ends = (np.flatnonzero(np.frombuffer(ids, np.uint32) == self.feed) * 4).tolist()
            self.known.update(zip(some, [ids[a:b] for a, b in zip([0, *[e + 4 for e in ends]], [*ends, len(ids)])]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _stretches(self, text: str) -> list[str] | None:
        if self.cut is None or any(s in text for s in self.special) or (
                self.cut is BLANK_LED and not plain(text)):
            return None
        return self.cut.findall(text.lower() if self.lower and text.isascii() else text)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; a missing text has none."""
        texts = [t if isinstance(t, str) else "" for t in texts]
        parts = [self._stretches(t) for t in texts]
        if len(self.known) > self.remember:
            self.known = dict(islice(self.known.items(), self.remember // 2))
        found = [None if some is None else list(map(self.known.get, some)) for some in parts]
        # Most stretches are known; only the places of the others are looked at again.
        late = [(ids, some, [i for i, x in enumerate(ids) if x is None])
                for ids, some in zip(found, parts) if ids is not None and None in ids]
        self._learn(list({some[i] for _, some, places in late for i in places}))
        for ids, some, places in late:
            for i in places:
                ids[i] = self.known[some[i]]
        return [self._encode([text])[0] if ids is None else b"".join(ids) for text, ids in zip(texts, found)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, which a Python worker keeps for all its tasks."""
    return Encoder(path)
