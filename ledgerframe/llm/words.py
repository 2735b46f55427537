"""Whole texts as flat numpy arrays of words.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Texts are joined into one buffer, so that finding and hashing the words of thousands of
texts takes a few array operations. Texts are never cut: a slice holds whole texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

U64 = np.uint64
_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
# Random, but the same in every process: a value for each byte, and an odd base with its inverse.
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of some texts: ``text`` is the index of the text that a word stands in."""

    buffer: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> U64(32))


def chain(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Keys of sequences, from the keys of all but their last parts and those parts' keys."""
    return mix(first * U64(0x2545F4914F6CDD1D) + then)


def slices(sizes: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold ``most`` bytes together, or a single longer text."""
    lo, total = 0, 0
    for i, size in enumerate(sizes):
        if i > lo and total + size > most:
            yield lo, i
            lo, total = i, 0
        total += size
    if lo < len(sizes):
        yield lo, len(sizes)


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes with A to Z in lower case; a missing text is empty."""
    return [t.encode("utf-8", "replace").lower() if isinstance(t, str) else b"" for t in texts]


def words(texts: list[bytes]) -> Words:
    """Every word of ``texts`` in order, with a 64-bit key that depends on its bytes alone."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = _BREAK[buffer]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    power = np.full(len(buffer) + 1, _BASE, U64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(buffer) + 1, U64)
    np.cumsum(_BYTE[buffer] * power[:-1], out=total[1:])
    power[1:] = _INVERSE
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    return Words(buffer, np.searchsorted(ends, start, "right"), start, end,
                 mix((total[end] - total[start]) * power[start]))


def word_slices(texts) -> Iterator[tuple[int, int, Words]]:
    """The words of all texts, slice by slice: first text, end of the slice, words."""
    data = encoded(texts)
    for lo, hi in slices(np.fromiter(map(len, data), np.int64, len(data))):
        yield lo, hi, words(data[lo:hi])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first row of each different key, and for each row the index of its key."""
    import pandas as pd

    code, _ = pd.factorize(keys)
    first = np.full(code.max(initial=-1) + 1, len(keys), np.int64)
    np.minimum.at(first, code, np.arange(len(keys)))
    return first, code


def spell(w: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the words ``which``, each word between two zeros.

    Returns the symbols, each symbol's place in its word (0: the zero before it) and the index of
    its word in ``which``.
    """
    start, size = w.start[which], w.end[which] - w.start[which] + 2
    owner = np.repeat(np.arange(len(which)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    inner = (place > 0) & (place < size[owner] - 1)
    symbol = np.zeros(len(owner), U64)
    symbol[inner] = w.buffer[(start[owner] + place - 1)[inner]]
    return symbol, place, owner


def gram_keys(symbol: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Keys of the 1, 2, ... ``longest`` symbols that end at each place, newest symbol first.

    A key whose symbols would begin before the word holds no meaning; callers look at the place.
    """
    key = mix(symbol + U64(1))
    yield key
    for n in range(1, longest):
        key = chain(key, np.concatenate([np.zeros(n, U64), symbol[:-n] + U64(1)])[:len(symbol)])
        yield key


def look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in the sorted ``table``, or ``len(table)`` where it is absent."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, len(table))
