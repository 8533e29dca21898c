"""Hashes of words and word n-grams for whole blocks of texts at once, in numpy.

A word is a run of letters and digits, compared without regard to case; any
non-ASCII byte counts as part of a word. Texts of a block are joined into one
byte array, and a word's hash comes from prefix sums over that array, so no
Python object is made per word. Hashes depend on the text alone and agree on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BLOCK_CHARS = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """The words of a block: one hash each, and where each text's words begin and end."""

    hashes: np.ndarray
    bounds: np.ndarray  # text i holds hashes[bounds[i]:bounds[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of each word longer than that, and their positions."""
        at = np.flatnonzero(self.ends - self.starts > size)
        return _span_hash(self.sums, self.starts[at], self.starts[at] + size), at


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS,
           rows: int = 4096) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of at most ``rows`` texts and about ``limit`` characters.

    Each run comes with the index of its first text. Nulls become empty texts. A text longer than the limit is a block of its own.
    """
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and (size + len(text) > limit or len(run) == rows):
            yield first, run
            first, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """Powers of ``base``; the largest table made so far is kept for the next block."""
    if len(_TABLES.get(name, ())) < n:
        _TABLES[name] = _powers(base, n)
    return _TABLES[name]


def _span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _table("inverse", _UNBASE, len(sums))[starts])


def words(texts: Sequence[str]) -> Words:
    """Hash every word of a block of texts."""
    parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _table("power", _BASE, len(data))[: len(data)], out=sums[1:])
    return Words(_span_hash(sums, starts, ends), np.searchsorted(starts, offsets), starts, ends, sums)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's bounds among them.

    A text of fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    counts = found.counts()
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(found.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), n)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out = np.where(k < length, mix(out * _BASE + padded[first + k]), out)
    return out, bounds
