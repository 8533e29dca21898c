"""Signatures whose agreement estimates the weighted Jaccard similarity of two multisets.

Every element spreads random points over time, at a rate equal to its weight,
and each point lands on one of the signature's slots. A slot keeps its earliest
point. Two multisets agree in a slot with the probability of their weighted
Jaccard similarity, without bias.

A weight w covers the unit levels 1..w. Levels are grouped in the ranges
1, 2-3, 4-7, 8-15, ..., and each range has one Poisson process of its own whose
points fall on a random level of the range; points above w are dropped. An
element of weight w thus costs log2(w) processes rather than w, and equal levels
of equal elements always give equal points.
"""

from __future__ import annotations

import numpy as np

from slitflow.llm.words import mix

_STEP = np.uint64(0xD1B54A32D192ED03)
_RANGE = np.uint64(0x8CB92BA72F3D8DD7)


def multisets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each text as (text, element, count), ordered by text and element."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return row[first], hashes[first], np.diff(np.append(first, len(row)))


def signatures(row: np.ndarray, element: np.ndarray, count: np.ndarray, rows: int,
               slots: int) -> np.ndarray:
    """One signature of ``slots`` times for each of ``rows`` multisets; infinite where a set is empty."""
    out = np.full((rows, slots), np.inf)
    total = np.bincount(row, count, rows)
    horizon = (np.log(slots) + 5) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        mine = todo[row]
        _scatter(out, row[mine], element[mine], count[mine], horizon, slots)
        todo &= np.isinf(out).any(axis=1)  # rarely a slot is still empty: look further ahead
        horizon = horizon * 2
    return out


def _scatter(out: np.ndarray, row: np.ndarray, element: np.ndarray, count: np.ndarray,
             horizon: np.ndarray, slots: int) -> None:
    """Let every element's points up to the horizon fall on the slots of its multiset."""
    flat = out.reshape(-1)
    level = 0
    while len(row):
        width = 1 << level
        seed = mix(element ^ mix(np.array([level + 1], np.uint64) * _RANGE))
        at, now, seen, chunk = np.arange(len(row)), np.zeros(len(row)), 0, 1
        while len(at):
            turn = np.arange(seen + 1, seen + chunk + 1, dtype=np.uint64) * _STEP
            random = mix(seed[at, None] + turn)
            gap = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (width * slots)
            gap[:, 0] += now
            time = np.cumsum(gap, axis=1)
            place = mix(random)
            unit = (place >> np.uint64(32)) % np.uint64(width) + np.uint64(width)
            good = (time <= horizon[row[at], None]) & (unit <= count[at, None].astype(np.uint64))
            slot = row[at, None] * slots + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
            np.minimum.at(flat, slot[good], time[good])
            more = time[:, -1] <= horizon[row[at]]
            at, now = at[more], time[more, -1]
            seen, chunk = seen + chunk, min(chunk * 2, 256)
        level += 1
        higher = count >= (1 << level)
        row, element, count = row[higher], element[higher], count[higher]


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of equally many slots."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _RANGE, parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mix(key * _STEP + parts[:, :, k])
    return key.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact weighted Jaccard similarity of two multisets of sorted elements with counts."""
    both, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0
