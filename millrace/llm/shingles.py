"""Distinct word shingles of texts as 64-bit hashes, computed over whole batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text hashed at once.
CHUNK_BYTES = 1 << 20

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C13
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest chunk so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up[:n], cls.down


def _chunk(texts: list[bytes]) -> list[np.ndarray]:
    raw = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    if not len(raw):
        return [np.empty(0, np.uint64)] * len(texts)
    blank = _BLANK[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(raw))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(raw * up, dtype=np.uint64)))
    words = mix((sums[ends] - sums[begins]) * down[begins])

    firsts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    owners = np.searchsorted(firsts, begins, "right") - 1
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    shingles, factor = words.copy(), np.uint64(1)
    for ahead in range(1, SHINGLE_WORDS):
        factor *= _STEP
        inside = owners[ahead:] == owners[:-ahead]
        shingles[:-ahead] += np.where(inside, words[ahead:] * factor, np.uint64(0))
    shingles = mix(shingles)
    return [np.unique(shingles[a:max(b - SHINGLE_WORDS + 1, min(a + 1, b))]) for a, b in zip(bounds[:-1], bounds[1:])]


def shingle_sets(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """Per UTF-8 text, its distinct shingles as sorted hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of fewer
    words than a shingle has is one shingle; without words there is none.
    """
    with np.errstate(over="ignore"):
        held, size = [], 0
        for text in texts:
            held.append(text or b"")
            size += len(held[-1])
            if size >= CHUNK_BYTES:
                yield from _chunk(held)
                held, size = [], 0
        if held:
            yield from _chunk(held)
