"""Cells of documents with like content, told from token ids.

All documents together give the rarity of every token and a fixed number of topics, by
k-means over hashed, weighted token counts.  Similar topics follow one another.  Within a
topic, documents that share a token drawn from their rarer ones lie together, near copies
almost always.  The number of cells does not depend on the number of documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np

#: Finds whole numbers in a list of documents that can be added to those of other lists.
Measure = Callable[[list[np.ndarray]], np.ndarray]

TOPICS = 64
#: Cells within a topic.
MARKS = 1024
WIDTH = 512
ROUNDS = 4
#: What 1 is in sums of vectors.
SCALE = 1 << 20
#: Documents that a topic needs at least, on average.
LEAST_MEMBERS = 8
#: Tokens in a larger share of all documents do not tell documents apart.
COMMON = 0.05


def _held(n_ids: int, docs: list[np.ndarray]) -> np.ndarray:
    """How many documents hold each id, in rows of ``WIDTH`` ids."""
    ordered = [np.sort(doc, kind="stable") for doc in docs]
    ids = np.concatenate([part for doc in ordered for part in (doc[:1], doc[1:][doc[1:] != doc[:-1]])])
    return np.bincount(ids, minlength=-(-n_ids // WIDTH) * WIDTH).reshape(-1, WIDTH)


class Topics:
    """Topics of documents given as arrays of ids below ``n_ids``.

    For a stored table, ``total`` gives the sum over all its ``n_docs`` documents of what a
    measure finds in lists of them, and ``docs`` are some that the topics start from.
    """

    def __init__(self, docs: list[np.ndarray], n_ids: int, total: Callable[[Measure], np.ndarray] | None = None, n_docs: int | None = None):
        rng = np.random.default_rng(11)
        total = total or (lambda measure: measure(docs))
        n_docs = len(docs) if n_docs is None else n_docs
        held = total(functools.partial(_held, n_ids)).ravel()[:n_ids] if n_docs else np.zeros(n_ids)
        self.weights = np.log((n_docs + 1) / (held + 1))
        self.slots = rng.integers(0, WIDTH, n_ids)
        order = rng.permutation(n_ids)
        self.marks = np.where(held > COMMON * n_docs, n_ids, order)
        self.middle = np.zeros(WIDTH)
        self.centres = np.zeros((1, WIDTH))
        if n_docs >= 2 * LEAST_MEMBERS:
            self.middle = total(self._members)[0] / SCALE / n_docs
            self.centres = self._vectors(docs[:min(TOPICS, n_docs // LEAST_MEMBERS)]) - self.middle
            for _ in range(ROUNDS):
                sums = total(self._members)
                self.centres = np.where(sums.any(1)[:, None], sums, self.centres)
                self.centres = self.centres / np.maximum(np.linalg.norm(self.centres, axis=1, keepdims=True), 1e-9)
            self.centres = self._chain(self.centres)

    def _vectors(self, docs: list[np.ndarray]) -> np.ndarray:
        ids = np.concatenate(docs)
        at = np.repeat(np.arange(len(docs)) * WIDTH, [len(d) for d in docs]) + self.slots[ids]
        vectors = np.bincount(at, self.weights[ids], len(docs) * WIDTH).reshape(-1, WIDTH)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def _members(self, docs: list[np.ndarray]) -> np.ndarray:
        """Per topic, the sum of its documents' vectors, in whole numbers: their order does not matter."""
        vectors = np.rint((self._vectors(docs) - self.middle) * SCALE)
        member = np.zeros((len(self.centres), len(docs)))
        member[np.argmax(vectors @ self.centres.T, 1), np.arange(len(docs))] = 1
        return (member @ vectors).astype(np.int64)

    @staticmethod
    def _chain(centres: np.ndarray) -> np.ndarray:
        """The centres, each followed by the one most like it among those left."""
        chain, left = [0], set(range(1, len(centres)))
        while left:
            chain.append(max(left, key=lambda i: (centres[i] @ centres[chain[-1]], -i)))
            left.remove(chain[-1])
        return centres[chain]

    def cells(self, docs: list[np.ndarray]) -> np.ndarray:
        """The cell of each document, given as all its ids in order; none may be empty."""
        topic = np.argmax((self._vectors(docs) - self.middle) @ self.centres.T, 1)
        starts = np.cumsum([0, *map(len, docs[:-1])])
        return (topic * MARKS + np.minimum.reduceat(self.marks[np.concatenate(docs)], starts) % MARKS).astype(np.int32)
