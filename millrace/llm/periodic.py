"""Periodic runs in texts: stretches of words that repeat the same few words.

A run has a smallest period, is at least ``MIN_WORDS`` words and ``MIN_EXPONENT`` periods
long, and cannot be extended.  Runs are found by the order in which suffixes part:

1.  Positions that share their next few words with another are sorted by all words that
    follow them, and each is compared with its neighbour: their longest common prefix (LCP).
2.  Neighbours are united from the longest common prefix to the shortest, each class holding
    its positions in order.  Two positions that become neighbours in a class at LCP ``l``,
    ``p`` words apart, start a stretch of ``p + l`` words with smallest period ``p``.

Defined cases: null and empty texts, and texts without words, have no runs and an empty
collapsed text; repeated rows give the same result; an empty table gives none.  Texts are
taken whole, however long: memory grows with the longest text, time with its length times
the logarithm.
"""

from __future__ import annotations

from bisect import bisect
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 6
MIN_EXPONENT = 4
#: Words that two positions share at least if a run starts at one of them.
SHARED = min(max(MIN_WORDS - p, (MIN_EXPONENT - 1) * p) for p in range(1, MIN_WORDS))

RUN_FIELDS = ("start", "length", "period")
RUN = T.StructType([T.StructField(name, T.LongType()) for name in RUN_FIELDS])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
                      T.StructField("strongest", RUN), T.StructField("collapsed", T.StringType())])


def _later(rank: np.ndarray, at: np.ndarray, by: int) -> np.ndarray:
    """The ranks ``by`` words after the positions; -1 after the end."""
    after = at + by
    return np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1)


def _suffix_order(ids: np.ndarray) -> list[int]:
    """Positions whose next words (up to ``SHARED``) stand elsewhere too, in the order of all
    words that follow them.

    A rank is the number of smaller suffixes by the words compared so far; their number
    doubles until no two are equal.
    """
    rank, width, everywhere = ids, 1, np.arange(len(ids))
    while True:
        key = rank * (len(ids) + 1) + _later(rank, everywhere, width) + 1
        _, first, group, sizes = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        rank, width = (np.cumsum(sizes) - sizes)[group], 2 * width
        if 2 * width > SHARED:
            break
    repeated = active = np.flatnonzero(sizes[group] > 1)
    while len(active):
        before, after = rank[active], _later(rank, active, width)
        order = np.lexsort((after, before))
        active, before, after = active[order], before[order], after[order]
        places = np.arange(len(active))
        new_group = np.concatenate(([True], before[1:] != before[:-1]))
        new_part = new_group | np.concatenate(([True], after[1:] != after[:-1]))
        group_start = np.maximum.accumulate(np.where(new_group, places, 0))
        part_start = np.maximum.accumulate(np.where(new_part, places, 0))
        rank[active] = before + part_start - group_start
        alone = new_part & np.concatenate((new_part[1:], [True]))
        active, width = active[~alone], 2 * width
    return repeated[np.argsort(rank[repeated])].tolist()


def _common_prefixes(ids: list[int], order: list[int]) -> list[tuple[int, int, int]]:
    """Neighbours in suffix order that share enough words: (words shared, position, position).

    In text order, a position shares at most one word less than the one before it did, so
    no word is compared twice.
    """
    before = dict(zip(order[1:], order))
    found, shared, last = [], 0, -2
    ended = [*ids, -1]
    for i in sorted(before):
        j = before[i]
        shared = shared - 1 if i == last + 1 and shared > SHARED else 0
        while ended[i + shared] == ended[j + shared]:
            shared += 1
        last = i
        if shared >= SHARED:
            found.append((shared, j, i))
    return found


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period."""
    if len(words) < MIN_WORDS:
        return []
    seen: dict = {}
    ids = [seen.setdefault(word, len(seen)) for word in words]
    if len(seen) == len(ids):
        return []
    links = _common_prefixes(ids, _suffix_order(np.array(ids, np.int64)))
    links.sort(reverse=True)
    classes: dict[int, list[int]] = {}
    runs = []

    def meet(i: int, j: int, shared: int) -> None:
        period = j - i
        if shared >= (MIN_EXPONENT - 1) * period and shared + period >= MIN_WORDS and (i == 0 or ids[i - 1] != ids[j - 1]):
            runs.append((i, shared + period, period))

    for shared, a, b in links:
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        for k, x in enumerate(small):
            at = bisect(large, x)
            if at and (k == 0 or small[k - 1] < large[at - 1]):
                meet(large[at - 1], x, shared)
            if at < len(large) and (k + 1 == len(small) or small[k + 1] > large[at]):
                meet(x, large[at], shared)
        if 8 * len(small) < len(large):
            for x in small:
                large.insert(bisect(large, x), x)
        else:
            large += small
            large.sort()
        for x in small:
            classes[x] = large
        classes[a] = classes[b] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [word for word, keep in zip(words, kept.tolist()) if keep] if runs else words


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equals, the first, then the one of smallest period."""
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


@F.arrow_udf(FOUND)
def _found(texts: pa.Array) -> pa.Array:
    counts, all_runs, best, left = [], [], [], []
    named = lambda run: run and dict(zip(RUN_FIELDS, run))
    for text in texts:
        words = (text.as_py() or b"").split()
        runs = find_runs(words)
        counts.append(len(words))
        all_runs.append([named(run) for run in runs])
        best.append(named(strongest(runs)))
        left.append(b" ".join(collapse(words, runs)).decode(errors="replace"))
    run = pa.struct([(name, pa.int64()) for name in RUN_FIELDS])
    columns = [pa.array(counts, pa.int64()), pa.array(all_runs, pa.list_(run)), pa.array(best, run), pa.array(left, pa.string())]
    return pa.StructArray.from_arrays(columns, FOUND.names)


def periodic_runs(text: Column) -> Column:
    """A text's ``n_words``, ``runs``, ``strongest`` run (null if none) and ``collapsed`` text,
    which keeps one period of every run and has single spaces."""
    return _found(text.cast("binary"))
