"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints that differ in at most four bits differ in at most one within one of three
parts.  In each part, the words of a perfect code are anchors: every value lies within
``RADIUS`` bits of exactly one.  A fingerprint is sent to all anchors within that radius and
one bit more, so of two linked fingerprints one meets the other at its own anchor, where whole
fingerprints are compared.  Only links that join groups leave an anchor, never all pairs.

There are ``3 * 4096`` anchors, and each fingerprint visits 18 of them at most.  An anchor with
more fingerprints than a task takes is compared in tiles.

Defined cases: texts without words, empty and null texts have fingerprint zero and link like
any other; repeated rows and equal ids each keep their row; a group in which every ``doc_id``
is null has no ``component_id``; an empty table gives an empty result; other columns are
ignored.  Texts are taken whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.components import connected_components
from millrace.llm.shingles import mix
from millrace.operators.keyed import look_up
from millrace.session import shared_dir

SHINGLE_WORDS = 4
SEED = 42
#: Linked fingerprints differ in no more bits.
MAX_BITS = 4
#: The bits of a fingerprint in three parts, as (lowest bit, bits).
PARTS = ((0, 22), (22, 21), (43, 21))

#: The binary Golay code: words of 23 bits that its generator polynomial divides.
GENERATOR = 0b101011100011
CODE_BITS, CHECK_BITS, RADIUS = 23, 11, 3
ANCHORS = 1 << (CODE_BITS - CHECK_BITS)

#: Fingerprints that one task compares, and distances computed at once.
TASK_ROWS = 100_000
BLOCK = 2_000_000
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text: bits that more than half of its shingles' hashes set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), CHUNK):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(begins[at:at + CHUNK], ends[at:at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([simhash(text.as_py()) for text in texts], np.uint64).view(np.int64))


def fingerprint(text: Column) -> Column:
    """The fingerprint's 64 bits as a long."""
    return _fingerprints(text.cast("binary"))


def _corrections() -> np.ndarray:
    """Per remainder of a word by the generator: changes of up to ``RADIUS + 1`` bits that
    lead to a code word, the one within ``RADIUS`` first; -1 where there are no more."""
    remainders = []
    for bit in range(CODE_BITS):
        value = 1 << bit
        for high in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - CHECK_BITS)
        remainders.append(value)
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for flips in range(RADIUS + 2):
        for bits in combinations(range(CODE_BITS), flips):
            remainder = 0
            for bit in bits:
                remainder ^= remainders[bit]
            found[remainder].append(sum(1 << bit for bit in bits))
    table = np.full((len(found), max(map(len, found))), -1, np.int64)
    for remainder, changes in enumerate(found):
        table[remainder, :len(changes)] = changes
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    for high in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> high & 1) * (GENERATOR << (high - CHECK_BITS))
    return words


def anchors(prints: np.ndarray, corrections: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All visits of unsigned fingerprints to anchors: the fingerprint's place, the anchor,
    and whether the anchor is its own."""
    places, found, own = [], [], []
    for part, (low, bits) in enumerate(PARTS):
        words = (prints >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64)
        changes = corrections[_remainder(words)]
        place, nth = np.nonzero(changes >= 0)
        places.append(place)
        found.append(part * ANCHORS + ((words[place] ^ changes[place, nth]) >> CHECK_BITS))
        own.append(nth == 0)
    return np.concatenate(places), np.concatenate(found), np.concatenate(own)


def joining_links(own: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Links between an anchor's own fingerprints and its others (own ones included), enough
    of them to join all that are linked."""
    links, group = [], np.arange(len(others))
    rows = max(1, BLOCK // max(1, len(others)))
    for at in range(0, len(own), rows):
        some = own[at:at + rows]
        near = np.bitwise_count(some[:, None] ^ others[None, :]) <= MAX_BITS
        for i in np.flatnonzero(near.sum(axis=1) > np.isin(some, others)):
            linked = np.flatnonzero(near[i])
            groups, first = np.unique(group[linked], return_index=True)
            itself = group[linked[others[linked] == some[i]]]
            links += [(some[i], others[linked[k]]) for g, k in zip(groups, first) if g not in itself]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return links


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within four bits."""
    corrections = _corrections()

    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        values = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        return values, *anchors(values, corrections)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(PARTS) * ANCHORS, np.int64)
        for batch in batches:
            total += np.bincount(columns(batch)[2], minlength=len(total))
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["anchor", "n"])

    # One row per anchor comes back: the code, not the corpus, sets their number.
    visits = np.zeros(len(PARTS) * ANCHORS, np.int64)
    for row in prints.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n")).collect():
        visits[row[0]] = row[1]
    # Anchors share tasks; one with too many rows for a task has a square of tasks of its own.
    sides = np.maximum(1, -(-visits // TASK_ROWS))
    tasks = np.cumsum(np.where(sides == 1, visits, 0)) // TASK_ROWS
    squares = np.where(sides == 1, 0, sides * sides)
    tasks = np.where(sides == 1, tasks, tasks[-1] + 1 + np.cumsum(squares) - squares)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keep: np.ndarray, task: np.ndarray, own: bool) -> pa.RecordBatch:
            columns = [task[keep], anchor[keep], prints[keep].view(np.int64), np.full(keep.sum(), own)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["task", "anchor", "fingerprint", "own"])

        for batch in batches:
            values, place, anchor, own = columns(batch)
            prints, side = values[place], sides[anchor]
            tile = (mix(prints) % side.astype(np.uint64)).astype(np.int64)
            for k in range(side.max(initial=0)):
                # A square's rows hold own fingerprints, its columns all; every row meets every column.
                yield rows(own & (k < side), tasks[anchor] + tile * side + k, True)
                yield rows(k < side, tasks[anchor] + k * side + tile, False)

    def compare(rows: pa.Table) -> pa.Table:
        anchor, own = rows["anchor"].to_numpy(), rows["own"].to_numpy()
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(anchor, kind="stable")
        found = []
        for at in np.split(order, np.flatnonzero(np.diff(anchor[order])) + 1):
            found += joining_links(prints[at[own[at]]], prints[at[~own[at]]])
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = prints.mapInArrow(deal, "task long, anchor long, fingerprint long, own boolean")
    return dealt.groupBy("task").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document: the smallest id that
    can be reached over links."""
    shared_dir(docs.sparkSession)
    known = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")).checkpoint()
    held = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    joined = connected_components(links(held.select("fingerprint")))
    placed = held.join(joined.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return look_up(known, placed.join(lowest, "component").select("fingerprint", "n", "component_id"), "fingerprint")
