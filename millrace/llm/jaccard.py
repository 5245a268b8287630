"""Similarity join of documents by the Jaccard index of their word shingles.

Two documents link when their sets of distinct five-word shingles have a Jaccard index of
at least 0.8; the result is each document's connected component.

1.  Documents with equal sets are one node.
2.  A node can lack at most a fifth of its shingles in a partner.  Shingles in the low part
    of the hash range that no other node holds are counted; a node with more than a fifth
    has no partner and is done.
3.  The others' shingles are ordered from rare to frequent.  Rare ones in a node's prefix
    are indexed singly.  Frequent ones are dealt to classes, the prefix is extended by one
    shingle per class, and pairs within a class are indexed, so linked nodes still share an
    entry.
4.  Entries are verified against full sets.  A few entries of every set, then all that
    still hold several components, try their members against the one with the least of its
    own, which joins large groups of copies in linear work.  Then all members that are still in
    different components and that share enough with others to reach the threshold are compared.

Defined cases: null and empty texts, and texts without words, link with nothing; repeated
rows are copies; an empty table gives an empty result; other columns are ignored.  Rows are
told apart by ``doc_id`` and text, so ids may be null or stand at several texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.components import connected_components
from millrace.llm.shingles import shingle_sets
from millrace.llm.slices import give_back, slices
from millrace.session import bound_batches, shared_dir

#: Shingles held by more nodes than this are frequent.
FREQUENT = 32
#: Entries of each set that are tried against a single member, by pass.
PICKS = (2, 6, 12)
#: Shingles that one task looks through for those without a second holder.
RANGE_SHINGLES = 1_000_000
#: 64-bit words of a set's sketch.  It tells sets of up to some thousand shingles apart.
SKETCH_WORDS = 16
#: Ids that are broadcast to pick documents; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 4_000_000

SETS = "doc_id long, row long, n_shingles long, node long"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """A few hundred rows at a time, with their shingles."""
    for rows in slices(batches):
        yield rows, list(shingle_sets(rows["text"].cast(pa.large_binary()).to_pylist()))


def _node(shingles: np.ndarray) -> int:
    """A digest that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _row() -> Column:
    """A key that only rows with the same id and text share."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, and ``node``, a digest of the set (null if empty)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _slices(batches):
            columns = [rows["doc_id"], rows["row"], pa.array(map(len, found), pa.int64()), pa.array([_node(s) if len(s) else None for s in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_shingles", "node"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row().alias("row"), "text").mapInArrow(digest, SETS)


def _searched(n: float) -> int:
    """The end of the hash range that is searched for a set of ``n`` shingles.

    It holds clearly more than a fifth of them, and shrinks as sets grow, so the smaller
    of two linked sets always covers the range of the larger.
    """
    return min(2**64 - 1, int(2**64 * (0.25 + 2.5 / n**0.5)))


def lonely_shingles(docs: DataFrame, shingles: int) -> DataFrame:
    """Per ``node``, how many searched shingles no other node holds (``lonely``)."""
    ranges = max(1, shingles // (3 * RANGE_SHINGLES))

    def parts(keys: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
        """Columns in the order of unsigned keys, cut into equal ranges of keys."""
        part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        rows = [(i, *(c[a:b].tobytes() for c in columns)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pd.DataFrame(rows, columns=["part", "keys", "data"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, nodes, held = [], [], 0

        def flush() -> pa.RecordBatch:
            found, owner = _holders(np.concatenate(hashes), np.concatenate(nodes))
            hashes.clear(), nodes.clear()
            return pa.RecordBatch.from_pandas(parts(found, found, owner), pa.schema(
                [("part", pa.int32()), ("keys", pa.binary()), ("data", pa.binary())]), preserve_index=False)

        for _, found in _slices(batches):
            for shingles in filter(len, found):
                low = shingles[:np.searchsorted(shingles, np.uint64(_searched(len(shingles))))]
                # A larger partner looks only so far; beyond, a shingle is evidence for others but not counted.
                counted = np.searchsorted(low, np.uint64(_searched(1.25 * len(shingles))))
                hashes.append(low.copy())
                nodes.append(np.where(np.arange(len(low)) < counted, _node(shingles), 0))
                held += len(low)
            if held > RANGE_SHINGLES // 2:
                yield flush()
                held = 0
        if held:
            yield flush()

    def lone(rows: pd.DataFrame) -> pd.DataFrame:
        give_back()
        _, owner = _holders(np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["data"]), np.int64))
        nodes, lonely = np.unique(owner[owner != 0].view(np.uint64), return_counts=True)
        return parts(nodes, nodes, lonely)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        keys, lonely = np.frombuffer(b"".join(rows["keys"]), np.int64), np.frombuffer(b"".join(rows["data"]), np.int64)
        nodes, place = np.unique(keys, return_inverse=True)
        return pd.DataFrame({"node": nodes, "lonely": np.bincount(place, lonely, len(nodes)).astype(np.int64)})

    packed = "part int, keys binary, data binary"
    dealt = docs.select("text").mapInArrow(deal, packed)
    return dealt.groupBy("part").applyInPandas(lone, packed).groupBy("part").applyInPandas(total, "node long, lonely long")


def _holders(hashes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, each with its only holder, or 0 if it has several."""
    order = np.argsort(hashes)
    hashes, nodes = hashes[order], nodes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    low, high = np.minimum.reduceat(nodes, first), np.maximum.reduceat(nodes, first)
    return hashes[first], np.where(low == high, low, 0)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for every value that the low bits of a set's shingles take."""
    bits = np.zeros(SKETCH_WORDS * 64, np.uint8)
    bits[shingles & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits).view(np.int64)


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, all ``shingles`` and the ``sketch`` of the rows named."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _slices(batches):
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
            sketches = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate([_sketch(s) for s in found])), SKETCH_WORDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows["id"], values, sketches], ["id", "shingles", "sketch"])

    named = docs.select(_row().alias("id"), "text").join(_sendable(ids), "id", "left_semi")
    return named.mapInArrow(hashes, "id long, shingles array<long>, sketch array<long>")


def _sendable(ids: DataFrame) -> DataFrame:
    """A list of ids, marked for broadcasting if it is short enough."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


@F.pandas_udf(T.ArrayType(T.LongType()))
def _entries(sizes: pd.Series, shared: pd.Series) -> pd.Series:
    """Index entries of a set of ``n`` shingles, given those with a second holder as
    structs of holders and hash, from rare to frequent.  Entries of frequent ones are odd."""
    def entries(n: int, rows) -> np.ndarray:
        table = np.array([(r["held"], r["hash"]) for r in rows], np.int64).reshape(-1, 2)
        spare = n // 5 + 1 - (n - len(table))
        if spare <= 0:
            return np.empty(0, np.int64)
        rare = int(np.searchsorted(table[:, 0], FREQUENT, "right"))
        found = [table[:min(spare, rare), 1]]
        if rare < spare:
            for level in {int(n).bit_length(), int(1.25 * n).bit_length()}:
                classes = max(1, (1 << level) // 16)
                some = table[rare:spare + classes, 1].view(np.uint64)
                order = np.argsort(some % np.uint64(classes), kind="stable")
                some, group = some[order], (some % np.uint64(classes))[order]
                with np.errstate(over="ignore"):
                    for ahead in range(1, len(some)):
                        same = group[ahead:] == group[:-ahead]
                        if not same.any():
                            break
                        a, b = some[:-ahead][same], some[ahead:][same]
                        found.append(((np.minimum(a, b) * np.uint64(3) ^ np.maximum(a, b)) * np.uint64(2 * level + 1)).view(np.int64))
        return np.unique(np.concatenate([found[0] & ~1, *(classes | 1 for classes in found[1:])]))

    return pd.Series([entries(n, rows) for n, rows in zip(sizes, shared)], dtype=object)


def index(full: DataFrame) -> DataFrame:
    """``id``, size ``n``, ``sketch``, the numbers of shingles that are ``held`` by others too and that are
    ``frequent``, and index ``entries`` of each set: linked sets have an entry in common."""
    rows = full.select("id", F.explode("shingles").alias("hash"))
    held = rows.groupBy("hash").agg(F.count("*").alias("held")).where("held > 1")
    shared = rows.join(held, "hash").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("held", "hash"))).alias("shared"))
    sized = full.select("id", "sketch", F.size("shingles").alias("n")).join(shared, "id")
    return sized.select("id", "n", "sketch", F.size("shared").alias("held"), F.size(F.filter("shared", lambda s: s["held"] > FREQUENT)).alias("frequent"),
                        _entries("n", "shared").alias("entries"))


def _linked(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    side = lambda name: full.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    checked = pairs.join(side("b"), "b").join(side("a"), "a")
    return checked.where(100 * both >= 80 * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _can_link(a: Column, b: Column) -> Column:
    """Whether two sets of an ``entry``, given as structs, could reach the threshold.

    What they share is at most what others hold of either, and lacks at least one shingle for
    every bit that only one of their sketches has.  Sets in an entry of frequent
    shingles have all their rare ones indexed, so a pair that shares one of those meets there;
    here, only frequent ones count.
    """
    alone = lambda x, y: sum(F.bit_count(x["sketch"][i].bitwiseAND(F.bitwise_not(y["sketch"][i]))) for i in range(SKETCH_WORDS))
    enough = lambda shared: 9 * shared >= 4 * (a["n"] + b["n"])
    return enough(F.least(_shareable(a), _shareable(b))) & enough(a["n"] - alone(a, b)) & enough(b["n"] - alone(b, a))


def _shareable(s: Column) -> Column:
    return F.when(F.col("entry") % 2 == 0, s["held"]).otherwise(s["frequent"])


def _picked(turn: int, picks: int) -> Column:
    """Some of a set's entries; similar sets tend to pick the same."""
    nearest = lambda i: F.array_min(F.transform("entries", lambda e: e.bitwiseXOR(F.xxhash64(F.lit(turn), F.lit(i)))))
    return F.array(*map(nearest, range(picks)))


def links(full: DataFrame) -> DataFrame:
    """``id`` and ``component`` of all sets that link with another."""
    sets_indexed = index(full).select("entries", F.struct("id", "n", "held", "frequent", "sketch").alias("set")).checkpoint()
    found = None

    def place(rows: DataFrame) -> DataFrame:
        if found is None:
            return rows.withColumn("component", F.col("set.id"))
        return rows.join(found, F.col("set.id") == found["id"], "left").withColumn("component", F.coalesce("component", "set.id")).drop("id")

    def merge(pairs: DataFrame) -> None:
        nonlocal found
        new = _linked(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), full)
        found = connected_components(new if found is None else new.unionAll(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))
        found = found.checkpoint()

    def try_hubs(rows: DataFrame, turn: int) -> None:
        """Compare the members of each entry with the one that has the least of its own, which
        is most often what the others were copied from."""
        own = 1 - F.col("set.held") / F.col("set.n")
        hubs = rows.groupBy("entry").agg(
            F.min(F.struct(own.alias("own"), F.xxhash64(F.lit(turn), "set.id"), "set", "component")).alias("hub"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high").select("entry", F.col("hub.set").alias("hub"), F.col("hub.component").alias("hub_component"))
        pairs = rows.join(hubs, "entry").where(F.col("component") != F.col("hub_component")).where(_can_link(F.col("set"), F.col("hub")))
        merge(pairs.select(F.col("set.id").alias("a"), F.col("hub.id").alias("b")))

    for turn, picks in enumerate(PICKS):
        try_hubs(place(sets_indexed.select("set", F.explode(_picked(turn, picks)).alias("entry"))), turn)

    # Only entries that join several groups are ever stored singly.
    entries = place(sets_indexed).select("set", "component", F.explode("entries").alias("entry"))
    torn = entries.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("entry").checkpoint()
    entries = entries.join(_sendable(torn), "entry", "left_semi").checkpoint()
    try_hubs(entries, len(PICKS))

    entries = place(entries.drop("component")).checkpoint()
    groups = entries.groupBy("entry", "component").agg(F.count("*").alias("count"), F.min("set.n").alias("least")).groupBy("entry").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"), F.count("*").alias("groups"), F.min("least").alias("least")).where("groups > 1")
    # Members of an entry's largest group are compared with the others only, so its size counts once.
    # One that shares too little for the smallest partner has none.
    others = entries.join(groups, "entry").where("component != largest").where(9 * _shareable(F.col("set")) >= 4 * (F.col("set.n") + F.col("least"))).select("entry", F.col("set").alias("other"), F.col("component").alias("other_component"))
    pairs = others.join(entries, "entry").where("component != other_component").where(_can_link(F.col("set"), F.col("other")))
    merge(pairs.select(F.col("set.id").alias("a"), F.col("other.id").alias("b")))
    return found


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, which is the smallest
    id in its group; also the keys of its ``row`` and of the group's ``first_row``."""
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    known = sets(docs).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    nodes = known.where("node is not null").groupBy("node").agg(F.min(place).alias("first"), F.max("n_shingles").alias("n")).withColumn("id", F.col("first.row"))
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    open_nodes = nodes.join(lonely_shingles(docs, total), "node", "left").where("coalesce(lonely, 0) <= n div 5").select("id").checkpoint()
    full = _full_sets(docs, open_nodes).checkpoint()
    linked = links(full)
    lowest = linked.join(nodes, "id").groupBy("component").agg(F.min("first").alias("lowest"))
    groups = nodes.join(linked.join(lowest, "component").select("id", "lowest"), "id", "left").select("node", F.coalesce("lowest", "first").alias("group"))
    placed = known.join(groups, "node", "left").withColumn("group", F.coalesce("group", place))
    return placed.select("doc_id", "n_shingles", F.col("group.doc_id").alias("component_id"), "row", F.col("group.row").alias("first_row"))


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document with the smallest id of every group; of repeated rows, one."""
    groups = groups.checkpoint()
    others = groups.where("row != first_row").select(F.col("row").alias("_row")).distinct()
    kept = docs.withColumn("_row", _row()).join(_sendable(others), "_row", "left_anti")
    repeated = groups.groupBy("row").count().where("count > 1").limit(1).count()
    return (kept.dropDuplicates(["_row"]) if repeated else kept).select(docs.columns)
