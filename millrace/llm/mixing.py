"""Mixing overlapping sources to target sizes.

A document may belong to several sources.  Documents are summed by membership pattern, and
a min-cost flow routes the patterns' words to the sources' quotas.  The first use of a
document is free and each repetition costs more than all before it, so a text is repeated
only where its sources have nothing fresh left.  Each pattern then takes whole documents in
a seeded order until its words are used up.

Defined cases: a null source is a source of its own; a document without words is never
taken; rows of one ``doc_id`` are taken together; an empty table gives an empty result.
Existing columns named ``copies`` are replaced.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.session import shared_dir

#: Patterns that the flow accepts.  Sources are named by people, so patterns are few; a
#: column with more values (a web address, say) is refused instead of filling the driver.
MAX_PATTERNS = 100_000
#: A pattern's seeded order is searched down to about this many documents.
LAST_DOCUMENTS = 1024
#: Picked documents that are broadcast; beyond, they are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000

HASH_BITS = 60


def word_targets(sizes: dict, weights: dict, total: float, ceiling: float) -> dict:
    """Share ``total`` by weight; no source gets more than ``ceiling`` times its size, and
    what one cannot use goes to the others by weight."""
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > ceiling * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        targets |= {s: float(ceiling * sizes[s]) for s in full}
        open_sources -= full
        left = total - sum(targets.values())
    return targets


def route(sizes: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, dict]:
    """Words that each pattern gives to each of its sources.

    Costs sit on the patterns' repetitions only, so opening one repetition after the other
    and filling each by augmenting paths gives a flow of least cost.
    """
    flow: dict[tuple, dict] = {p: defaultdict(int) for p in sizes}
    givers, left = defaultdict(set), dict(quotas)

    def path(start: tuple) -> list | None:
        """Pairs of pattern and source from a source with room back to ``start``."""
        pattern_via, source_via, queue = {start: None}, {}, deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if source in source_via:
                    continue
                source_via[source] = pattern
                if left[source] > 0:
                    steps = [(pattern, source)]
                    while (through := pattern_via[steps[-1][0]]) is not None:
                        steps.append((source_via[through[0]], through[0]))
                    return steps
                for other in givers[source]:
                    if other not in pattern_via:
                        pattern_via[other] = (source,)
                        queue.append(other)
        return None

    for _ in range(repeats):
        for pattern in sorted(sizes, key=lambda p: (len(p), [(s is None, s or "") for s in p])):
            supply = sizes[pattern]
            while supply > 0 and (steps := path(pattern)):
                moved = min([supply, left[steps[0][1]], *(flow[steps[i][0]][steps[i + 1][1]] for i in range(len(steps) - 1))])
                for i, (giver, source) in enumerate(steps):
                    flow[giver][source] += moved
                    givers[source].add(giver)
                    if i + 1 < len(steps):
                        back = steps[i + 1][1]
                        flow[giver][back] -= moved
                        if not flow[giver][back]:
                            givers[back].discard(giver)
                left[steps[0][1]] -= moved
                supply -= moved
    return flow


@dataclass
class Mix:
    """What a mix takes: whole repetitions of each pattern, the part of its seeded order
    that is taken once more, and single documents where that part ends."""

    patterns: DataFrame
    picks: DataFrame
    seed: int
    sizes: dict
    targets: dict

    def take(self, docs: DataFrame, members: Column) -> DataFrame:
        """``docs`` with ``copies``: how often the mix takes each document."""
        rows = docs.drop("copies").withColumns({"_pattern": _key(members), "_order": _order(self.seed)})
        rows = rows.join(F.broadcast(self.patterns), "_pattern", "left").join(self.picks, rows["doc_id"] == self.picks["_picked"], "left")
        more = (F.col("_order") < F.col("_below")) | F.col("_picked").isNotNull()
        copies = F.coalesce(F.col("_whole") + F.when(more, 1).otherwise(0), F.lit(0)).cast("int")
        return rows.withColumn("copies", copies).drop("_pattern", "_order", "_whole", "_below", "_picked")


def _key(members: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(members)), {"ignoreNullFields": "false"})


def _order(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - HASH_BITS)


def plan(sized: DataFrame, members: Column, quotas, repeats: int, seed: int = 0) -> Mix:
    """Decide a mix of rows with ``doc_id`` and ``size``.

    ``members`` is the array of a row's sources; ``quotas`` maps the sources' sizes to
    their targets, as a function from dict to dict.
    """
    spark = sized.sparkSession
    shared_dir(spark)
    rows = sized.select("doc_id", "size", _key(members).alias("_pattern"), F.array_sort(F.array_distinct(members)).alias("members"), _order(seed).alias("_order"))
    found = rows.groupBy("_pattern").agg(F.first("members").alias("members"), F.sum("size").alias("size"), F.count("*").alias("n")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources; name coarser sources")
    keys = {tuple(r["members"]): r["_pattern"] for r in found}
    sizes = {tuple(r["members"]): r["size"] for r in found}
    of_source: dict = defaultdict(int)
    for pattern, size in sizes.items():
        for source in pattern:
            of_source[source] += size
    targets = quotas(dict(of_source))
    flow = route(sizes, {s: round(t) for s, t in targets.items()}, repeats)

    whole, search = {}, {}
    for row in found:
        pattern = tuple(row["members"])
        whole[row["_pattern"]], rest = divmod(sum(flow[pattern].values()), row["size"]) if row["size"] else (0, 0)
        search[row["_pattern"]] = [0, HASH_BITS, rest, row["n"]]
    _narrow(rows, search)

    schema = "_pattern string, _whole long, _below long"
    patterns = spark.createDataFrame([(k, whole[k], search[k][0]) for k in keys.values()], schema)
    ends = spark.createDataFrame([(k, lo, lo + (1 << bits), rest) for k, (lo, bits, rest, _) in search.items() if rest], "_pattern string, lo long, hi long, rest long")
    last = rows.join(F.broadcast(ends), "_pattern").where("_order >= lo and _order < hi and size > 0")
    picks = last.groupBy("_pattern").applyInPandas(_fill, "_picked long").checkpoint()
    return Mix(patterns, F.broadcast(picks) if picks.count() <= MAX_BROADCAST_ROWS else picks, seed, dict(of_source), targets)


def _narrow(rows: DataFrame, search: dict[str, list]) -> None:
    """Find where each pattern's seeded order has used up its rest.

    ``search`` holds, per pattern, the start and the bits of a range of hashes, the words
    still to take from it and its documents.  Each pass cuts the ranges that hold too many
    documents into up to 1,024 parts and goes on in the part where the rest ends.
    """
    spark = rows.sparkSession
    while wide := {k: v for k, v in search.items() if v[2] and v[3] > 2 * LAST_DOCUMENTS and v[1]}:
        cut = {k: min(10, v[1], math.ceil(math.log2(v[3] / LAST_DOCUMENTS))) for k, v in wide.items()}
        ranges = spark.createDataFrame([(k, v[0], v[0] + (1 << v[1]), 1 << (v[1] - cut[k]), v[2]) for k, v in wide.items()],
                                       "_pattern string, lo long, hi long, width long, rest long")
        parts = (
            rows.join(F.broadcast(ranges), "_pattern").where("_order >= lo and _order < hi")
            .groupBy("_pattern", "rest", F.expr("(_order - lo) div width").alias("part"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .withColumn("upto", F.sum("size").over(Window.partitionBy("_pattern").orderBy("part")))
        )
        ends = parts.where("upto > rest").groupBy("_pattern").agg(F.min(F.struct("part", "size", "upto", "n")).alias("end"))
        for row in ends.collect():
            state, end = search[row["_pattern"]], row["end"]
            state[1] -= cut[row["_pattern"]]
            state[0] += end["part"] << state[1]
            state[2] -= end["upto"] - end["size"]
            state[3] = end["n"]


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents in seeded order that fit into what is left, and one more if that is nearer."""
    rest, taken, over = int(rows["rest"].iloc[0]), [], None
    docs = rows.groupby("doc_id", as_index=False).agg({"size": "sum", "_order": "first"}).sort_values(["_order", "doc_id"])
    for doc_id, size in zip(docs["doc_id"], docs["size"]):
        if size <= rest:
            taken.append(doc_id)
            rest -= size
        elif over is None or size < over[0]:
            over = (size, doc_id)
    if over and over[0] - rest < rest:
        taken.append(over[1])
    return pd.DataFrame({"_picked": pd.Series(taken, dtype="int64")})
