"""Sums over rows that come earlier in one order and are older in another.

For every row: the sum of values of its key's rows ranked up to it whose time is at most the
time it asks for.  No window frame expresses both conditions.

* Rows of ordinary keys are sorted by key and rank, and ``earlier_sums`` answers whole batches
  of keys at once.
* A key with more than ``hot_rows`` rows is cut into segments twice, by rank and by time, which
  lays a grid over its rows.  What a row asks for falls into three parts: rows of its own time
  segment, rows of its own rank segment in earlier time segments, and grid cells that are
  earlier both ways.  The first two are answered within one segment each; of the third, one
  running total per time segment joins every rank segment.  So no task holds more than a
  segment, however long the order, and rows are shuffled a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators import ordered

NEVER = -(1 << 62)


def earlier_sums(keys: np.ndarray, values: np.ndarray, times: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each row, the sum of the values up to it, within its key, whose time is at most the
    one asked for.  Rows come sorted by key and rank; values are whole numbers.

    The rows before a row split into blocks of 1, 2, 4, ... rows.  Level by level, the rows of
    each right-hand block ask their left-hand neighbour, by a running sum in order of time.
    """
    n = len(keys)
    rows = np.arange(n)
    new = np.concatenate(([True], keys[1:] != keys[:-1]))[:n]
    start = np.maximum.accumulate(np.where(new, rows, 0)) if n else rows
    size = np.diff(np.append(np.flatnonzero(new), n))[np.cumsum(new) - 1] if n else rows
    place = rows - start
    sums = np.where(times <= asked, values, 0)
    # Values at their time, then questions at theirs; at equal times values come first.
    events = np.argsort(np.concatenate((times, asked)), kind="stable")
    level = 0
    while n and place.max() >> level:
        events = events[size[events % n] > 1 << level]
        right = place[events % n] >> level & 1 == 1
        used = events[right == (events >= n)]
        group = start[used % n] + (place[used % n] >> level + 1 << level + 1)
        order = np.argsort(group, kind="stable")
        used, group = used[order], group[order]
        added = np.where(used < n, values[used % n], 0)
        total = np.cumsum(added)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))[:len(used)]
        before = np.repeat((total - added)[first], np.diff(np.append(first, len(used))))
        asks = used >= n
        sums[used[asks] - n] += (total - before)[asks]
        level += 1
    return sums


def _fold(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Answer rows sorted by (key, rank); a key that may go on waits for the next batch."""
    held = None

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        codes = pd.factorize(rows[key], use_na_sentinel=False)[0]
        sums = earlier_sums(codes, rows["_v"].to_numpy(np.int64), rows["_t"].to_numpy(np.int64), rows["_asked"].to_numpy(np.int64))
        return rows.assign(_first=np.concatenate(([True], codes[1:] != codes[:-1])), _sum=sums)

    for rows in batches:
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        last = held[key].iloc[-1] if len(held) else None
        open_ = held[key].isna() if last is None else held[key] == last
        if not open_.all():
            yield answer(held[~open_])
            held = held[open_]
    if held is not None and len(held):
        yield answer(held)


def _ordinary(rows: DataFrame, key: str, rank: list[str]) -> DataFrame:
    schema = rows.withColumns({"_first": F.lit(True), "_sum": F.lit(0).cast("long")}).schema
    return rows.repartition(key).sortWithinPartitions(key, *rank).mapInPandas(lambda batches: _fold(batches, key), schema)


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums for one segment's rows; those without an ``_id_`` only add values."""
    rows = rows.sort_values("_rank", kind="stable")
    sums = earlier_sums(np.zeros(len(rows), np.int64), *(rows[c].to_numpy(np.int64) for c in ("_v", "_t", "_asked")))
    asked = rows["_id_"].to_numpy() >= 0
    return pd.DataFrame({"_id_": rows["_id_"].to_numpy()[asked], "_sum": sums[asked]})


def _hot(rows: DataFrame, key: str, rank: list[str], segments: int) -> DataFrame:
    """The rows of hot keys, answered segment by segment."""
    seg = ordered.SEG
    cut = ordered.segments(rows.withColumn("_id_", F.monotonically_increasing_id()), key, rank, segments)
    shares = [i / segments for i in range(1, segments)] or [0.5]
    cuts = F.broadcast(cut.groupBy(F.col(key).alias("_of")).agg(F.percentile_approx("_t", shares, 10 * segments).alias("_cuts")))
    column = lambda time: F.size(F.filter("_cuts", lambda c: c < F.col(time))).cast("long")
    inside = Window.partitionBy(key, seg).orderBy(*rank)
    grid = (cut.join(cuts, F.col(key).eqNullSafe(F.col("_of"))).withColumns({"_at": column("_t"), "_from": column("_asked")})
            .withColumn("_place", F.row_number().over(inside).cast("long")).drop("_of", "_cuts").checkpoint())
    order = (F.col(seg).cast("long") * (1 << 32) + F.col("_place")).alias("_rank")

    none, never = F.lit(-1).cast("long"), F.lit(NEVER)
    values = grid.select(key, F.col("_at").alias("_part"), none.alias("_id_"), order, "_t", never.alias("_asked"), "_v")
    questions = grid.select(key, F.col("_from").alias("_part"), "_id_", order, never.alias("_t"), "_asked", F.lit(0).cast("long").alias("_v"))
    same_time = values.unionByName(questions).groupBy(key, "_part").applyInPandas(_answers, "_id_ long, _sum long")

    # Per time segment, what each rank segment finds in the rank segments before it.
    cells = grid.groupBy(key, seg, "_at").agg(F.sum("_v").alias("_v"))
    ends = Window.partitionBy(key)
    upward = Window.partitionBy(key, "_at").orderBy(seg)
    totals = cells.withColumn("_last", F.max(seg).over(ends)).select(
        key, "_at", F.sum("_v").over(upward).alias("_v"),
        F.col(seg).alias("_below"), F.coalesce(F.lead(seg).over(upward), F.col("_last")).alias("_upto"))
    before = totals.where("_upto > _below").select(key, F.explode(F.sequence(F.col("_below") + 1, "_upto")).alias(seg), none.alias("_id_"), none.alias("_rank"),
                                                   F.col("_at").alias("_t"), never.alias("_asked"), "_v")
    own = grid.select(key, seg, "_id_", order, F.col("_at").alias("_t"), (F.col("_from") - 1).alias("_asked"), "_v")
    same_rank = own.unionByName(before).groupBy(key, seg).applyInPandas(_answers, "_id_ long, _sum long")

    sums = same_time.unionAll(same_rank).groupBy("_id_").agg(F.sum("_sum").alias("_sum"))
    firsts = grid.groupBy(F.col(key).alias("_of")).agg(F.min(seg).alias("_first_seg"))
    found = grid.join(sums, "_id_").join(F.broadcast(firsts), F.col(key).eqNullSafe(F.col("_of")))
    return found.withColumn("_first", (F.col(seg) == F.col("_first_seg")) & (F.col("_place") == 1)).select(*rows.columns, "_first", "_sum")


def aged_sum(rows: DataFrame, key: str, rank: list[str], ts: str, value: str, age_seconds: int,
             hot_rows: int = ordered.DEFAULT_HOT_ROWS) -> DataFrame:
    """Rows with ``_sum``, the sum of whole-number values ranked up to each row and at least
    ``age_seconds`` older, and ``_first``, whether the row is its key's first."""
    time = F.unix_micros(F.col(ts))
    asked = rows.withColumns({"_t": time, "_asked": time - F.lit(int(age_seconds) * 1_000_000), "_v": F.col(value).cast("long")})
    normal, hot, segments = ordered.split_hot(asked, key, hot_rows)
    found = _ordinary(normal, key, rank)
    return found if hot is None else found.unionByName(_hot(hot, key, rank, segments))
