"""Ordered per-key computations that stay parallel when one key is huge.

A window partitioned by a key sorts each key in one task, so a key holding a large
share of the rows becomes one long task.  These helpers split the work:

* Keys with more than ``hot_rows`` rows are found by one aggregation over the key
  column.  There are at most ``total_rows / hot_rows`` of them, which bounds the
  broadcast list that separates their rows from the rest.
* Rows of ordinary keys use the plain window (one shuffle by key).
* When no key is hot, the plain window runs alone.
* Rows of hot keys are range-partitioned by ``(key, order...)``, so each task holds
  one contiguous segment of a key's order; the segment count follows the hot rows'
  total (about ``ROWS_PER_SEGMENT`` rows each).  The computation runs per segment, and a
  small summary per segment (its last row, its total) carries the state across
  segment boundaries.  The summary has at most ``hot keys x segments`` rows.

Results equal the plain window's exactly; only the plan differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
# Target rows per segment of a hot key: one task sorts about this many rows.
ROWS_PER_SEGMENT = 2_000_000
SEG = "_seg"


def split_hot(df: DataFrame, key: str, hot_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows of ordinary keys, rows of hot keys (NULL is a key like any other), and the
    number of segments the hot rows need.

    The segment count comes from the hot keys' row total (one scalar), so segments
    hold about ``ROWS_PER_SEGMENT`` rows however large the hot keys grow.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
    hot = F.broadcast(counts.select(F.col(key).alias("_hot")))
    match = df[key].eqNullSafe(hot["_hot"])
    hot_total = counts.agg(F.sum("_rows")).first()[0] or 0
    if hot_total == 0:
        return df, None, 0
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(default, -(-hot_total // ROWS_PER_SEGMENT))
    return df.join(hot, match, "left_anti"), df.join(hot, match, "left_semi"), n


def segments(df: DataFrame, key: str, order: list[str], n: int | None = None) -> DataFrame:
    """Range-partition by (key, order), tag each row with its task's segment, and
    checkpoint the result to the shared checkpoint folder.

    Range bounds come from sampling, so two evaluations of the same range shuffle may
    cut segments differently; the segment-local pass and the per-segment summary must
    see the same cut.  The checkpoint stores it once, and a lost executor re-reads
    it instead of re-sampling.
    """
    from millrace import session

    session.shared_dir(df.sparkSession)
    n = n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, *order).withColumn(SEG, F.spark_partition_id()).checkpoint(eager=True)


def _join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a small summary on equal keys, where NULL equals NULL."""
    right = F.broadcast(right.withColumnsRenamed({k: f"_of_{k}" for k in keys}))
    same = [left[k].eqNullSafe(right[f"_of_{k}"]) for k in keys]
    return left.join(right, same, how).drop(*[f"_of_{k}" for k in keys])


def _lag_plain(df: DataFrame, key: str, order: list[str], cols: dict[str, str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumns({name: F.lag(src, 1).over(w) for src, name in cols.items()})


def _lag_segmented(df: DataFrame, key: str, order: list[str], cols: dict[str, str], n: int | None = None) -> DataFrame:
    seg = segments(df, key, order, n)
    w = Window.partitionBy(key, SEG).orderBy(*order)
    inner = seg.withColumns({name: F.lag(src, 1).over(w) for src, name in cols.items()}).withColumn(
        "_first", F.row_number().over(w) == 1)
    # Last row of each segment (grouped on the window's own partitioning, so no new
    # shuffle), then the last row of the segment before it.
    last = inner.groupBy(key, SEG).agg(F.max_by(F.struct(*[F.col(s).alias(s) for s in cols]), F.struct(*order)).alias("_last"))
    prev = last.select(key, SEG, F.lag("_last", 1).over(Window.partitionBy(key).orderBy(SEG)).alias("_prev"))
    joined = _join_same(inner, prev, [key, SEG], "left")
    fixed = {name: F.when(F.col("_first"), F.col(f"_prev.{src}")).otherwise(F.col(name)) for src, name in cols.items()}
    return joined.withColumns(fixed).drop(SEG, "_first", "_prev")


def lag_columns(df: DataFrame, key: str, order: list[str], cols: dict[str, str],
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Attach the previous row's columns in ``order`` within each key (NULL first)."""
    normal, hot, n = split_hot(df, key, hot_rows)
    out_cols = df.columns + list(cols.values())
    if hot is None:
        return _lag_plain(normal, key, order, cols).select(*out_cols)
    return _lag_plain(normal, key, order, cols).select(*out_cols).unionByName(
        _lag_segmented(hot, key, order, cols, n).select(*out_cols))


def _aged_plain(df: DataFrame, key: str, ts: str, value: str, age_seconds: int, tie: str, name: str) -> DataFrame:
    frame = (
        f"sum(CAST(`{value}` AS DOUBLE)) OVER (PARTITION BY `{key}` ORDER BY `{ts}` "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{int(age_seconds)}' SECOND PRECEDING)"
    )
    first = F.row_number().over(Window.partitionBy(key).orderBy(ts, tie)) == 1
    return df.withColumn(name, F.when(~first, F.coalesce(F.expr(frame), F.lit(0.0))))


def _aged_segmented(df: DataFrame, key: str, ts: str, value: str, age_seconds: int, tie: str, name: str,
                    n: int | None = None) -> DataFrame:
    """As-of form: the sum for a row is its key's running total at (its time - age).

    Every row becomes a point (time, value) and a question at (time - age) that
    carries the row itself.  Points and questions are range-partitioned together by
    time; a running sum runs within each segment, and the totals of earlier segments
    come from a per-segment summary.  Points sort before questions at equal times,
    so an age of exactly ``age_seconds`` counts.  The key's first row in (time, tie)
    order -- one copy of it, if it repeats -- gets NULL.
    """
    age_us = int(age_seconds) * 1_000_000
    row = F.struct(*[F.col(c) for c in df.columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    t = F.unix_micros(F.col(ts))
    points = df.select(key, t.alias("_t"), F.lit(0).alias("_kind"), F.col(value).cast("double").alias("_v"),
                       F.lit(None).cast(row_type).alias("_p"))
    asks = df.select(key, (t - F.lit(age_us)).alias("_t"), F.lit(1).alias("_kind"), F.lit(0.0).alias("_v"),
                     row.alias("_p"))
    lead = df.groupBy(key).agg(F.min(F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"))).alias("_min"))
    seg = _join_same(segments(points.unionByName(asks), key, ["_t", "_kind"], 2 * n if n else None), lead, [key])
    is_lead = ((F.col("_kind") == 1) & (F.col(f"_p.{ts}") == F.col("_min.t")) & (F.col(f"_p.{tie}") == F.col("_min.k")))
    w = Window.partitionBy(key, SEG).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = seg.withColumn("_lead", F.coalesce(is_lead, F.lit(False)).cast("int")).withColumns(
        {"_run": F.sum("_v").over(w), "_leads": F.sum("_lead").over(w)})
    totals = seg.groupBy(key, SEG).agg(F.sum("_v").alias("_total"))
    before = totals.select(key, SEG, F.coalesce(
        F.sum("_total").over(Window.partitionBy(key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0)).alias("_before"))
    answers = _join_same(running.where(F.col("_kind") == 1), before, [key, SEG])
    first = (F.col("_lead") == 1) & (F.col("_leads") == 1)
    return answers.select("_p.*", F.when(~first, F.col("_run") + F.col("_before")).alias(name))


def aged_sum(df: DataFrame, key: str, ts: str, value: str, age_seconds: int, tie: str = "_id",
             name: str = "aged_sum", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per key: sum of values of rows at least ``age_seconds`` older than each row,
    from 0.0; NULL on the key's first row in (time, tie) order."""
    normal, hot, n = split_hot(df, key, hot_rows)
    out_cols = df.columns + [name]
    if hot is None:
        return _aged_plain(normal, key, ts, value, age_seconds, tie, name).select(*out_cols)
    return _aged_plain(normal, key, ts, value, age_seconds, tie, name).select(*out_cols).unionByName(
        _aged_segmented(hot, key, ts, value, age_seconds, tie, name, n).select(*out_cols))


#: Running values are computed within stretches of this many seconds first.
STRETCH_SECONDS = 3600


def running(df: DataFrame, keys: list[str], ts: str, values: dict[str, Column], how: str,
            stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Per key in time order, the running ``"max"`` or ``"sum"`` of each value up to a row's time,
    all rows of that very time included.

    Time is cut into stretches, so a busy key is spread over many tasks: each stretch runs on
    its own, and only its last value travels to the later ones.  Both steps read the rows, which
    are checkpointed so that they are computed once.  NULL is a key of its own, and NULL values
    count for nothing.
    """
    from millrace import session

    session.shared_dir(df.sparkSession)
    combine = F.greatest if how == "max" else (lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    fold = F.max if how == "max" else F.sum
    stretch = F.floor(F.unix_seconds(F.col(ts)) / stretch_seconds)
    within = Window.partitionBy(*keys, SEG).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stored = df.withColumn(SEG, stretch).withColumns({f"_in_{name}": value for name, value in values.items()}).checkpoint()
    rows = stored.withColumns({name: fold(f"_in_{name}").over(within) for name in values})
    last = stored.groupBy(*keys, SEG).agg(*[fold(f"_in_{name}").alias(f"_all_{name}") for name in values])
    earlier = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, SEG]], *[fold(f"_all_{name}").over(earlier).alias(f"_before_{name}") for name in values])
    same = [rows[c].eqNullSafe(carried[f"_of_{c}"]) for c in [*keys, SEG]]
    return rows.join(carried, same).select(*df.columns, *[combine(F.col(name), F.col(f"_before_{name}")).alias(name) for name in values])
