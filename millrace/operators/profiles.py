"""Aggregations: per-key signal statistics and correlations, summaries, counts, rates.

All of them are single ``groupBy().agg()`` plans: Spark combines partial aggregates
map-side, so a hot key costs one partial row per task, not one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas


def _constant(values: Column) -> Column:
    """True when the non-NULL values are all equal (also for a single value).  Decided
    from min and max, so it is exact whatever order partial aggregates merge in."""
    return (F.min(values) == F.max(values)) & ~F.isnan(F.max(values))


def correlation(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when either side has zero variance there or there are fewer than two rows;
    NaN when a value is NaN.  Written from the regression sums so that a constant
    signal yields NULL instead of a division error, in batch and streaming alike.
    Zero variance is tested on min and max rather than on the merged moment: merging
    an empty partial moment can leave a constant signal with a variance of a few
    ulps, which would turn NULL into a meaningless correlation.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    a_paired, b_paired = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    flat = _constant(a_paired) | _constant(b_paired)
    return F.when(~flat, F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))))


def signal_stat_columns(signals: list[str]) -> list[Column]:
    cols = []
    for s in signals:
        cols += [F.avg(s).alias(f"avg_{s}"), F.min(s).alias(f"min_{s}"), F.max(s).alias(f"max_{s}")]
    return cols


def correlation_columns(pairs: list[tuple[str, str]]) -> list[Column]:
    return [correlation(a, b).alias(f"corr_{a}_{b}") for a, b in pairs]


def signal_stats(df: DataFrame, key: str, signals: list[str]) -> DataFrame:
    """avg_, min_, max_ of each signal per key; NULLs are skipped."""
    return df.groupBy(key).agg(*signal_stat_columns(signals))


def signal_correlations(df: DataFrame, key: str, pairs: list[tuple[str, str]]) -> DataFrame:
    return df.groupBy(key).agg(*correlation_columns(pairs))


def machine_profile(df: DataFrame, key: str = "machineID", signals: list[str] | None = None,
                    pairs: list[tuple[str, str]] | None = None, complete_only: bool = True) -> DataFrame:
    """Per machine: avg/min/max of each signal and the pairwise correlations, in one
    aggregation; then only fully defined profiles (no NULL, no NaN) are kept."""
    signals = signals or schemas.TELEMETRY_SIGNALS
    pairs = pairs or schemas.PROFILE_PAIRS
    prof = df.groupBy(key).agg(*signal_stat_columns(signals), *correlation_columns(pairs))
    return prof.na.drop(how="any") if complete_only else prof


def group_means(df: DataFrame, key: str, signals: list[str]) -> DataFrame:
    return df.groupBy(key).agg(*[F.avg(s).alias(f"avg_{s}") for s in signals])


GROUP_MEANS_SQL = "SELECT {key}, {aggs} FROM {view} GROUP BY {key}"


def group_means_sql(spark, view: str, key: str, signals: list[str]) -> DataFrame:
    """The same means written as SQL over a registered view."""
    aggs = ", ".join(f"avg({s}) AS avg_{s}" for s in signals)
    return spark.sql(GROUP_MEANS_SQL.format(key=key, aggs=aggs, view=view))


def group_count(df: DataFrame, keys: list[str] | str) -> DataFrame:
    return df.groupBy(keys).count()


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Typed summary, one row per column: count (non-NULL, NaN included), mean, sample
    stddev, min, max.  One aggregation pass over the data, then an unpivot of the
    single result row."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").cast("double").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").cast("double").alias("min"), F.col(f"{c}__max").cast("double").alias("max"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def row_counts(df: DataFrame) -> DataFrame:
    """Total rows and exact distinct rows (NULLs and NaNs compare equal)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))


def approx_distinct_rows(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of the distinct rows: one pass, fixed memory per task.

    Row hashing skips NULL fields, so a mask of which fields are NULL is hashed with
    the row; otherwise rows that differ only in where their NULLs sit would collide.
    """
    mask = F.concat_ws("", *[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns])
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns], mask.alias("_nulls"))
    return df.agg(F.approx_count_distinct(row, rsd).cast("double").alias("distinct_estimate"))


def throughput(df: DataFrame, key: str, ts: str, payload: str | None = None, message_size: int = 140,
               size_col: str | None = None) -> DataFrame:
    """Messages per second and MB per second over the span of ``ts`` per key.

    Bytes are the real payload lengths when a payload column (or a column of its
    byte lengths) is given, else a fixed size per message.  Rates are NULL for a
    zero span.
    """
    if size_col:
        size = F.col(size_col)
    else:
        size = F.octet_length(F.col(payload)) if payload else F.lit(message_size)
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes"),
        ((F.unix_micros(F.max(ts)) - F.unix_micros(F.min(ts))) / F.lit(1e6)).alias("seconds"),
    )
    return agg.select(
        key, "messages", "bytes", "seconds",
        F.try_divide(F.col("messages").cast("double"), F.col("seconds")).alias("msgs_per_sec"),
        (F.try_divide(F.col("bytes").cast("double"), F.col("seconds")) / F.lit(1048576.0)).alias("mb_per_sec"),
    )
