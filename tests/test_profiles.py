"""Machine profile, summaries and counts on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from millrace.operators import profiles

SCHEMA = "machineID string, volt double, rotate double, pressure double, vibration double"


def test_machine_profile_keeps_only_fully_defined_profiles(spark):
    rows = [
        ("1", 1.0, 2.0, 3.0, 1.0), ("1", 2.0, 4.0, 2.0, 3.0), ("1", 3.0, 6.0, 1.0, 2.0),
        ("2", 1.0, 2.0, 3.0, 4.0),                                   # a single reading
        ("3", 5.0, 1.0, 2.0, 3.0), ("3", 5.0, 2.0, 3.0, 4.0),        # constant volt
        (None, 1.0, 2.0, 3.0, 4.0), (None, 2.0, 3.0, 4.0, 5.0),      # no machine id
        ("machineID", None, None, None, None),                       # a header line read as data
        ("4", 1.0, 2.0, 3.0, 4.0), ("4", float("nan"), 3.0, 4.0, 5.0),  # NaN volt
    ]
    out = profiles.machine_profile(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.machineID for r in out] == ["1"]
    r = out[0]
    assert (r.avg_volt, r.min_volt, r.max_volt) == (2.0, 1.0, 3.0)
    got = [r.corr_volt_rotate, r.corr_volt_vibration, r.corr_volt_pressure,
           r.corr_rotate_vibration, r.corr_rotate_pressure, r.corr_pressure_vibration]
    assert got == pytest.approx([1.0, 0.5, -1.0, 0.5, -1.0, -0.5])


def test_correlation_is_null_for_constant_and_single_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 2.0), ("b", 3.0, 4.0)], "k string, x double, y double")
    out = {r.k: r.c for r in df.groupBy("k").agg(profiles.correlation("x", "y").alias("c")).collect()}
    assert out == {"a": None, "b": None}


def test_describe_columns_types_and_nan(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, None), (float("nan"), None)], "a double, b double")
    out = {r.column: r for r in profiles.describe_columns(df, ["a", "b"]).collect()}
    assert out["a"]["count"] == 3 and math.isnan(out["a"].mean) and math.isnan(out["a"]["max"]) and out["a"]["min"] == 1.0
    assert out["b"]["count"] == 1 and out["b"].mean == 5.0 and out["b"].stddev is None


def test_row_counts_treat_nulls_and_nan_as_equal(spark):
    rows = [(1, None, float("nan")), (1, None, float("nan")), (2, "x", 1.0), (2, "x", 1.0), (2, "x", 2.0)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    r = profiles.row_counts(df).first()
    assert (r.total_rows, r.distinct_rows) == (5, 3)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(20000).select((F.col("id") % 7000).alias("a"), (F.col("id") % 3).alias("b"))
    exact = df.distinct().count()
    est = profiles.approx_distinct_rows(df).first().distinct_estimate
    assert abs(est - exact) / exact < 0.05


def test_approx_distinct_tells_null_positions_apart(spark):
    rows = [(None, f"v{i}") for i in range(300)] + [(f"v{i}", None) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string")
    est = profiles.approx_distinct_rows(df).first().distinct_estimate
    assert abs(est - 600) / 600 < 0.05


def test_throughput_null_rates_for_zero_span(spark):
    df = spark.createDataFrame(
        [("t", "2024-01-01 00:00:00", b"abc"), ("u", "2024-01-01 00:00:00", b"ab"), ("u", "2024-01-01 00:00:02", b"abcd")],
        "topic string, ts string, value binary",
    ).withColumn("ts", F.col("ts").cast("timestamp"))
    out = {r.topic: r for r in profiles.throughput(df, "topic", "ts", payload="value").collect()}
    assert out["t"].msgs_per_sec is None and out["t"].mb_per_sec is None and out["t"].bytes == 3
    assert out["u"].msgs_per_sec == 1.0 and out["u"].mb_per_sec == pytest.approx(6 / 2 / 1048576)


def test_constant_signal_stays_null_across_empty_partials(spark):
    """Partitions holding only incomplete pairs merge in empty moments; a constant
    signal must still give a NULL correlation."""
    import random

    rng = random.Random(7)
    # Two partials of 11 rows: 400 / 11 * 11 is not exactly 400 in floating point.
    rows = [("m", rng.uniform(100, 200), 400.0) for _ in range(22)]
    df = spark.createDataFrame(rows, "k string, y double, x double").repartition(2)
    got = df.groupBy("k").agg(profiles.correlation("y", "x").alias("c"), F.count("x").alias("n")).first()
    assert got.n == 22 and got.c is None
