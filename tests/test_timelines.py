"""Values carried forward, spells, ranked sums and outliers against plain versions, on rows
made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from millrace.operators import ranked
from millrace.operators.keyed import look_up
from millrace.plans import telemetry

START = dt.datetime(2024, 3, 5, 23, 0)


def test_earlier_sums_of_nothing():
    import numpy as np

    none = np.empty(0, np.int64)
    assert ranked.earlier_sums(none, none, none, none).tolist() == []


def test_outliers_equal_two_passes(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["busy"] * 5 + ["m1", "m2"]), i, rng.gauss(10, 1) if rng.random() < 0.97 else 40.0, 0.1) for i in range(900)]
    rows += [("m1", 900, None, 0.1), ("m2", 901, math.nan, 0.1), ("lone", 902, 5.0, 0.1), (None, 903, 7.0, 0.1)]
    found = {r.i: r for r in telemetry.outliers(spark.createDataFrame(rows, "machine string, i int, volt double, same double"), "machine", ["volt", "same"]).collect()}
    expected = {}
    for machine in ("busy", "m1", "m2"):
        values = [r[2] for r in rows if r[0] == machine and r[2] is not None and not math.isnan(r[2])]
        mean, deviation = statistics.fmean(values), statistics.stdev(values)
        expected |= {r[1]: (r[2] - mean) / deviation for r in rows if r[0] == machine and r[2] in values and abs(r[2] - mean) > 3 * deviation}
    assert {i: r.score for i, r in found.items()} == pytest.approx(expected) and {r.signal for r in found.values()} == {"volt"} and len(found) > 5


def test_look_up_of_frequent_and_null_keys(spark):
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else i % 2 if i < 2900 else i) for i in range(3000)], "i int, k int")
    table = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("i").alias("last"))
    found = {r.i: r.last for r in look_up(rows, table, "k").collect()}
    last = {r.k: r.last for r in table.collect()}
    assert found == {r.i: last[r.k] for r in rows.collect()} and len(found) == 3000


def test_history_takes_a_file_once(spark, scratch):
    """Files that land again under other names, in any order, add nothing."""
    day = lambda d: dt.datetime(2024, 3, d, 12)
    first = ["2024-03-04 00:00:01, 7 ,1.0,2.0,,NaN", "datetime,machineID,volt,rotate,pressure,vibration", "2024-03-04 00:00:01,7,1.5,2.0,,NaN"]
    again = ["03/04/2024 00:00:01,7, 1.0,2.0,,NaN", "2024-03-05 00:00:01,7,1.0,2.0,3.0,4.0", "2024-03-05 00:00:01,7,x,2.0,3.0,4.0", "bad,7,1,2,3,4", "2024-03-05 00:00:01, ,1,2,3,4"]
    lines = lambda name, texts, landed: spark.createDataFrame([(name, i, t, landed) for i, t in enumerate(texts)], "file_name string, line_no int, line string, landed_at timestamp")
    history, quarantine = f"{scratch}/history", f"{scratch}/quarantine"
    loads = [lines("a", first, day(6)), lines("b", again, day(7)), lines("a_resend", first, day(8)), lines("b", again, day(7)), lines("early", first, day(5))]
    for load in loads:
        telemetry.load_history(load, history, quarantine)
    found = {(r.event_time.day, r.machineID, r.volt): r.landed_at.day for r in telemetry.read_history(spark, history).collect()}
    assert found == {(4, "7", 1.0): 5, (4, "7", 1.5): 5, (5, "7", 1.0): 7}
    assert sorted((r.file_name, r.reason) for r in spark.read.parquet(quarantine).collect()) == [
        ("a", "header"), ("a_resend", "header"), ("b", "bad_number"), ("early", "header")]
