"""Screening, clamping, filling and projection on rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from millrace.operators import cleaning
from millrace.plans import process


def test_screening_edges(spark):
    values = [-1.0, 0.0, 220.0, 250.0, 282.0, 283.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "T_data_1_1 double")
    out = process.screen(df).collect()
    kept = [r.T_data_1_1 for r in out]
    assert len(kept) == 7 and -1.0 not in kept
    flags = {("nan" if r.T_data_1_1 is not None and math.isnan(r.T_data_1_1) else r.T_data_1_1): (r.in_range, r.above_250)
             for r in out}
    assert flags == {0.0: (False, 0), 220.0: (True, 0), 250.0: (True, 0), 282.0: (True, 1), 283.0: (False, 1),
                     None: (None, 0), "nan": (False, 1)}


def test_clamp_keeps_null_and_sends_nan_to_top(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 50.0, 150.0, None, float("nan")]], "h double")
    assert [r.c for r in df.select(cleaning.clamp("h", 0, 100).alias("c")).collect()] == [0.0, 50.0, 100.0, None, 100.0]


def test_fill_and_replace_touch_only_named_columns(spark):
    df = spark.createDataFrame([(10, None, 10.0), (3, float("nan"), None)], "line_no int, a double, b double")
    filled = cleaning.fill_nulls(df, 50.0, subset=["a", "b"]).collect()
    assert [(r.line_no, r.a, r.b) for r in filled] == [(10, 50.0, 10.0), (3, 50.0, 50.0)]
    replaced = cleaning.replace_values(df, 10.0, 20.0, subset=["a", "b"]).collect()
    assert replaced[0].line_no == 10 and replaced[0].b == 20.0 and replaced[1].b is None and math.isnan(replaced[1].a)


def test_select_regex_and_nested(spark):
    df = spark.createDataFrame([("k", 1.0, 2.0, 3.0)], "file_name string, volt double, rotate double, vibration double")
    assert cleaning.select_regex(df, "^v.*", keep=["file_name"]).columns == ["file_name", "volt", "vibration"]
    nested = df.select(F.struct("volt", "rotate").alias("r"))
    assert cleaning.select_nested(nested, ["r.volt"]).columns == ["r_volt"]
    assert cleaning.expand_struct(nested, "r").columns == ["volt", "rotate"]


def test_rename_and_drop_with_dotted_names(spark):
    df = spark.createDataFrame([(1, "good", "x")], "`data.quantity` int, `data.type` string, _class string")
    out = cleaning.rename_and_drop(df, {"data.type": "type", "data.quantity": "quantity", "missing": "m"}, ["_class"])
    assert out.columns == ["quantity", "type"]
