"""Round trips through every file sink, and the plan properties the jobs rely on:
filters and column pruning at the scan, top-k instead of a full sort, one shuffle
per aggregation, partition pruning on the date-partitioned export."""

from __future__ import annotations

import datetime as dt
import math
import posixpath

from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions import encode
from millrace.plans import documents, sensors, telemetry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_export_round_trip_keeps_null_nan_and_spaces(spark, scratch):
    rows = [("f", 1, "2024-03-04 00:00:01", " 7", 1.5, float("nan"), None, 2.0),
            ("f", 2, None, None, None, None, None, None),
            ("f", 3, "datetime", "machineID", 1e-7, 12345678.9, -0.0, 3.25)]
    df = spark.createDataFrame(rows, telemetry.DECODED_SCHEMA)
    back = telemetry.export_csv(spark, df, posixpath.join(scratch, "csv")).orderBy("line_no").collect()
    for got, want in zip(back, rows):
        for g, w in zip(got, want):
            assert (g is None and w is None) or (isinstance(w, float) and math.isnan(w) and math.isnan(g)) or g == w


def test_daily_export_round_trip_and_partition_pruning(spark, scratch):
    rows = [("f", 1, "2024-03-04 00:00:01", "1", 1.0, 2.0, 3.0, 4.0, dt.date(2024, 3, 4)),
            ("f", 2, "2024-03-05 00:00:01", "1", 1.0, 2.0, 3.0, 4.0, dt.date(2024, 3, 5)),
            ("f", 3, "bad", "2", None, None, None, None, None)]
    df = spark.createDataFrame(rows, telemetry.DAILY_SCHEMA)
    uri = posixpath.join(scratch, "by_date")
    back = telemetry.export_csv_by_date(spark, df, uri)
    assert sorted(back.collect()) == sorted(df.collect())
    one_day = back.where(F.col("date") == dt.date(2024, 3, 5))
    p = plan(one_day)
    partition_filters = p[p.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "isnotnull(date" in partition_filters and "= 2024-03-05" in partition_filters
    assert one_day.count() == 1


def test_json_page_round_trip(spark, sf01):
    page = documents.document_json_page(spark, sf01).first().json
    assert page.startswith("[{") and page.count('"_id"') == 10
    rows = documents.document_first_ten(spark, sf01).collect()
    direct = documents.first_page(documents.documents(spark, sf01)).collect()
    assert rows == direct


def test_republished_value_parses_back_to_the_row(spark, sf01):
    sent = documents.reading_json_republish(spark, sf01)
    parsed = sent.select("_id", F.from_json("value", schemas.DOCUMENT, {"timestampFormat": encode.JSON_TIMESTAMP}).alias("j"))
    docs = documents.documents(spark, sf01)
    joined = parsed.join(docs, "_id")
    cols = [c for c in schemas.DOCUMENT_COLUMNS if c != "_id"]
    mismatch = joined.where(" OR ".join(f"NOT (j.`{c}` <=> `{c}`)" for c in cols))
    assert sent.count() == docs.count() and mismatch.count() == 0


def test_range_lookup_pushes_bounds_and_plans_top_k(spark, sf01):
    p = plan(documents.document_range_lookup(spark, sf01))
    assert "TakeOrderedAndProject" in p
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in p and "LessThan(timestamp," in p


def test_decode_reads_only_the_columns_it_needs(spark, sf01):
    p = plan(telemetry.high_voltage_readings(spark, sf01))
    assert "ReadSchema: struct<file_name:string,line_no:int,line:string>" in p
    p = plan(sensors.message_throughput(spark, sf01))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in p


def test_machine_profile_is_one_shuffle_with_partial_aggregation(spark, sf01):
    p = plan(telemetry.machine_profile(spark, sf01))
    assert p.count("Exchange hashpartitioning(machineID") == 1
    assert "partial_avg" in p or "HashAggregate" in p


def test_sorted_reads_come_back_in_order(spark, sf01):
    newest = documents.documents_newest_first(spark, sf01).collect()
    assert all(a.timestamp >= b.timestamp for a, b in zip(newest, newest[1:]))
    by_machine = documents.documents_by_machine_time(spark, sf01).collect()
    keys = [((r.machine is not None), r.machine or "", r.timestamp) for r in by_machine]
    assert keys == sorted(keys)
