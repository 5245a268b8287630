"""Payload and telemetry line decoding on inputs built here, malformed ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from millrace.operators import messages
from millrace.plans import telemetry

# Payloads below are made up for the test, several deliberately malformed.
PAYLOADS = [
    ('{"ts": "2024-03-05 13:22:41.123456", "machine_name": " M_01", "temp": 51.2, "fw": 3}', "ok"),
    ('{"ts": "2024-03-05 13:22:41", "machine_name": "m", "temp": "hot"}', "word"),
    ('{"ts": "bad", "machine_name": "m", "temp": 1}', "bad_ts"),
    ('{"ts": "2024-02-30 10:00:00", "machine_name": "m", "temp": 1}', "impossible"),
    ('{"ts": "2024-03-05T13:22:41.5", "machine_name": "m", "temp": NaN}', "nan_token"),
    ('{"ts": "2024-03-05 13:22:41", "machine_name": "m", "temp": "NaN"}', "nan_text"),
    ('{"ts": "2024-03-05 13:22:41", "machine_name": "m", "temp": "51.2"}', "quoted"),
    ('{"ts": "2024-03-05 13:22:41", "machine_name": "m", "humd": 40}', "wrong_topic"),
    ('{"ts": "2024-03-05 13:22:41.0995", "machi', "truncated"),
    ("", "empty"), ("not json", "text"), ("null", "null"), ("[]", "array"),
]


def _decode(spark, topic="topic-machine1"):
    rows = [(topic, 0, i, dt.datetime(2024, 3, 5, 14), bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    out = messages.decode_readings(df).orderBy("offset").collect()
    return {PAYLOADS[r.offset][1]: r for r in out}


def test_every_message_gives_one_row(spark):
    assert len(_decode(spark)) == len(PAYLOADS)


def test_fields_follow_the_payload_rules(spark):
    r = _decode(spark)
    assert r["ok"].timestamp == dt.datetime(2024, 3, 5, 13, 22, 41, 123456)
    assert r["ok"].machine == " M_01" and r["ok"].temperature == 51.2
    assert r["word"].temperature is None and r["word"].machine == "m" and r["word"].timestamp is not None
    assert r["bad_ts"].timestamp is None and r["bad_ts"].temperature == 1.0
    assert r["impossible"].timestamp is None
    assert r["nan_token"].timestamp == dt.datetime(2024, 3, 5, 13, 22, 41, 500000)
    assert math.isnan(r["nan_token"].temperature) and math.isnan(r["nan_text"].temperature)
    assert r["quoted"].temperature is None
    assert r["wrong_topic"].temperature is None and r["wrong_topic"].humidity is None
    for k in ["truncated", "empty", "text", "null", "array"]:
        assert (r[k].timestamp, r[k].machine, r[k].temperature) == (None, None, None), k


def test_quality_checks_and_quarantine(spark):
    rows = [("topic-machine1", 0, i, dt.datetime(2024, 3, 5, 14), bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    reasons = {PAYLOADS[r.offset][1]: r.reason for r in messages.quarantine_reason(messages.record_checks(df)).collect()}
    assert reasons == {"word": "no_measure", "bad_ts": "bad_time", "impossible": "bad_time", "quoted": "no_measure",
                       "wrong_topic": "no_measure", "truncated": "not_object", "empty": "not_object",
                       "text": "not_object", "null": "not_object", "array": "not_object"}
    report = messages.quality_report(df).first()
    assert (report.records, report.not_object, report.wrong_field, report.late) == (13, 5, 1, 6)


def test_telemetry_line_rules(spark):
    # Lines made up for the test, covering each malformed shape.
    lines = ["2024-03-04 00:00:16,1002,165.5,405.9,105.3,35.4", "2024-03-04 00:00:16, 7, 1.5 , n/a, 1.2.3, -",
             "datetime,machineID,volt,rotate,pressure,vibration", ",7,1.5", "x,y,1,2,3,4,spare", "", "   ",
             "a,b,NaN,Inf,1d,Infinity"]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no int, line string")
    out = {r.line_no: r for r in telemetry.decode_lines(df).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 8]
    assert out[1].volt == 165.5 and out[1].machineID == "1002"
    assert out[2].machineID == " 7" and out[2].volt == 1.5 and (out[2].rotate, out[2].pressure, out[2].vibration) == (None,) * 3
    assert (out[3].datetime, out[3].machineID, out[3].volt) == ("datetime", "machineID", None)
    assert out[4].datetime is None and out[4].volt == 1.5 and out[4].rotate is None
    assert out[5].vibration == 4.0
    assert math.isnan(out[8].volt) and (out[8].rotate, out[8].pressure, out[8].vibration) == (None,) * 3
    q = {r.line_no: r.reason for r in telemetry.line_quarantine(df).collect()}
    assert q == {2: "bad_number", 3: "header", 4: "short", 5: "long", 6: "blank", 7: "blank", 8: "bad_number"}


def test_datetime_layouts(spark):
    from millrace.functions import times

    texts = ["2024-03-05 13:22:41", "03/05/2024 13:22:41", "03/05/2024 01:22:41 PM", "2024-02-30 10:00:00", "", None, "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(times.parse_timestamp("t", times.DATETIME_PATTERNS).alias("e")).collect()]
    want = dt.datetime(2024, 3, 5, 13, 22, 41)
    assert got == [want, want, want, None, None, None, None]


def test_fanout_decodes_back(spark):
    docs = spark.createDataFrame(
        [("d1", dt.datetime(2024, 3, 5, 1, 2, 3, 456789), None, 20.5, None, None),
         ("d2", dt.datetime(2024, 3, 5, 1, 2, 4), "m2", None, 40.0, 990.5),
         ("d3", dt.datetime(2024, 3, 5, 1, 2, 5), "m3", None, None, None)],
        "_id string, timestamp timestamp, machine string, temperature double, humidity double, pression double")
    msgs = messages.fanout(docs, keep=["_id"])
    assert sorted((r._id, r.topic) for r in msgs.collect()) == [
        ("d1", "topic-machine1"), ("d2", "topic-machine2"), ("d2", "topic-machine3")]
    as_log = msgs.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.col("value").cast("binary").alias("value"), "_id")
    back = {(r._id, r.topic): r for r in messages.decode_readings(as_log, keep=["_id", "topic"]).collect()}
    d1 = back[("d1", "topic-machine1")]
    assert d1.timestamp == dt.datetime(2024, 3, 5, 1, 2, 3, 456789) and d1.machine is None and d1.temperature == 20.5
    assert back[("d2", "topic-machine3")].pression == 990.5


def test_infinities_and_trailing_text_are_no_readings(spark):
    # Payloads made up for the test.
    texts = ['{"temp": "Infinity"}', '{"temp": -Infinity}', '{"temp": 1.5} more', '{"temp": NaN}', '{"temp": 2.5}', '{"temp": 1},{"temp": 2}']
    from millrace.functions import payloads as p
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.struct(*p.unrouted_fields(p.parse_payload(F.col("t"), "temp", "humd", "pres"))).alias("r"), p.is_json_object(F.col("t")).alias("ok")).collect()
    assert [str(x.r.temperature) for x in rows] == ["None", "None", "None", "nan", "2.5", "None"]
    assert [x.ok for x in rows][2::2] == [False, True] and not rows[5].ok
