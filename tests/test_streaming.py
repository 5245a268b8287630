"""Streaming jobs over small folders built here: late data in both output modes,
restarts that neither lose nor repeat records, and stream results equal to batch."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators import messages
from millrace.plans import staged
from millrace.sources.messages import feed_line
from millrace.streaming import keyed, windows

UTC = dt.timezone.utc


def local(path: str) -> str:
    return urlparse(path).path if path.startswith("file:") else path


def land(folder: str, name: str, table: pa.Table, order: int) -> None:
    """Write one file into a watched folder with a modification time that fixes its order."""
    os.makedirs(local(folder), exist_ok=True)
    path = os.path.join(local(folder), name)
    pq.write_table(table, path)
    stamp = 1_700_000_000 + order
    os.utime(path, (stamp, stamp))


READING_ARROW = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
                           ("machine", pa.string()), ("temperature", pa.float64())])
READING_SPARK = "partition int, offset bigint, timestamp timestamp, machine string, temperature double"

LATE_BATCHES = [
    [("00:00:10", 10.0), ("00:00:50", 20.0)],
    [("00:05:00", 30.0)],
    [("00:06:00", 40.0), ("00:04:30", 50.0)],
    [("00:00:30", 90.0)],
    [("00:10:00", 60.0)],
]


def land_late_batches(folder: str) -> None:
    offset = 0
    for i, batch in enumerate(LATE_BATCHES):
        rows = []
        for clock, value in batch:
            h, m, s = map(int, clock.split(":"))
            rows.append({"partition": 0, "offset": offset, "timestamp": dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC),
                         "machine": "m1", "temperature": value})
            offset += 1
        land(folder, f"batch{i}.parquet", pa.Table.from_pylist(rows, READING_ARROW), i)


def window_means(df):
    return {r.window_start.strftime("%H:%M"): r.avg_temperature for r in df.collect()}


LOG_ARROW = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                       ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
                       ("key", pa.binary()), ("value", pa.binary())])


def log_rows(start: int, n: int, topic: str = "topic-machine1"):
    field = schemas.TOPIC_MEASURES[topic][0]
    rows = []
    for i in range(start, start + n):
        ts = dt.datetime(2024, 3, 5, 10, 0, tzinfo=UTC) + dt.timedelta(seconds=i)
        payload = f'{{"ts": "{ts:%Y-%m-%d %H:%M:%S.%f}", "machine_name": "m{i % 3}", "{field}": {i}.5}}'
        rows.append({"topic": topic, "partition": i % 2, "offset": i, "timestamp": ts + dt.timedelta(milliseconds=50),
                     "timestampType": 0, "key": None, "value": payload.encode()})
    return rows


def telemetry_lines_files(folder: str):
    # Lines made up for the test: a header line, a constant-rotate machine, malformed fields.
    texts = [
        ["datetime,machineID,volt,rotate,pressure,vibration", "2024-03-04 00:00:01,1,1.0,2.0,3.0,1.0",
         "2024-03-04 00:00:02,1,2.0,4.0,2.0,3.0", "2024-03-04 00:00:03,2,5.0,7.0,2.0,3.0"],
        ["2024-03-04 00:00:04,1,3.0,6.0,1.0,2.0", "2024-03-04 00:00:05,2,6.0,7.0,3.0,4.0", "",
         "2024-03-04 00:00:06,3,1.0,n/a,1.0,2.0"],
        ["2024-03-04 00:00:07,3,2.0,5.0,2.0,3.0,spare", "2024-03-04 00:00:08,3,3.0,4.0,4.0,1.0",
         "2024-03-04 00:00:09,1,4.5,1.0,0.5,2.5"],
    ]
    os.makedirs(local(folder), exist_ok=True)
    for i, lines in enumerate(texts):
        path = os.path.join(local(folder), f"telemetry_{i}.csv")
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return [l for lines in texts for l in lines]


def test_keyed_upsert_keeps_last_write(spark, scratch):
    base = dt.datetime(2024, 3, 5, 10, 0)
    rows = [("m1", base, "topic-machine1", 1.0, None, None, base, 0, 1),
            ("m1", base, "topic-machine2", None, 5.0, None, base + dt.timedelta(seconds=1), 0, 2),
            ("m2", base, "topic-machine1", 2.0, None, None, base, 1, 7),
            ("m2", base, "topic-machine1", 3.0, None, None, base, 1, 9),
            (None, base, "topic-machine1", 4.0, None, None, base, 1, 10)]
    df = spark.createDataFrame(rows, "machine string, timestamp timestamp, topic string, temperature double, "
                                     "humidity double, pression double, broker_time timestamp, partition int, offset bigint")
    table = posixpath.join(scratch, "keyed")
    keyed.upsert_batches(table)(keyed.keyed_rows(df.where("offset < 8")), 0)
    keyed.upsert_batches(table)(keyed.keyed_rows(df.where("offset >= 8")), 1)
    out = {r.machine: r for r in keyed.read_keyed(spark, table).collect()}
    assert set(out) == {"m1", "m2"}
    assert out["m1"].topic == "topic-machine2" and out["m1"].temperature is None and out["m1"].humidity == 5.0
    assert out["m2"].temperature == 3.0


def test_text_feed_over_restarts(spark, scratch):
    """Payload lines made up for the test, with line breaks, tabs and percent signs."""
    payloads = ['{"ts": "2024-03-05 10:00:00", "machine_name": "a%0Ab",\n "temp": 1.5}', '{"machine_name": "t\\tb",\r\n"humd": 2, "pres": "NaN"}',
                "", "100% no JSON", '{"machine_name": "broken\nname", "temp": 3}', '{"temp": Infinity, "humd": "-INF", "pres": 1e2}']
    folder, table, ck = (posixpath.join(scratch, p) for p in ("landed", "readings", "ck"))
    rows = spark.createDataFrame([("feed", 0, i, p) for i, p in enumerate(payloads)], "topic string, partition int, offset long, value string")
    for some in (rows.where("offset > 2"), rows.where("offset < 4"), rows.where("offset = 5")):
        line = feed_line(F.col("value"), F.col("topic"), F.col("partition"), F.col("offset"))
        some.select(line.alias("value")).write.mode("append").text(folder)
        stored = staged.ingest_text_feed(spark, folder, table, ck)
    found = {r.offset: (r.machine, r.temperature, r.humidity, str(r.pression)) for r in stored.collect()}
    assert stored.count() == 6 and found == {0: ("a%0Ab", 1.5, None, "None"), 1: ("t\tb", None, 2.0, "nan"), 2: (None, None, None, "None"),
                                             3: (None, None, None, "None"), 4: (None, None, None, "None"), 5: (None, None, None, "100.0")}
    assert sorted(map(str, stored.collect())) == sorted(map(str, staged.decode_text_feed(spark, folder).dropDuplicates().collect()))


def test_csv_payloads_over_a_restart(spark, scratch):
    """CSV payloads made up for the test: quotes, separators, line breaks, odd numbers."""
    sent = ['2024-03-05 10:00:00,m1,1.5', '2024-03-05T10:00:00.5,"a, ""b""\r\nc", 2e1 ', "", ",,", 'x," m ",NaN', "2024-03-05 10:00:00,m2,1e999", "2024-03-05 10:00:00,m3,1.2.3", "2024-03-05 10:00:00"]
    folder, table, ck = (posixpath.join(scratch, p) for p in ("log", "readings", "ck"))
    base = log_rows(0, len(sent))
    rows = [r | {"value": text.encode(), "partition": 0} for r, text in zip(base, sent)]
    for part, some in enumerate((rows[:5], rows[3:])):
        land(folder, f"part-{part}.parquet", pa.Table.from_pylist(some, LOG_ARROW), part)
        stored = staged.ingest_csv_payloads(spark, spark.readStream.schema(schemas.MESSAGE_LOG).parquet(folder), table, ck)
    found = [(r.timestamp and r.timestamp.second, r.machine, str(r.temperature)) for r in stored.orderBy("offset").collect()]
    assert found == [(0, "m1", "1.5"), (0, 'a, "b"\r\nc', "20.0"), (None, None, "None"), (None, None, "None"), (None, " m ", "nan"),
                     (0, "m2", "None"), (0, "m3", "None"), (0, None, "None")]


def test_infinite_measures_are_no_readings(spark):
    """Payloads made up for the test."""
    base = log_rows(0, 4)
    for row, temp in zip(base, ("Infinity", '"-INF"', "-Infinity", "2.5")):
        row["value"] = f'{{"ts": "2024-03-05 10:00:00", "machine_name": "m", "temp": {temp}}}'.encode()
    log = spark.createDataFrame([tuple(r.values()) for r in base], schemas.MESSAGE_LOG)
    assert [r.temperature for r in messages.flatten_reading(log, "topic-machine1").orderBy("offset").collect()] == [None, None, None, 2.5]
    assert windows.tumbling_avg(messages.flatten_reading(log, "topic-machine1")).first().avg_temperature == 2.5
    assert messages.quality_report(log).first().null_measure == 3
    assert messages.quarantine_reason(messages.record_checks(log)).count() == 3
