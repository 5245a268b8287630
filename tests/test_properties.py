"""Property tests: the telemetry line decoder and the sensor payload decoder agree
with small pure-Python statements of their rules on generated inputs."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.operators import messages
from millrace.plans import telemetry

NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NAN = re.compile(r" *NaN *")


def expected_line(line: str):
    if re.fullmatch(r"\s*", line):
        return None
    parts = line.split(",")
    get = lambda i: parts[i] if i < len(parts) else None

    def key(v):
        return None if v is None or v == "" else v

    def measure(v):
        if v is None:
            return None
        if NUMBER.fullmatch(v):
            return float(v.strip(" "))
        if NAN.fullmatch(v):
            return "NaN"
        return None

    return (key(get(0)), key(get(1)), *[measure(get(i)) for i in range(2, 6)])


field = st.one_of(
    st.sampled_from(["", " ", "n/a", "-", "1.2.3", "NaN", " NaN ", "1e3", ".5", "5.", "+7", "-0.25", "x", "Inf"]),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f:.6f}"),
    st.integers(-1000, 1000).map(str),
    st.text(alphabet="abc 0123456789.-", max_size=6),
)
lines = st.lists(field, min_size=0, max_size=8).map(lambda fs: ",".join(fs))


def norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=30))
def test_line_decoder_matches_rules(spark, batch):
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(batch)], "file_name string, line_no int, line string")
    got = {r.line_no: tuple(norm(v) for v in r[2:]) for r in telemetry.decode_lines(df).collect()}
    want = {i: expected_line(l) for i, l in enumerate(batch) if expected_line(l) is not None}
    assert got == want


measure_value = st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=32), st.integers(-100, 100),
                          st.sampled_from(["hot", "", "12.5", "NaN"]), st.none())
payload = st.fixed_dictionaries(
    {"ts": st.sampled_from(["2024-03-05 13:22:41", "2024-03-05T13:22:41.5", "bad", "2024-02-30 10:00:00", None]),
     "machine_name": st.sampled_from(["m1", " M_2", None])},
    optional={"temp": measure_value, "humd": measure_value})


def expected_payload(p: dict):
    ts = p.get("ts")
    good_ts = ts in ("2024-03-05 13:22:41", "2024-03-05T13:22:41.5")
    v = p.get("temp")
    if isinstance(v, bool) or v is None:
        temp = None
    elif isinstance(v, (int, float)):
        temp = float(v)
    else:
        temp = "NaN" if v == "NaN" else None
    return (good_ts, p.get("machine_name"), temp)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=20))
def test_payload_decoder_matches_rules(spark, batch):
    import datetime as dt

    rows = [("topic-machine1", 0, i, dt.datetime(2024, 3, 5), bytearray(json.dumps(p).encode())) for i, p in enumerate(batch)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.offset: (r.timestamp is not None, r.machine, norm(r.temperature)) for r in messages.decode_readings(df).collect()}
    assert got == {i: expected_payload(p) for i, p in enumerate(batch)}
