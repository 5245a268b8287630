"""The skew-safe ordered operators give the plain window's results, whichever path
a key takes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from millrace.operators import ordered

def rows(seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    out = [(f"{i:04d}", f"O{rng.randint(0, 5)}", base + dt.timedelta(seconds=rng.randint(0, 40000)), rng.randint(0, 9),
            rng.choice(["good", "scrap", None]))
           for i in range(200)]
    hot = [(f"h{i:04d}", "HOT", base + dt.timedelta(seconds=rng.randint(0, 90000) // 60 * 60), rng.randint(0, 3),
            rng.choice(["good", "rework"])) for i in range(600)]
    hot += [hot[0], hot[0], hot[5]]                     # identical copies, one of them the first row
    hot.append(("h9999", "HOT", min(r[2] for r in hot), 2, "good"))   # ties the first time
    return out + hot


SCHEMA = "_id string, ofId string, dateStart timestamp, quantity int, type string"


def brute_force_all(data):
    """Every row, copies included: NULL for the first row of its order in time order,
    else the sum of quantities of rows at least two hours older."""
    out = []
    for order in {r[1] for r in data}:
        ranked = sorted((r for r in data if r[1] == order), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(ranked):
            total = None if i == 0 else float(sum(p[3] for p in ranked if (r[2] - p[2]).total_seconds() >= 7200))
            out.append((r[0], total))
    return sorted(out, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_null_key_is_a_key_on_both_paths(spark):
    import datetime as dt

    from millrace.operators import ordered

    rows = [(None if i % 2 else "a", f"{i:03}", dt.datetime(2024, 3, 4) + dt.timedelta(hours=i), i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, _id string, ts timestamp, v int")
    for run in (lambda hot: ordered.lag_columns(df, "k", ["ts", "_id"], {"v": "before"}, hot),
                lambda hot: ordered.aged_sum(df, "k", "ts", "v", 7200, hot_rows=hot)):
        plain, split = ({tuple(r) for r in run(hot).collect()} for hot in (1000, 5))
        assert plain == split and len(plain) == 40
