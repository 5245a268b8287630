"""Every job with SQL is compared with DuckDB over the same tables: the regular
scale and the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from millrace.plans import documents, order_flow, sql

from .oracle import compare, duck
ORDERED = {"documents_newest_first", "documents_by_machine_time"}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_hot_order_moves_match_sql(spark, request, tables):
    """The busiest orders forced through the segmented lag."""
    tables_dir = request.getfixturevalue(tables)
    compare(order_flow.order_route_map(spark, tables_dir, hot_rows=20), duck(tables_dir), sql.load("order_route_map"))


def test_busy_hours_by_hand(spark):
    """Overlaps count once, hours split intervals, and empty or open intervals are idle."""
    rows = [(1, "10:30:00", "12:15:00"), (1, "10:50:00", "11:10:00"), (1, "12:15:00", "12:20:00"), (1, "12:50:00", "12:50:00"),
            (1, "13:00:00", None), (None, "09:00:00", "09:00:00.5"), (None, "09:00:00", "09:00:00.5")]
    day = lambda t: t and f"2024-03-05 {t}"
    intervals = spark.createDataFrame([(k, day(s), day(f)) for k, s, f in rows], "line int, s string, f string").selectExpr(
        "line", "timestamp(s) s", "timestamp(f) f")
    found = {(r[0], r[1]): r[2] for r in order_flow.busy_hours(intervals, "line", "s", "f").selectExpr("line", "hour(hour)", "busy_seconds").collect()}
    assert found == {(1, 10): 1800, (1, 11): 3600, (1, 12): 1200, (None, 9): 0.5}
