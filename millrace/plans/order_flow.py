"""How busy production lines are and how orders move through the shop floor
(``shop_floor_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.plans import shop_floor

HOUR_MICROS = 3_600_000_000


def busy_hours(intervals: DataFrame, key: str, start: str, finish: str) -> DataFrame:
    """Per ``key`` and hour, the seconds that at least one interval covers.

    Intervals are cut at the hours first, so a window never holds more than one key's
    pieces of one hour.  Empty and open-ended intervals cover nothing; repeated ones
    change nothing.
    """
    micros = intervals.where(F.col(finish) > F.col(start)).select(
        key, F.unix_micros(start).alias("start"), F.unix_micros(finish).alias("finish"))
    step = F.lit(HOUR_MICROS)
    first_hour = F.col("start") - F.pmod("start", step)
    hours = micros.select("*", F.explode(F.sequence(first_hour, F.col("finish") - 1, step)).alias("hour"))
    pieces = hours.groupBy(key, "hour", F.greatest("start", "hour").alias("start")).agg(
        F.max(F.least("finish", F.col("hour") + step)).alias("finish"))
    earlier = Window.partitionBy(key, "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # GREATEST skips the NULL of an hour's first piece.
    new = F.greatest(F.lit(0), F.col("finish") - F.greatest("start", F.max("finish").over(earlier)))
    return pieces.withColumn("new", new).groupBy(key, F.timestamp_micros("hour").alias("hour")).agg(
        (F.sum("new") / 1e6).alias("busy_seconds"))


def order_line_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production line and UTC hour: busy seconds, with overlapping intervals merged."""
    return busy_hours(shop_floor.events(spark, tables_dir), "lineId", "dateStart", "dateFinish")


def order_route_map(spark: SparkSession, tables_dir: str, hot_rows: int = ordered.DEFAULT_HOT_ROWS) -> DataFrame:
    """For each pair of successive work types of an order: how often it occurs, in how
    many orders, and the mean wait from the end of the one to the start of the other."""
    events = shop_floor.events(spark, tables_dir).select("_id", "ofId", "shopFloorType", "dateStart", "dateFinish").dropDuplicates(["_id"])
    previous = {"_id": "previous", "shopFloorType": "from_type", "dateFinish": "left_at"}
    moves = ordered.lag_columns(events, "ofId", ["dateStart", "_id"], previous, hot_rows).where("previous IS NOT NULL")
    wait = (F.unix_micros("dateStart") - F.unix_micros("left_at")) / 1e6
    per_order = moves.groupBy("from_type", F.col("shopFloorType").alias("to_type"), "ofId").agg(
        F.count("*").alias("moves"), F.sum(wait).alias("waited"), F.count(wait).alias("waits"))
    return per_order.groupBy("from_type", "to_type").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("orders"),
        F.try_divide(F.sum("waited"), F.sum("waits")).alias("avg_wait_seconds"))
