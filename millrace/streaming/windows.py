"""Event-time analytics on the temperature stream: tumbling windows, per-second means,
watermarked event time.  The plans also run on bounded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import times
from millrace.sinks import stream as stream_sinks
from millrace.streaming import runner

REPORT_KEYS = ["machine", "window_start"]
REPORT_FIELDS = ["timestamp", "window_end", "avg_temperature"]


def usable(readings: DataFrame, value: str = "temperature") -> DataFrame:
    """Readings that can be placed in a window: time, machine and value all present."""
    return readings.where(F.col("timestamp").isNotNull() & F.col("machine").isNotNull() & F.col(value).isNotNull())


def tumbling_avg(readings: DataFrame, size: str = "1 minute", delay: str | None = None,
                 value: str = "temperature") -> DataFrame:
    """Mean per machine and half-open, epoch-aligned window, flattened to
    machine, timestamp (= window start), window_start, window_end, avg_<value>."""
    src = usable(readings, value)
    if delay is not None:
        src = src.withWatermark("timestamp", delay)
    agg = src.groupBy(F.window("timestamp", size).alias("w"), "machine").agg(F.avg(value).alias(f"avg_{value}"))
    return agg.select(
        "machine", F.col("w.start").alias("timestamp"), F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), f"avg_{value}",
    )


def per_second_avg(readings: DataFrame, delay: str | None = None, value: str = "temperature") -> DataFrame:
    """Mean per machine and whole second of event time."""
    src = usable(readings, value).withColumn("timestamp", times.truncate("timestamp", "second"))
    if delay is not None:
        src = src.withWatermark("timestamp", delay)
    return src.groupBy("machine", "timestamp").agg(F.avg(value).alias(f"avg_{value}"))


def event_time_ready(readings: DataFrame, name: str = "timestamp_update", delay: str = "1 minute",
                     keep: list[str] | None = None) -> DataFrame:
    """Event time cut to the second, renamed, and watermarked; no row is dropped since
    no stateful step follows."""
    keep = keep or []
    out = readings.select(*keep, "machine", times.truncate("timestamp", "second").alias(name), "temperature")
    return out.withWatermark(name, delay)


def deduplicated_within(readings: DataFrame, delay: str, keys: list[str]) -> DataFrame:
    """Readings once per record position, for append-mode plans: state and late data
    both follow the event-time watermark."""
    return usable(readings).withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(keys)


def append_windows_query(readings: DataFrame, table: str, checkpoint: str, size: str = "1 minute",
                         delay: str = "2 minutes", keys: list[str] | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append mode: a window is emitted once the watermark passes its end; readings
    behind the watermark are dropped (see ``numRowsDroppedByWatermark``)."""
    src = deduplicated_within(readings, delay, keys or ["partition", "offset"])
    agg = tumbling_avg(src, size)
    return runner.start(agg, checkpoint, output_mode="append",
                        foreach_batch=stream_sinks.append_batches(table), trigger=trigger)


def report_query(readings: DataFrame, report: str, checkpoint: str, size: str = "1 minute",
                 delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Complete mode: the whole result on every trigger, merged into the stored report
    keyed on machine and window start.

    In complete mode a watermark neither evicts state nor drops late rows, so late
    readings always count, and ``delay`` defaults to none.
    """
    agg = tumbling_avg(readings, size, delay)
    return runner.start(agg, checkpoint, output_mode="complete",
                        foreach_batch=stream_sinks.merge_batches(report, REPORT_KEYS, REPORT_FIELDS),
                        trigger=trigger)


def per_second_query(readings: DataFrame, table: str, checkpoint: str, delay: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Complete mode per-second means; each trigger stores its snapshot.  As in
    ``report_query``, complete mode keeps late readings whatever the watermark."""
    agg = per_second_avg(readings, delay)
    return runner.start(agg, checkpoint, output_mode="complete",
                        foreach_batch=stream_sinks.snapshot_batches(table), trigger=trigger)


def event_time_query(readings: DataFrame, table: str, checkpoint: str, keep: list[str] | None = None,
                     unique: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stateless: watermarked event time appended batch by batch.  Repeated deliveries are
    removed in the sink (``unique`` columns), which keeps the plan free of stateful steps,
    so the watermark drops nothing."""
    write = stream_sinks.append_new(table, unique) if unique else stream_sinks.append_batches(table)
    return runner.start(event_time_ready(readings, keep=keep), checkpoint, foreach_batch=write, trigger=trigger)
