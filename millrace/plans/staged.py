"""Jobs whose input is a landed folder or a derived column rather than a stored table.

Each takes the prepared input (a folder or a DataFrame) and does all of its work.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import session
from millrace.functions import times
from millrace.operators import cleaning, messages as msg_ops
from millrace.sinks import stream as stream_sinks
from millrace.sources import files, messages as msg_sources
from millrace.streaming import ingest, profile, runner

FEED_POSITION = ["topic", "partition", "offset"]


def decode_text_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from raw payload lines landed in a folder; no topic routing, every
    measure field present is read.  Lines carry their source position in front."""
    session.ensure_utc(spark)
    lines = msg_sources.read_line_feed(spark, folder, positioned=True)
    return msg_ops.decode_unrouted(lines, keep=FEED_POSITION)


def ingest_text_feed(spark: SparkSession, folder: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land new lines of a text feed in the stored readings, each line once, and return what
    is stored.  A line that lands again, in whatever file, is known by its source position."""
    session.ensure_utc(spark)
    lines = msg_sources.read_line_feed(spark, folder, positioned=True, stream=True, max_files_per_trigger=max_files_per_trigger)
    plan = lambda feed: msg_ops.decode_unrouted(feed, keep=FEED_POSITION)
    runner.run_available(ingest.ingest_query(lines, table, checkpoint, plan=plan))
    return stream_sinks.read_batches(spark, table)


def ingest_csv_payloads(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Land a stream of CSV payloads in the stored readings, each record once."""
    session.ensure_utc(spark)
    runner.run_available(ingest.ingest_query(messages, table, checkpoint, plan=msg_ops.decode_csv_readings))
    return stream_sinks.read_batches(spark, table)


# Landed telemetry files are small (hundreds of lines), and every trigger commits the state
# of all machines and writes their whole profile.  Triggers sized by what they read keep
# that a small share, however many files have landed.
PROFILE_BYTES_PER_TRIGGER = 128 << 20


def telemetry_profile_stream(spark: SparkSession, landed_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-machine profile current over a folder of landed telemetry CSV files.

    Files are read oldest first, each once, ``max_files_per_trigger`` per micro-batch or, if
    that is not given, about ``PROFILE_BYTES_PER_TRIGGER`` bytes;
    every trigger appends the whole profile tagged with its ``batch_id``; the
    checkpoint lets a restart resume without re-reading files.  Returns the latest
    snapshot.
    """
    session.ensure_utc(spark)
    work = work_dir or session.job_dir(spark, "telemetry_stream_profile")
    snapshots, checkpoint = posixpath.join(work, "snapshots"), posixpath.join(work, "checkpoint")
    lines = files.telemetry_stream(spark, landed_dir, max_files_per_trigger=max_files_per_trigger,
                                   max_bytes_per_trigger=None if max_files_per_trigger else PROFILE_BYTES_PER_TRIGGER)
    runner.run_available(profile.snapshot_query(lines, snapshots, checkpoint))
    return stream_sinks.latest_snapshot(spark, snapshots)


def epoch_from_text(df: DataFrame, text_col: str = "time_text") -> DataFrame:
    """Epoch seconds with the millisecond fraction from zone-stamped text."""
    return df.withColumn("epoch_seconds", times.epoch_fractional(text_col))


def nested_reading(df: DataFrame, struct_col: str = "reading") -> DataFrame:
    """Select nested fields by path, then lift the whole record back to columns."""
    picked = df.select("_id", F.col(f"{struct_col}.machine").alias(f"{struct_col}_machine"),
                       F.col(f"{struct_col}.temperature").alias(f"{struct_col}_temperature"), struct_col)
    return cleaning.expand_struct(picked, struct_col, keep=["_id", f"{struct_col}_machine", f"{struct_col}_temperature"])
