"""Jobs over the broker log of sensor messages (``sensor_messages``).

The log keeps the broker's record layout; a record is identified by its topic,
partition and offset, and copies of a redelivered record are identical.  Batch jobs
read the log as a table; streaming jobs read it as a stream of its files, which
stands in for a Kafka subscription from the earliest offset.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import schemas, session
from millrace.functions import times
from millrace.operators import cleaning, messages as msg_ops, profiles, sequences
from millrace.sinks import batch as sinks
from millrace.sinks import stream as stream_sinks
from millrace.sources import messages as msg_sources
from millrace.streaming import ingest, keyed, runner, windows

LOG = "sensor_messages"
TEMPERATURE_TOPIC = "topic-machine1"
HUMIDITY_TOPIC = "topic-machine2"
SELECTED_TOPICS = ["topic-machine1", "topic-machine2"]
LATE_SECONDS = 120


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.ensure_utc(spark)
    return msg_sources.read_message_log(spark, tables_dir, LOG)


def log_stream(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    """The log as a stream; ``spread`` when decoding follows the scan directly."""
    session.ensure_utc(spark)
    return msg_sources.stream_message_log(
        spark, tables_dir, LOG, spread_to=spark.sparkContext.defaultParallelism if spread else None)


def distinct_sensor_records(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Raw records of the machine topics, one per record position (payloads travel)."""
    picked = msg_sources.select_topics(log(spark, tables_dir), topics=topics or schemas.SENSOR_TOPICS)
    return msg_sources.distinct_records(picked)


def _decoded_once(decoded: DataFrame, extra: list[str]) -> DataFrame:
    """One decoded row per record position.  Decoding runs where the log is read and
    only the compact decoded rows are shuffled to drop repeated deliveries (copies
    are identical, so their decoded rows are too)."""
    return decoded.dropDuplicates(schemas.RECORD_KEY).select(*schemas.RECORD_KEY, *extra, *msg_ops.READING_COLUMNS)


def sensor_readings(spark: SparkSession, tables_dir: str, extra: list | None = None) -> DataFrame:
    """Decoded readings of the three machine topics, one per distinct record:
    topic, partition, offset, any ``extra`` columns of the log, then the reading."""
    extra = extra or []
    raw = msg_sources.select_topics(session.spread(log(spark, tables_dir)), topics=schemas.SENSOR_TOPICS)
    decoded = msg_ops.decode_readings(raw, keep=[*schemas.RECORD_KEY, *extra])
    return _decoded_once(decoded, [c if isinstance(c, str) else decoded.columns[len(schemas.RECORD_KEY) + i]
                                   for i, c in enumerate(extra)])


def topic_readings(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """The flat stream of one topic (partition, offset, timestamp, machine, measure),
    one row per distinct record."""
    raw = msg_sources.select_topics(session.spread(log(spark, tables_dir)), topics=[topic])
    flat = msg_ops.flatten_reading(raw, topic)
    return flat.dropDuplicates(["partition", "offset"])


def temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_readings(spark, tables_dir, TEMPERATURE_TOPIC)


# ---- batch reports -------------------------------------------------------------

def message_topic_select(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Raw records of the named topics (exact names), one per record position."""
    picked = msg_sources.select_topics(log(spark, tables_dir), topics=topics or SELECTED_TOPICS)
    return msg_sources.distinct_records(picked)


def humidity_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded humidity limited to its physical range of 0 to 100."""
    flat = topic_readings(spark, tables_dir, HUMIDITY_TOPIC)
    return flat.withColumn("humidity_clamped", cleaning.clamp("humidity", 0, 100))


def ingestion_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milliseconds from each reading's event time to its broker append time."""
    r = sensor_readings(spark, tables_dir, extra=[F.col("timestamp").alias("broker_time")])
    return r.select(
        *schemas.RECORD_KEY, F.col("timestamp").alias("event_time"), "broker_time",
        times.latency_ms("timestamp", "broker_time").alias("ingestion_ms"),
    )


def message_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages/s and MB/s per topic over the span of broker append times."""
    sized = log(spark, tables_dir).select(*schemas.RECORD_KEY, "timestamp", F.octet_length("value").alias("_bytes"))
    recs = msg_sources.distinct_records(sized)
    return profiles.throughput(recs, "topic", "timestamp", size_col="_bytes")


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, repeats and the payload defects that decoding finds."""
    return msg_ops.quality_report(session.spread(log(spark, tables_dir)), LATE_SECONDS)


def machine_measure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine: readings and avg/min/max of each decoded measure."""
    r = sensor_readings(spark, tables_dir)
    return r.groupBy("machine").agg(F.count(F.lit(1)).alias("readings"), *profiles.signal_stat_columns(schemas.MEASURES))


def late_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and topic: readings, those that reached the broker more than two
    minutes after their event time, and the largest delay."""
    r = sensor_readings(spark, tables_dir, extra=[F.col("timestamp").alias("broker_time")])
    delay = times.delay_seconds("timestamp", "broker_time")
    return r.where(F.col("timestamp").isNotNull()).groupBy("machine", "topic").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(delay > F.lit(float(LATE_SECONDS)), True)).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets held, their range, the gaps, and all deliveries."""
    per_offset = log(spark, tables_dir).groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.sum("_n").cast("bigint").alias("deliveries"),
    )
    return agg.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"), "deliveries")


SILENCE_SECONDS = 3600


def sensor_reading_gaps(spark: SparkSession, tables_dir: str, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Silences: per machine and topic, consecutive readings more than an hour apart.

    Time is cut into stretches as long as the shortest silence.  Readings within one are
    never further apart, so the first and last reading of each stretch tell every
    silence, and records delivered again change nothing.
    """
    raw = msg_sources.select_topics(session.spread(log(spark, tables_dir)), topics=schemas.SENSOR_TOPICS)
    r = msg_ops.decode_readings(raw, keep=["topic"]).where(F.col("machine").isNotNull() & F.col("timestamp").isNotNull())
    micros = F.unix_micros("timestamp")
    stretch = micros - F.pmod(micros, F.lit(silence_seconds * 1_000_000))
    ends = r.groupBy("machine", "topic", stretch.alias("stretch")).agg(
        F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
    previous = F.lag("last").over(Window.partitionBy("machine", "topic").orderBy("stretch"))
    gap = times.delay_seconds("gap_start", "gap_end")
    return ends.withColumn("gap_start", previous).where(gap > F.lit(float(silence_seconds))).select(
        "machine", "topic", "gap_start", "gap_end", gap.alias("gap_seconds"))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record positions delivered more than once, with their delivery count."""
    per = log(spark, tables_dir).groupBy(*schemas.RECORD_KEY).agg(
        F.first("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("deliveries"))
    return per.where(F.col("deliveries") > 1)


def hourly_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per machine and one-hour window over all readings."""
    return windows.tumbling_avg(temperature_readings(spark, tables_dir), "1 hour")


def malformed_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor records whose payload cannot give a usable reading, set aside in their
    own table with the reason."""
    table = posixpath.join(session.job_dir(spark, "malformed_message_quarantine"), "quarantine")
    records = msg_sources.select_topics(session.spread(log(spark, tables_dir)), pattern=schemas.SENSOR_TOPIC_PATTERN)
    refused = msg_ops.quarantine_reason(msg_ops.record_checks(records, LATE_SECONDS))
    sinks.write_table(msg_sources.distinct_records(refused), table)
    return spark.read.parquet(table)


def sensor_state_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, the machine's last known temperature, humidity and pressure at that
    moment.  Event time decides, so late readings take their place."""
    r = sensor_readings(spark, tables_dir).where(F.col("timestamp").isNotNull() & F.col("machine").isNotNull())
    return sequences.last_known(r, "machine", "timestamp", schemas.MEASURES, ["partition", "offset"])


# ---- streaming jobs --------------------------------------------------------------

def sensor_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record of the machine topics as one decoded reading, exactly once.

    One subscription by pattern from the earliest offset; each topic decodes with its
    own payload schema; each micro-batch is appended once to the readings table; the
    checkpoint makes a restart resume without loss or repeats.
    """
    job = session.job_dir(spark, "sensor_topic_ingest")
    table, checkpoint = posixpath.join(job, "readings"), posixpath.join(job, "checkpoint")
    runner.run_available(ingest.ingest_query(log_stream(spark, tables_dir), table, checkpoint))
    return stream_sinks.read_batches(spark, table)


def temperature_stream_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened temperature stream of topic-machine1, stored once per record."""
    job = session.job_dir(spark, "temperature_stream_store")
    table, checkpoint = posixpath.join(job, "benchmark"), posixpath.join(job, "checkpoint")
    q = ingest.ingest_query(log_stream(spark, tables_dir), table, checkpoint, plan=ingest.temperature_readings)
    runner.run_available(q)
    return stream_sinks.read_batches(spark, table)


def _temperature_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's reading once, however late a copy of it arrives.  The means keep all
    their windows as state, and the positions of the records seen stay beside them."""
    return ingest.temperature_readings(log_stream(spark, tables_dir)).dropDuplicates(["partition", "offset"])


def stream_window_avg_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute mean temperature per machine, closed windows only, with readings
    later than a two-minute watermark dropped."""
    job = session.job_dir(spark, "stream_window_avg_append")
    table, checkpoint = posixpath.join(job, "windows"), posixpath.join(job, "checkpoint")
    readings = msg_ops.flatten_reading(
        msg_sources.select_topics(log_stream(spark, tables_dir), topics=[TEMPERATURE_TOPIC]), TEMPERATURE_TOPIC)
    runner.run_available(windows.append_windows_query(readings, table, checkpoint))
    return stream_sinks.read_batches(spark, table)


def window_avg_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute mean temperature per machine over all readings (complete mode),
    merged into the stored report; read back newest window first."""
    job = session.job_dir(spark, "window_avg_report")
    report, checkpoint = posixpath.join(job, "report"), posixpath.join(job, "checkpoint")
    runner.run_available(windows.report_query(_temperature_stream(spark, tables_dir), report, checkpoint))
    out = stream_sinks.read_latest_version(spark, report)
    return out.select("machine", "timestamp", "window_start", "window_end", "avg_temperature").orderBy(
        F.col("window_start").desc(), "machine")


def stream_per_second_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per machine and whole second (complete mode); read back newest
    second first."""
    job = session.job_dir(spark, "stream_per_second_avg")
    table, checkpoint = posixpath.join(job, "per_second"), posixpath.join(job, "checkpoint")
    runner.run_available(windows.per_second_query(_temperature_stream(spark, tables_dir), table, checkpoint))
    return stream_sinks.latest_snapshot(spark, table).orderBy(F.col("timestamp").desc(), "machine")


def stream_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings with event time cut to the second as timestamp_update,
    watermarked; no row is dropped."""
    job = session.job_dir(spark, "stream_event_time")
    table, checkpoint = posixpath.join(job, "events"), posixpath.join(job, "checkpoint")
    raw = msg_sources.select_topics(log_stream(spark, tables_dir, spread=True), topics=[TEMPERATURE_TOPIC])
    readings = msg_ops.flatten_reading(raw, TEMPERATURE_TOPIC)
    q = windows.event_time_query(readings, table, checkpoint, keep=["partition", "offset"], unique=["partition", "offset"])
    runner.run_available(q)
    return stream_sinks.read_batches(spark, table)


def reading_keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed readings table (machine, timestamp) fed every five seconds; a repeated
    key keeps the last written reading."""
    job = session.job_dir(spark, "reading_keyed_upsert")
    table, checkpoint = posixpath.join(job, "readings"), posixpath.join(job, "checkpoint")
    raw = msg_sources.select_topics(log_stream(spark, tables_dir, spread=True), pattern=schemas.SENSOR_TOPIC_PATTERN)
    readings = msg_ops.decode_readings(raw, keep=["topic", "partition", "offset", F.col("timestamp").alias("broker_time")])
    runner.drain(keyed.upsert_query(readings, table, checkpoint))
    return keyed.read_keyed(spark, table)
