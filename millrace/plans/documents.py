"""Jobs over the stored reading collection (``reading_documents``) and its bulk
updates (``document_updates``)."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas, session
from millrace.functions import encode, times
from millrace.operators import lookup, messages as msg_ops
from millrace.sinks import batch as sinks
from millrace.sinks import stream as stream_sinks
from millrace.sources.tables import read_table, stream_table
from millrace.streaming import runner

TABLE = "reading_documents"
UPDATES = "document_updates"
BASE_URL = "http://plant.example/api/iot"
PAGE = 10
LOOKUP_RANGE = "20240310120000to20240310180000"
ELAPSED_NOW = _dt.datetime(2024, 4, 1, 0, 0, 0)
REPUBLISH_TOPIC = "josn_data_topic"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.ensure_utc(spark)
    return read_table(spark, tables_dir, TABLE)


def first_page(docs: DataFrame) -> DataFrame:
    return lookup.first_rows(docs, ["_id"], PAGE)


def document_json_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The read-back service's answer: ten documents as one JSON array text."""
    return encode.json_array(first_page(documents(spark, tables_dir)), ["_id"])


def document_first_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten stored documents (smallest _id), delivered as one JSON array and returned
    as the rows that array holds."""
    return encode.rows_from_json_array(document_json_page(spark, tables_dir), schemas.DOCUMENT)


def document_public_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten documents with bookkeeping fields hidden and a link per record."""
    return lookup.public_view(first_page(documents(spark, tables_dir)), BASE_URL)


def document_range_lookup(spark: SparkSession, tables_dir: str, time_range: str = LOOKUP_RANGE) -> DataFrame:
    """Documents strictly inside a ``YYYYMMDDHHMMSStoYYYYMMDDHHMMSS`` range, first ten
    by time, with bookkeeping hidden."""
    inside = lookup.filter_time_range(documents(spark, tables_dir), "timestamp", time_range)
    return lookup.public_view(lookup.first_rows(inside, ["timestamp", "_id"], PAGE), BASE_URL)


def documents_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.sort_newest_first(documents(spark, tables_dir), "timestamp")


def documents_by_machine_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.sort_by_key_time(documents(spark, tables_dir), "machine", "timestamp")


def document_elapsed_time(spark: SparkSession, tables_dir: str, now: _dt.datetime = ELAPSED_NOW) -> DataFrame:
    """Seconds and minutes from each reading to a fixed clock."""
    d = documents(spark, tables_dir)
    secs = times.elapsed_seconds("timestamp", now)
    return d.select(
        "_id", "timestamp", secs.alias("elapsed_seconds"), (secs / F.lit(60.0)).alias("elapsed_minutes"),
        times.round_half_away(secs / F.lit(60.0), 0).alias("elapsed_minutes_rounded"),
    )


def merge_bulk(spark: SparkSession, collection: DataFrame, updates: DataFrame, table: str, version: int) -> DataFrame:
    """Apply one bulk of updates and write the merged collection as ``version``.

    Re-applying the same bulk to the same base writes the same version again, so a
    replay is harmless; the result does not depend on the order of the updates.
    """
    merged = sinks.merge_documents(collection, updates, "_id", "seq", schemas.DOCUMENT_FIELDS, "update_time")
    return spark.read.parquet(sinks.write_version(merged, table, version))


def document_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after one bulk of partial updates, written as its next version."""
    table = posixpath.join(session.job_dir(spark, "document_merge"), "collection")
    return merge_bulk(spark, documents(spark, tables_dir), read_table(spark, tables_dir, UPDATES), table, 1)


def republish_messages(docs: DataFrame) -> DataFrame:
    """Each document as a message: key = id as text, value = the row as JSON."""
    return docs.select(
        "_id", F.col("id").cast("string").alias("key"), encode.to_json_object(*schemas.DOCUMENT_COLUMNS).alias("value")
    )


def reading_json_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored document as a keyed JSON message on the output topic; the
    document id travels as a message header."""
    target = posixpath.join(session.job_dir(spark, "reading_json_republish"), "topics")
    sinks.publish(republish_messages(documents(spark, tables_dir)), target, topic=REPUBLISH_TOPIC, headers=["_id"])
    sent = sinks.read_published(spark, target).where(F.col("topic") == REPUBLISH_TOPIC)
    return sent.select(sinks.header_text("headers", "_id").alias("_id"), "key", "value")


def reading_json_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish stored documents as they arrive, each once, as keyed JSON messages with the
    document id as their header; the checkpoint lets a restart go on where it stopped."""
    session.ensure_utc(spark)
    job = session.job_dir(spark, "reading_json_stream")
    arriving = stream_table(spark, tables_dir, TABLE, read_table(spark, tables_dir, TABLE).schema)
    target = posixpath.join(job, "topics")
    runner.run_available(stream_sinks.publish_stream(
        republish_messages(arriving), posixpath.join(job, "checkpoint"), folder=target, topic=REPUBLISH_TOPIC, headers=["_id"]))
    sent = sinks.read_published(spark, target)
    return sent.select(sinks.header_text("headers", "_id").alias("_id"), "topic", "key", "value")


def reading_topic_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON sensor message per stored measure, published on that measure's topic."""
    target = posixpath.join(session.job_dir(spark, "reading_topic_fanout"), "topics")
    msgs = msg_ops.fanout(documents(spark, tables_dir), keep=["_id"]).withColumn("key", F.lit(None).cast("string"))
    sinks.publish(msgs, target, headers=["_id"])
    sent = sinks.read_published(spark, target)
    return sent.select(sinks.header_text("headers", "_id").alias("_id"), "topic", "value")
