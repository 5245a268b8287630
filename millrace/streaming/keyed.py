"""A keyed readings table fed on a timer, where a repeated key keeps the last write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks import batch as batch_sinks
from millrace.sinks import stream as stream_sinks
from millrace.streaming import runner

KEYS = ["machine", "timestamp"]
WRITE_ORDER = ["broker_time", "partition", "offset"]
VALUES = ["topic", "temperature", "humidity", "pression"]


def keyed_rows(readings: DataFrame) -> DataFrame:
    """Readings that have a full primary key."""
    return readings.where(F.col("machine").isNotNull() & F.col("timestamp").isNotNull())


def upsert_batches(table: str):
    """``foreachBatch``: drop rows without a full key, reduce the batch to one row per
    key (its last write), then append it as batch ``N``; the table's reader keeps the
    last write per key.

    The decoded batch is persisted first so that payloads are parsed once; a filter
    on decoded fields would otherwise be pushed below the decoding and parse again.
    """
    append = stream_sinks.append_batches(table)

    def write(df: DataFrame, batch_id: int) -> None:
        decoded = df.persist()
        try:
            append(batch_sinks.latest_per_key(keyed_rows(decoded), KEYS, WRITE_ORDER, VALUES + WRITE_ORDER), batch_id)
        finally:
            decoded.unpersist()

    return write


def read_keyed(spark, table: str) -> DataFrame:
    """The keyed table: the last written row per primary key."""
    rows = stream_sinks.read_batches(spark, table)
    return batch_sinks.latest_per_key(rows, KEYS, WRITE_ORDER, VALUES).select(*KEYS, *VALUES)


def upsert_query(readings: DataFrame, table: str, checkpoint: str, every: str = "5 seconds") -> StreamingQuery:
    """Write changed rows every ``every`` of processing time."""
    return runner.start(readings, checkpoint, output_mode="update",
                        foreach_batch=upsert_batches(table), trigger={"processingTime": every})
