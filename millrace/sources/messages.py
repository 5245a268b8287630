"""Message sources: a Kafka broker, a landed copy of its log, raw text feeds.

All of them yield the broker's record layout (``schemas.MESSAGE_LOG``), so decoding
does not care where the records came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.sources.tables import read_table, stream_table


def kafka_options(brokers: str, *, pattern: str | None = None, topics: list[str] | str | None = None,
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe by pattern or by a list of topics.

    ``min_partitions`` splits topic partitions' offset ranges over more tasks, so
    decoding is not limited to one task per topic partition.
    """
    if (pattern is None) == (topics is None):
        raise ValueError("give exactly one of pattern or topics")
    opts = {"kafka.bootstrap.servers": brokers, "startingOffsets": starting_offsets,
            "failOnDataLoss": "true"}
    if pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["subscribe"] = topics if isinstance(topics, str) else ",".join(topics)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_stream(spark: SparkSession, brokers: str, **kw) -> DataFrame:
    """Stream records from Kafka (needs the spark-sql-kafka package on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, **kw)).load()


def kafka_batch(spark: SparkSession, brokers: str, **kw) -> DataFrame:
    """Read the records currently held by Kafka as a bounded table."""
    return spark.read.format("kafka").options(**kafka_options(brokers, **kw)).load()


def read_message_log(spark: SparkSession, tables_dir: str, name: str = "sensor_messages") -> DataFrame:
    """A landed copy of the broker log, as a bounded table."""
    return read_table(spark, tables_dir, name)


def stream_message_log(spark: SparkSession, tables_dir: str, name: str = "sensor_messages",
                       max_files_per_trigger: int | None = None, spread_to: int | None = None) -> DataFrame:
    """A landed copy of the broker log, as a stream of its files.

    A few large files give a micro-batch few tasks; ``spread_to`` redistributes each
    micro-batch over that many tasks before CPU-heavy decoding (a Kafka source does
    the same with its ``minPartitions`` option).
    """
    stream = stream_table(spark, tables_dir, name, schemas.MESSAGE_LOG, max_files_per_trigger)
    return stream.repartition(spread_to) if spread_to else stream


def select_topics(messages: DataFrame, topics: list[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Keep records of the named topics (exact names) or of topics matching a regex."""
    if topics is not None:
        return messages.where(F.col("topic").isin(list(topics)))
    if pattern is not None:
        return messages.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return messages


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record position: repeated deliveries of a record collapse to one.

    Copies of a record are identical, so any copy may stand for it.  The de-duplication
    aggregates map-side first, so a record delivered many times costs one row per task.
    """
    return messages.dropDuplicates(schemas.RECORD_KEY)


#: How a payload's line breaks are written within a line; the sign itself comes first.
LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def feed_line(value: Column, *position: Column) -> Column:
    """A payload as one line of text behind its source position, tab-separated."""
    for plain, code in LINE_ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(code))
    return F.concat_ws("\t", *[p.cast("string") for p in position], F.coalesce(value, F.lit("")))


def read_line_feed(spark: SparkSession, folder: str, *, positioned: bool = False, stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text payload lines landed in a folder, one payload per line.

    With ``positioned``, lines are those of ``feed_line`` with topic, partition and offset;
    the position becomes columns and ``value`` is the payload, line breaks restored.
    """
    reader = spark.readStream if stream else spark.read
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    if not positioned:
        return lines
    parts = F.split(F.col("value"), "\t", 4)
    value = F.get(parts, 3)
    for plain, code in reversed(LINE_ESCAPES):
        value = F.replace(value, F.lit(code), F.lit(plain))
    return lines.select(
        F.get(parts, 0).alias("topic"),
        F.get(parts, 1).try_cast("int").alias("partition"),
        F.get(parts, 2).try_cast("bigint").alias("offset"),
        value.alias("value"),
    )
