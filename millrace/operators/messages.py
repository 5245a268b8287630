"""Sensor messages: decoding, flattening, fan-out, and checks on the log itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions import encode, payloads, telemetry, times

READING_COLUMNS = ["timestamp", "machine", *schemas.MEASURES]


def lift(df: DataFrame, keep: list, fields: list[Column]) -> DataFrame:
    """Project ``keep`` plus computed ``fields`` through a one-row generator.

    Filters on the lifted fields cannot be pushed below a generator, so expensive
    field expressions (JSON parsing) run once per row instead of once more inside
    every pushed-down filter.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def _kept_names(df: DataFrame, keep: list) -> list[str]:
    return df.columns[: len(keep)]


def decode_readings(messages: DataFrame, routes: dict | None = None, keep: list | None = None) -> DataFrame:
    """One reading row per record: the topic picks the measure.

    Output: ``keep`` columns (default the record position), then timestamp, machine,
    temperature, humidity, pression.  Malformed payloads give NULL fields; the row stays.
    The payload is parsed once, in its own projection, and the fields are lifted from it.
    """
    keep = schemas.RECORD_KEY if keep is None else keep
    routes = routes or schemas.TOPIC_MEASURES
    parsed = messages.select(*keep, F.col("topic").alias("_topic"),
                             payloads.parse_payload(payloads.payload_text("value"), *[f for f, _ in routes.values()]).alias("_j"))
    names = _kept_names(parsed, keep)
    return lift(parsed, names, payloads.reading_fields(F.col("_topic"), F.col("_j"), routes))


def decode_unrouted(lines: DataFrame, keep: list | None = None) -> DataFrame:
    """Readings from payload text that carries no topic: all measures present are read."""
    keep = keep or []
    parsed = lines.select(*keep, payloads.parse_payload(payloads.payload_text("value"), *schemas.PAYLOAD_FIELDS).alias("_j"))
    return lift(parsed, _kept_names(parsed, keep), payloads.unrouted_fields(F.col("_j")))


CSV_READING = "ts string, machine string, temperature string"


def decode_csv_readings(messages: DataFrame, keep: list | None = None) -> DataFrame:
    """Readings from payloads of CSV text: time, machine, temperature.

    CSV has no types, so any decimal number (or NaN) is a temperature.  Missing and empty
    fields are NULL, and an empty payload keeps its row.
    """
    keep = ["partition", "offset"] if keep is None else keep
    parsed = messages.select(*keep, payloads.decode_csv(payloads.payload_text("value"), CSV_READING).alias("_c"))
    field = F.col("_c").getField
    return lift(parsed, _kept_names(parsed, keep), [
        payloads.event_time(field("ts")).alias("timestamp"),
        telemetry.key_text(field("machine")).alias("machine"),
        payloads.finite(telemetry.measure(field("temperature"))).alias("temperature"),
    ])


def flatten_reading(messages: DataFrame, topic: str, keep: list | None = None) -> DataFrame:
    """The flat stream of one topic: timestamp, machine and that topic's measure."""
    field, stored = schemas.TOPIC_MEASURES[topic]
    keep = ["partition", "offset"] if keep is None else keep
    parsed = messages.where(F.col("topic") == topic).select(
        *keep, payloads.parse_payload(payloads.payload_text("value"), field).alias("_j"))
    j = F.col("_j")
    return lift(parsed, _kept_names(parsed, keep), [
        payloads.event_time(j.getField("ts")).alias("timestamp"),
        j.getField("machine_name").alias("machine"),
        payloads.finite(j.getField(field)).alias(stored),
    ])


def fanout(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One JSON message per present measure, on the topic that carries that measure.

    The inverse of ``decode_readings``: decoding the output gives back each reading's
    time, machine and measure.
    """
    keep = keep or []
    msgs = F.array(*[
        F.struct(
            F.lit(topic).alias("topic"),
            F.col(stored).isNotNull().alias("_present"),
            F.to_json(
                F.struct(
                    F.date_format("timestamp", encode.JSON_TIMESTAMP).alias("ts"),
                    F.col("machine").alias("machine_name"),
                    F.col(stored).alias(field),
                ),
                {"ignoreNullFields": "false"},
            ).alias("value"),
        )
        for topic, (field, stored) in schemas.TOPIC_MEASURES.items()
    ])
    exploded = readings.select(*keep, F.inline(msgs))
    return exploded.where("_present").drop("_present")


def record_checks(messages: DataFrame, late_seconds: int = 120, extra: list[str] | None = None) -> DataFrame:
    """Per record: the decoded reading plus the payload checks that decoding finds.

    ``not_object``: the payload is not one JSON object.  ``null_time``, ``null_machine``,
    ``null_measure``: the decoded field is NULL (NaN is a value).  ``wrong_field``: the
    payload names the measure field of another machine topic.  ``late``: event time more
    than ``late_seconds`` before the broker timestamp.  Only ``not_object`` applies to
    records of other topics.  The payload is parsed twice -- typed, and as a map of its
    keys -- in one projection, and the checks are lifted from those parses.
    """
    extra = extra or []
    base = [*schemas.RECORD_KEY, "timestamp", "value", *extra]
    text = payloads.payload_text("value")
    parsed = messages.select(*base, payloads.probe(text).alias("_p"),
                             payloads.parse_payload(text, *schemas.PAYLOAD_FIELDS).alias("_j"))
    topic, probed, j = F.col("topic"), F.col("_p"), F.col("_j")
    routed = topic.isin(schemas.SENSOR_TOPICS)
    measure = None
    wrong = None
    for topic_name, (field, _) in schemas.TOPIC_MEASURES.items():
        sent = payloads.finite(j.getField(field))
        measure = F.when(topic == topic_name, sent) if measure is None else measure.when(topic == topic_name, sent)
        has_other = F.greatest(*[payloads.has_field(probed, f) for f in schemas.PAYLOAD_FIELDS if f != field])
        wrong = F.when(topic == topic_name, has_other) if wrong is None else wrong.when(topic == topic_name, has_other)
    ev = payloads.event_time(j.getField("ts"))
    machine = j.getField("machine_name")
    obj = payloads.is_object(probed)
    return lift(parsed, base, [
        ev.alias("event_time"), machine.alias("machine"), measure.alias("measure"),
        (~obj).alias("not_object"),
        (routed & ev.isNull()).alias("null_time"),
        (routed & machine.isNull()).alias("null_machine"),
        (routed & measure.isNull()).alias("null_measure"),
        F.coalesce(routed & obj & wrong, F.lit(False)).alias("wrong_field"),
        F.coalesce(routed & (times.delay_seconds(ev, F.col("timestamp")) > F.lit(float(late_seconds))),
                   F.lit(False)).alias("late"),
    ])


def quarantine_reason(checks: DataFrame) -> DataFrame:
    """Records that cannot give a usable reading, with the first failed check."""
    reason = (
        F.when(F.col("not_object"), "not_object")
        .when(F.col("null_time"), "bad_time")
        .when(F.col("null_machine"), "no_machine")
        .when(F.col("null_measure"), "no_measure")
    )
    return checks.select(*schemas.RECORD_KEY, payloads.payload_text("value").alias("payload"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quality_report(messages: DataFrame, late_seconds: int = 120) -> DataFrame:
    """Per topic: all records, distinct records and defect counts over distinct records.

    The checks run where the messages are read, so only flags are shuffled: copies of a
    record collapse to one, which then rolls up to its topic.
    """
    names = ["not_object", "null_time", "null_machine", "null_measure", "wrong_field", "late"]
    per_record = record_checks(messages, late_seconds).groupBy(*schemas.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_deliveries"), *[F.max(c).alias(c) for c in names])
    return per_record.groupBy("topic").agg(
        F.sum("_deliveries").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in names],
    )
