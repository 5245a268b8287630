"""Decoding sensor message payloads.

A payload is UTF-8 JSON such as
``{"ts": "2024-03-05 13:22:41.123456", "machine_name": "m-01", "temp": 51.2}``.
Rules shared by every decoder here:

* ``ts`` counts only as text ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up
  to six digits, a space or ``T`` before the time, read as UTC wall time; anything
  else (other text, numbers, impossible dates) is NULL.
* ``machine_name`` is kept exactly as sent.
* A measure is a JSON number, or NaN written bare or as the string ``"NaN"``;
  anything else (words, quoted numbers, empty strings) is NULL.
* A payload that is not a JSON object decodes to NULL in every field; the record is
  kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace import schemas

# Event-time text accepted in the ts field.
TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as a UTF-8 string."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def event_time(ts_text: Column) -> Column:
    """The ts rule: strict text form, UTC wall time, NULL otherwise."""
    return F.when(ts_text.rlike(TS_TEXT), ts_text.try_cast(T.TimestampType()))


def _only_element(text: Column, element: T.DataType) -> Column:
    """The text as one JSON value; NULL if more text follows it.

    ``from_json`` stops at the end of the first value, so the text is read as the only
    element of an array.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(element))
    return F.get(F.transform(F.array(read), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0)))), F.lit(0))


def finite(measure: Column) -> Column:
    """A measure that is a number or NaN; infinities become NULL."""
    return F.when(F.isnan(measure) | (F.abs(measure) < float("inf")), measure)


def parse_payload(text: Column, *measure_fields: str) -> Column:
    """Parse a payload with a three-field (or wider) schema; measures are typed doubles.

    A field that does not fit its type becomes NULL on its own; the other fields keep
    their values.
    """
    return _only_element(text, schemas.payload_schema(*measure_fields))


def probe(text: Column) -> Column:
    """The payload's top-level fields as a map of raw text values.

    NULL unless the payload is one JSON object (malformed text, arrays, scalars and
    ``null`` give NULL); a key sent with a JSON null is present with a NULL value.
    """
    return _only_element(text, T.MapType(T.StringType(), T.StringType()))


def is_object(probed: Column) -> Column:
    """True when a probed payload was one JSON object."""
    return probed.isNotNull()


def has_field(probed: Column, name: str) -> Column:
    """True when the payload object names the field (whatever its value)."""
    return F.coalesce(F.map_contains_key(probed, F.lit(name)), F.lit(False))


def is_json_object(text: Column) -> Column:
    return is_object(probe(text))


def reading_fields(topic: Column, parsed: Column, routes: dict[str, tuple[str, str]] | None = None) -> list[Column]:
    """The reading's columns from a payload parsed with ``parse_payload``: timestamp,
    machine, temperature, humidity, pression.  The topic picks the measure; a measure
    field sent on another topic is masked to NULL."""
    routes = routes or schemas.TOPIC_MEASURES
    measures = []
    for stored in schemas.MEASURES:
        value = None
        for topic_name, (field, target) in routes.items():
            if target == stored:
                value = F.when(topic == topic_name, finite(parsed.getField(field))) if value is None else value.when(
                    topic == topic_name, finite(parsed.getField(field)))
        measures.append((value if value is not None else F.lit(None).cast("double")).alias(stored))
    return [event_time(parsed.getField("ts")).alias("timestamp"), parsed.getField("machine_name").alias("machine"),
            *measures]


def unrouted_fields(parsed: Column) -> list[Column]:
    """Reading columns of a payload that carries no topic: every measure present is read."""
    return [
        event_time(parsed.getField("ts")).alias("timestamp"),
        parsed.getField("machine_name").alias("machine"),
        *[finite(parsed.getField(f)).alias(m) for f, m in zip(schemas.PAYLOAD_FIELDS, schemas.MEASURES)],
    ]


def decode_csv(text: Column, schema, sep: str = ",") -> Column:
    """A CSV payload to a typed struct under a DDL or struct schema; a field that does
    not fit its type becomes NULL.  Fields in double quotes may hold separators, line breaks
    and doubled quotes."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return F.from_csv(text, ddl, {"sep": sep, "escape": '"', "multiLine": "true", "lineSep": "\n",
                                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
