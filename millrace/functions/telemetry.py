"""Decoding landed telemetry lines: ``datetime,machineID,volt,rotate,pressure,vibration``.

The line is split at every comma (there is no quoting).  ``datetime`` and
``machineID`` are kept verbatim and are NULL when empty or missing.  A measure is a
decimal number, spaces allowed around it, or ``NaN``; an empty or missing field or
any other text (``n/a``, ``-``, ``1.2.3``) is NULL.  Fields after the sixth are
ignored, and a header line is ordinary data with NULL measures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace import schemas

# A decimal number with optional sign and exponent, spaces allowed around it.
NUMBER_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
NAN_TEXT = r"^ *NaN *$"
BLANK_TEXT = r"^\s*$"


def measure(text: Column) -> Column:
    """The number rule for one measure field."""
    return (
        F.when(text.rlike(NUMBER_TEXT), F.trim(text).cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
    )


def key_text(text: Column) -> Column:
    """A key field: verbatim, NULL when empty or missing."""
    return F.nullif(text, F.lit(""))


def fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def fields_from_parts(parts: Column) -> list[Column]:
    """The six typed telemetry columns from a line's split fields."""
    return [
        key_text(F.get(parts, 0)).alias("datetime"),
        key_text(F.get(parts, 1)).alias("machineID"),
    ] + [measure(F.get(parts, i + 2)).alias(s) for i, s in enumerate(schemas.TELEMETRY_SIGNALS)]


def typed_columns(text_columns: dict[str, Column]) -> list[Column]:
    """Apply the same rules to the six columns already split by a CSV reader."""
    return [
        key_text(text_columns["datetime"]).alias("datetime"),
        key_text(text_columns["machineID"]).alias("machineID"),
    ] + [measure(text_columns[s]).alias(s) for s in schemas.TELEMETRY_SIGNALS]


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_TEXT)
