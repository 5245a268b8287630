"""Encoding rows as JSON and CSV text for messages, exports and read-back services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Microsecond timestamps, UTC wall clock, in every JSON text we write.
JSON_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP, "ignoreNullFields": "true"}


def to_json_object(*cols: Column | str) -> Column:
    """One JSON object of the given columns; NULL fields are left out."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def keyed_json(df: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Message layout: ``key`` is the key column as text, ``value`` the row as JSON."""
    cols = columns or df.columns
    return df.select(F.col(key).cast("string").alias("key"), to_json_object(*cols).alias("value"))


def json_array(rows: DataFrame, order: list[str]) -> DataFrame:
    """All rows of a small, already limited table as one JSON array text, in ``order``.

    The rows are gathered by one aggregate, so this is meant for top-k results only.
    """
    packed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.struct(*rows.columns).alias("row"))
    return rows.agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(packed)), lambda p: p.getField("row")), JSON_OPTIONS).alias("json")
    )


def rows_from_json_array(doc: DataFrame, schema, column: str = "json") -> DataFrame:
    """Rows back from a JSON array text, with the given row schema."""
    from pyspark.sql import types as T

    arr = F.from_json(F.col(column), T.ArrayType(schema), {"timestampFormat": JSON_TIMESTAMP})
    return doc.select(F.inline(arr))
