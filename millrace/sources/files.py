"""Landed files: CSV with or without a header, folders as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace import schemas

# CSV settings of the plant's telemetry files: comma separated, no quoting, fields
# kept verbatim (no trimming), an empty field is missing.
TELEMETRY_CSV = {
    "sep": ",",
    "quote": "\u0000",
    "escape": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}


#: CSV that reads back exactly: fields verbatim, quotes doubled, NULL as an empty field,
#: empty text as a pair of quotes, and times to the microsecond.
CSV_ROUND_TRIP = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# What a reader puts in place of a pair of quotes, since empty text would be NULL.
_EMPTY = "\u0001"


def read_round_trip(spark: SparkSession, path: str, schema=None, header: bool = True, **options) -> DataFrame:
    """CSV written with ``CSV_ROUND_TRIP``, under a schema or with inferred types."""
    reader = spark.read.options(**(CSV_ROUND_TRIP | {"emptyValue": _EMPTY} | options)).option("header", str(header).lower())
    found = (reader.schema(schema) if schema else reader.option("inferSchema", "true")).csv(path)
    texts = {f.name: F.when(F.col(f"`{f.name}`") != _EMPTY, F.col(f"`{f.name}`")).when(F.col(f"`{f.name}`").isNotNull(), "")
             for f in found.schema if isinstance(f.dataType, T.StringType)}
    return found.withColumns(texts)


def csv_infer(spark: SparkSession, path: str, known: dict[str, str] | None = None, text: tuple[str, ...] = ()) -> DataFrame:
    """CSV with a header row; column types inferred from the data (one extra pass).

    Columns in ``known`` (name to type) have that type whatever they hold, and those in ``text``
    stay text: codes keep leading zeros, and a measure without any value is still a number.  Quoted fields may hold line
    breaks, so a file is read by one task.
    """
    found = read_round_trip(spark, path, multiLine="true")
    known = {**(known or {}), **dict.fromkeys(text, "string")}
    if not known:
        return found
    schema = T.StructType([T.StructField(f.name, T.StringType() if known.get(f.name) == "string" else f.dataType) for f in found.schema])
    rows = read_round_trip(spark, path, schema, multiLine="true")
    return rows.withColumns({name: F.col(name).cast(kind) for name, kind in known.items() if name in rows.columns and kind != "string"})


def csv_with_schema(spark: SparkSession, path: str, schema, header: bool = True, **options) -> DataFrame:
    """CSV under a declared schema; local paths or any Hadoop URI (hdfs://, s3a://)."""
    return spark.read.schema(schema).options(**options).csv(path, header=header)


def csv_stream(spark: SparkSession, folder: str, schema, header: bool = False,
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None, **options) -> DataFrame:
    """Watch a folder for new CSV files under a fixed schema.

    Files are taken oldest first (by modification time); each file is read once, and
    a checkpointed query remembers which files it has seen.  A trigger takes a number of
    files or, at about, of bytes; Spark allows only one of the two limits.
    """
    reader = spark.readStream.schema(schema).options(**options).option("header", str(header).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.csv(folder)


def telemetry_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed telemetry files as a stream of the six text columns (no header)."""
    return csv_stream(spark, folder, schemas.TELEMETRY_TEXT, header=False,
                      max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger, **TELEMETRY_CSV)


def sql_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Register a table or stream under a name for SQL, optionally running a query on it."""
    df.createOrReplaceTempView(name)
    if query is None:
        return df
    return df.sparkSession.sql(query)
