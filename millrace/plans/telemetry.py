"""Jobs over landed telemetry lines (``telemetry_lines``: file_name, line_no, line, landed_at)."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace import schemas, session
from millrace.functions import telemetry as tel
from millrace.functions import times
from millrace.operators import cleaning, keyed, profiles
from millrace.operators import messages as msg_ops
from millrace.sinks import batch as sinks
from millrace.sources import files
from millrace.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]
RECORD_AGE_TODAY = _dt.date(2024, 6, 15)
FILL_VALUE = 50.0
REPLACE_OLD, REPLACE_NEW = 10.0, 20.0
HIGH_VOLTAGE = 200
VOLT_FLAG_THRESHOLD = 30


def decode_lines(lines: DataFrame, keep: list[str] = LINE_KEY) -> DataFrame:
    """Each non-blank line under the six-column layout; malformed fields become NULL.

    The line is split once, in its own projection, and the fields are lifted from it
    through a one-row generator, so filters on decoded fields do not repeat the work.
    """
    parts = lines.where(~tel.is_blank(F.col("line"))).select(*keep, tel.fields(F.col("line")).alias("_parts"))
    return msg_ops.lift(parts, keep, tel.fields_from_parts(F.col("_parts")))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.ensure_utc(spark)
    return decode_lines(read_table(spark, tables_dir, "telemetry_lines").select(*LINE_KEY, "line"))


def telemetry_line_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each landed line under the fixed six-column schema (no header)."""
    return decoded(spark, tables_dir)


def machine_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine: avg/min/max of volt, rotate, pressure, vibration and their six
    pairwise correlations; only fully defined profiles are kept."""
    return profiles.machine_profile(decoded(spark, tables_dir).drop(*LINE_KEY, "datetime"))


MACHINE_SIGNAL_MEANS_SQL = (
    "SELECT machineID, avg(volt) AS avg_volt, avg(rotate) AS avg_rotate, "
    "avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration FROM machines GROUP BY machineID"
)


def machine_signal_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each signal per machine, answered in SQL over the ``machines`` view."""
    return files.sql_view(decoded(spark, tables_dir), "machines", MACHINE_SIGNAL_MEANS_SQL)


def machine_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry lines per machine."""
    return profiles.group_count(decoded(spark, tables_dir), "machineID")


def telemetry_voltage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the columns whose name starts with v (volt, vibration), with the line key."""
    return cleaning.select_regex(decoded(spark, tables_dir), "^v.*", keep=LINE_KEY)


def high_voltage_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with volt above 200 (NULL fails; NaN is above every number)."""
    return cleaning.filter_predicate(decoded(spark, tables_dir), f"volt > {HIGH_VOLTAGE}",
                                     [*LINE_KEY, "datetime", "machineID", "volt"])


def volt_threshold_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when volt is above 30, else 0."""
    d = decoded(spark, tables_dir)
    return d.select(*LINE_KEY, "volt", cleaning.flag_threshold("volt", VOLT_FLAG_THRESHOLD).alias("volt_flag"))


def complete_telemetry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with every field present and every measure a number."""
    return cleaning.drop_nulls(decoded(spark, tables_dir), subset=schemas.TELEMETRY_COLUMNS)


def telemetry_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing measures (NULL or NaN) become 50."""
    return cleaning.fill_nulls(decoded(spark, tables_dir), FILL_VALUE, subset=schemas.TELEMETRY_SIGNALS)


def telemetry_replace_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures exactly equal to 10 become 20."""
    return cleaning.replace_values(decoded(spark, tables_dir), REPLACE_OLD, REPLACE_NEW,
                                   subset=schemas.TELEMETRY_SIGNALS)


def with_event_time(d: DataFrame) -> DataFrame:
    return d.withColumn("event_time", times.parse_timestamp("datetime", times.DATETIME_PATTERNS))


def telemetry_datetime_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datetime text as a timestamp, by the first of the plant's layouts that fits."""
    return with_event_time(decoded(spark, tables_dir)).select(*LINE_KEY, "datetime", "event_time")


def telemetry_record_age(spark: SparkSession, tables_dir: str, today: _dt.date = RECORD_AGE_TODAY) -> DataFrame:
    """Age of each reading in days and in fractional months, to a fixed day."""
    d = decoded(spark, tables_dir).withColumn("event_time", times.parse_timestamp("datetime", times.DATETIME_PATTERNS[0]))
    return d.select(
        *LINE_KEY, "event_time",
        times.age_days("event_time", today).alias("age_days"),
        times.age_months("event_time", today).alias("age_months"),
    )


def with_date(d: DataFrame) -> DataFrame:
    return with_event_time(d).withColumn("date", times.event_date("event_time")).drop("event_time")


def machine_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and day: readings and the mean of each signal."""
    d = with_date(decoded(spark, tables_dir)).where(F.col("date").isNotNull())
    return d.groupBy("machineID", "date").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(s).alias(f"avg_{s}") for s in schemas.TELEMETRY_SIGNALS]
    )


def machine_signal_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and day: each signal's mean and its change from the machine's
    previous day with readings (NULL on a machine's first day), to spot machines
    whose readings wander.  The window runs over the small daily table."""
    daily = machine_daily_profile(spark, tables_dir)
    w = Window.partitionBy("machineID").orderBy("date")
    changes = {f"{s}_change": F.col(f"avg_{s}") - F.lag(f"avg_{s}", 1).over(w) for s in schemas.TELEMETRY_SIGNALS}
    return daily.select("machineID", "date", *[f"avg_{s}" for s in schemas.TELEMETRY_SIGNALS],
                        F.lag("date", 1).over(w).alias("previous_date")).withColumns(changes)


DECODED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())] + list(schemas.TELEMETRY.fields)
)
DAILY_SCHEMA = T.StructType(list(DECODED_SCHEMA.fields) + [T.StructField("date", T.DateType())])


def export_csv(spark: SparkSession, rows: DataFrame, uri: str) -> DataFrame:
    """Write decoded telemetry as CSV with a header to ``uri``; return it read back."""
    sinks.write_csv(rows, uri, header=True)
    return sinks.read_csv(spark, uri, DECODED_SCHEMA, header=True)


def telemetry_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded telemetry written to a CSV folder with a header row, then read back."""
    uri = posixpath.join(session.job_dir(spark, "telemetry_csv_export"), "telemetry")
    return export_csv(spark, decoded(spark, tables_dir), uri)


def export_csv_by_date(spark: SparkSession, rows: DataFrame, uri: str) -> DataFrame:
    """One CSV folder per reading date; a date filter on the read lists only its folders."""
    sinks.write_csv_by_date(rows, uri, date_col="date", header=True)
    return sinks.read_csv_by_date(spark, uri, DAILY_SCHEMA, header=True)


def telemetry_daily_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded telemetry with its reading date, written one folder per day, read back."""
    uri = posixpath.join(session.job_dir(spark, "telemetry_daily_export"), "telemetry_by_date")
    return export_csv_by_date(spark, with_date(decoded(spark, tables_dir)), uri)


def misfit() -> Column:
    """Why a ``line`` does not fit the layout: the first reason that applies, or NULL."""
    line = F.col("line")
    parts = tel.fields(line)
    n = F.size(parts)
    bad_number = F.exists(
        F.slice(parts, 3, 4),
        lambda f: (f != F.lit("")) & ~f.rlike(tel.NUMBER_TEXT) & ~f.rlike(tel.NAN_TEXT),
    )
    no_key = (F.get(parts, 0) == F.lit("")) | (F.get(parts, 1) == F.lit(""))
    return (
        F.when(tel.is_blank(line), "blank")
        .when(line == F.lit(schemas.TELEMETRY_HEADER), "header")
        .when(n < 6, "short")
        .when(n > 6, "long")
        .when(bad_number, "bad_number")
        .when(no_key, "no_key")
    )


def line_quarantine(lines: DataFrame, keep: list[str] = LINE_KEY) -> DataFrame:
    """Lines that do not fit the layout, with the first reason that applies."""
    return lines.select(*keep, "line", misfit().alias("reason")).where(F.col("reason").isNotNull())


def telemetry_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside lines that do not fit the six-column layout, in their own table."""
    session.ensure_utc(spark)
    table = posixpath.join(session.job_dir(spark, "telemetry_line_quarantine"), "quarantine")
    q = line_quarantine(read_table(spark, tables_dir, "telemetry_lines").select(*LINE_KEY, "line"))
    sinks.write_table(q, table)
    return spark.read.parquet(table)


READING = ["event_time", "machineID", *schemas.TELEMETRY_SIGNALS]


def load_history(lines: DataFrame, history: str, quarantine: str) -> None:
    """Add landed lines to the history of readings, one folder per date, and lines that do not
    fit the layout to the quarantine, each once.

    Readings are compared by their values, so a file that is sent again, under whatever name,
    adds nothing; only the dates that the lines touch are read.
    """
    sinks.append_missing(line_quarantine(lines, [*LINE_KEY, "landed_at"]), quarantine, LINE_KEY, "landed_at")
    fitting = with_event_time(decode_lines(lines.where(misfit().isNull()), ["landed_at"])).withColumn("machineID", F.trim("machineID"))
    readings = fitting.where(F.col("event_time").isNotNull() & (F.col("machineID") != ""))
    once = readings.groupBy(*READING).agg(F.min("landed_at").alias("landed_at"))
    sinks.append_missing(once.withColumn("date", times.event_date("event_time")), history, READING, "landed_at", partition="date")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Each reading once, with its date and the time at which it first landed."""
    return spark.read.parquet(history).groupBy(*READING, "date").agg(F.min("landed_at").alias("landed_at"))


def telemetry_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean history of readings from all landed files."""
    session.ensure_utc(spark)
    work = session.job_dir(spark, "telemetry_history_load")
    history = posixpath.join(work, "history")
    load_history(session.spread(read_table(spark, tables_dir, "telemetry_lines")), history, posixpath.join(work, "quarantine"))
    return read_history(spark, history)


def outliers(readings: DataFrame, key: str, signals: list[str], deviations: float = 3) -> DataFrame:
    """Values that lie more than so many standard deviations from the mean of their key's signal;
    one row per reading and signal.

    NULL and NaN are no values.  A signal that never changes has no outliers, whatever rounding
    leaves of its deviation.  Readings of busy keys stay where they are.
    """
    value = {s: F.when(~F.isnan(s), F.col(s)) for s in signals}
    usual = [F.struct(F.avg(v).alias("mean"), F.when(F.min(v) < F.max(v), F.stddev_samp(v)).alias("stddev")).alias(f"_usual_{s}") for s, v in value.items()]
    known = keyed.look_up(readings, readings.groupBy(key).agg(F.count("*").alias("n"), *usual), key)
    each = F.array(*[F.struct(F.lit(s).alias("signal"), v.alias("value"), F.col(f"_usual_{s}.mean").alias("mean"), F.col(f"_usual_{s}.stddev").alias("stddev"))
                     for s, v in value.items()])
    far = F.filter(each, lambda e: F.abs(e["value"] - e["mean"]) > deviations * e["stddev"])
    others = [c for c in readings.columns if c not in signals]
    return known.select(*others, F.inline(far)).withColumn("score", (F.col("value") - F.col("mean")) / F.col("stddev"))


def telemetry_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that are abnormal for their own machine, over the whole clean history."""
    history = telemetry_history_load(spark, tables_dir).select(*READING)
    return outliers(history, "machineID", schemas.TELEMETRY_SIGNALS)
