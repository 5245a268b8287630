"""Jobs over process measurements (``process_samples``)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas, session
from millrace.operators import cleaning, profiles, sequences
from millrace.sinks import batch as sinks
from millrace.sources import files
from millrace.sources.tables import read_table

TABLE = "process_samples"
SCREENED = "T_data_1_1"
#: Types that an export's columns have even where its values would suggest others.
EXPORT_TYPES = {"sample_time": "timestamp", "batch_code": "string", **dict.fromkeys(schemas.PROCESS_MEASURES, "double")}
WORKING_RANGE = (220, 282)
THRESHOLD = 250


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.ensure_utc(spark)
    return read_table(spark, tables_dir, TABLE)


def screen(df: DataFrame, col: str = SCREENED) -> DataFrame:
    """Drop negative readings (NULL and NaN stay) and flag the working range and the
    threshold; every kept row keeps all its columns, repeats included."""
    kept = cleaning.drop_negative(df, col)
    return kept.withColumns({
        "in_range": cleaning.flag_between(col, *WORKING_RANGE),
        f"above_{THRESHOLD}": cleaning.flag_threshold(col, THRESHOLD),
    })


def column_summary(screened: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric column."""
    numeric = [c for c, t in screened.dtypes if t in ("double", "float", "int", "bigint") and c != f"above_{THRESHOLD}"]
    return profiles.describe_columns(screened, numeric)


def screen_process_file(spark: SparkSession, csv_path: str, summary_table: str) -> DataFrame:
    """The screening job over a process CSV export: read it with its header and
    inferred types, publish the column summary of the kept rows to ``summary_table``,
    and return the filtered, flagged table."""
    session.ensure_utc(spark)
    screened = screen(files.csv_infer(spark, csv_path, EXPORT_TYPES))
    sinks.write_table(column_summary(screened), summary_table)
    return screened


def process_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened process samples from the stored table (see ``screen_process_file`` for
    the CSV job); the column summary is published beside the run."""
    screened = screen(samples(spark, tables_dir))
    summary_table = posixpath.join(session.job_dir(spark, "process_screening"), "column_summary")
    sinks.write_table(column_summary(screened.select(*schemas.PROCESS_MEASURES)), summary_table)
    return screened


def process_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each numeric column of the screened samples."""
    return profiles.describe_columns(screen(samples(spark, tables_dir)), schemas.PROCESS_MEASURES)


def process_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct sample (NULLs equal, NaNs equal)."""
    return cleaning.distinct_rows(samples(spark, tables_dir))


def process_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and distinct row counts."""
    return profiles.row_counts(samples(spark, tables_dir))


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct rows (about 1.2% standard error)."""
    return profiles.approx_distinct_rows(samples(spark, tables_dir))


def process_excursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, each spell in which the process temperature stays outside its working range."""
    kept = cleaning.drop_negative(cleaning.distinct_rows(samples(spark, tables_dir)), SCREENED)
    measured = kept.where(F.col(SCREENED).isNotNull() & ~F.isnan(SCREENED))
    return sequences.spells(measured, ["batch_code"], "sample_time", SCREENED, ~F.col(SCREENED).between(*WORKING_RANGE))
