"""Read-back of stored documents: time-range lookup, public listing, ordered reads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_SEPARATOR = "to"
RANGE_FORMAT = "%Y%m%d%H%M%S"
HIDDEN_FIELDS = ["_id", "update_time"]


def parse_range(text: str) -> tuple[_dt.datetime, _dt.datetime]:
    """``YYYYMMDDHHMMSStoYYYYMMDDHHMMSS`` into its two bounds (UTC wall times)."""
    lo, hi = text.split(RANGE_SEPARATOR)
    return _dt.datetime.strptime(lo, RANGE_FORMAT), _dt.datetime.strptime(hi, RANGE_FORMAT)


def _ts_literal(value: _dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def filter_time_range(df: DataFrame, ts: str, time_range: str) -> DataFrame:
    """Rows strictly inside the range; both bounds are literals, so the filter reaches
    the Parquet scan."""
    lo, hi = parse_range(time_range)
    return df.where((F.col(ts) > _ts_literal(lo)) & (F.col(ts) < _ts_literal(hi)))


def public_view(df: DataFrame, base_url: str, id_col: str = "id", hide: list[str] | None = None) -> DataFrame:
    """Hide bookkeeping fields and add ``url`` = base + '/' + id (NULL without an id)."""
    hide = HIDDEN_FIELDS if hide is None else hide
    kept = [c for c in df.columns if c not in hide]
    return df.select(*kept, F.concat(F.lit(base_url.rstrip("/") + "/"), F.col(id_col)).alias("url"))


def sort_newest_first(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.orderBy(F.col(ts).desc_nulls_last())


def sort_by_key_time(df: DataFrame, key: str = "machine", ts: str = "timestamp") -> DataFrame:
    return df.orderBy(F.col(key).asc_nulls_first(), F.col(ts).asc_nulls_first())


def first_rows(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order``: planned as a top-k, never a full sort."""
    return df.orderBy(*order).limit(n)
