"""Compare a Spark job's result with DuckDB SQL over the same Parquet tables, as
multisets of rows: timestamps as epoch microseconds, floats within a tolerance,
NaN equal to NaN."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["sensor_messages", "telemetry_lines", "shop_floor_events", "process_samples",
          "reading_documents", "document_updates"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _spark_col(name: str, dtype) -> F.Column:
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).alias(name)
    if isinstance(dtype, T.DateType):
        return c.cast("string").alias(name)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c).alias(name)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        fields = dtype.elementType.fields
        return F.transform(c, lambda e: F.struct(*[
            (F.unix_micros(e.getField(f.name)) if isinstance(f.dataType, T.TimestampType) else e.getField(f.name)).alias(f.name)
            for f in fields])).alias(name)
    return c.alias(name)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    norm = df.select(*[_spark_col(f.name, f.dataType) for f in df.schema.fields])
    return df.columns, [tuple(_plain(v) for v in r) for r in norm.collect()]


def _duck_col(name: str, dtype: str) -> str:
    q = f'"{name}"'
    if dtype.startswith("TIMESTAMP"):
        return f"epoch_us({q}) AS {q}"
    if dtype == "DATE":
        return f"CAST({q} AS VARCHAR) AS {q}"
    if dtype == "BLOB":
        return f"hex({q}) AS {q}"
    return q


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    wrapped = f"SELECT {', '.join(_duck_col(c, t) for c, t in zip(cols, types))} FROM ({sql})"
    return cols, [tuple(_plain(v) for v in r) for r in con.sql(wrapped).fetchall()]


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        if v is None:
            return (0, "")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df: DataFrame, con, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} rows vs {len(d_rows)} expected"
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not _same(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
