"""Helpers that run reference SQL in DuckDB over the same parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("historical_weather_data", "weather_locations", "climate_zone_limits")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    """A comparable form: NULL-likes to None, numbers rounded, integral numbers as int, dates
    and midnight timestamps as ISO dates (both engines are normalised the same way)."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (np.integer,)):
        v = int(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, base_dir: str, tol: float = 1e-9, digits: int = 6) -> list[str]:
    """Differences between a Spark result and the reference SQL (empty when they agree)."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing or len(cols) != len(want.columns):
        return [f"columns differ: spark={cols} sql={list(want.columns)}"]
    g, w = rows(got, cols, digits), rows(want, cols, digits)
    problems = []
    if len(g) != len(w):
        problems.append(f"row counts differ: spark={len(g)} sql={len(w)}")
    for a, b in zip(g, w):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n    sql {b}")
            if len(problems) > 5:
                break
    return problems


SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "array<int>": "INTEGER[]",
    "array<string>": "VARCHAR[]",
}


def type_differences(spark_df, sql: str, base_dir: str) -> list[tuple[str, str, str]]:
    """(column, spark type, DuckDB type) for every column whose types differ."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    duck_types = [r[1] for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    out = []
    for field, dt_ in zip(spark_df.schema.fields, duck_types):
        want = SPARK_TO_DUCK.get(field.dataType.simpleString(), field.dataType.simpleString().upper())
        if want != dt_:
            out.append((field.name, want, dt_))
    return out
