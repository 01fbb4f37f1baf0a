"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "transfer_events",
    "contracts",
    "responses",
    "topic_records",
    "page_cursors",
    "request_log",
    "ledger_changes",
    "contract_seeds",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    # DuckDB results come through pandas, which turns decimals into floats and
    # dates into midnight timestamps; compare Spark's values the same way.
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(r[c]) for c in columns))
    return columns, sorted(rows, key=repr)


def assert_same(df, sql: str, tables_dir: str) -> int:
    columns, got = spark_rows(df)
    expected = rows_of(duckdb_frame(sql, tables_dir), columns)
    if got != expected:
        got_set, exp_set = set(got), set(expected)
        extra = sorted(got_set - exp_set, key=repr)[:5]
        missing = sorted(exp_set - got_set, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"unexpected {extra}; missing {missing}"
        )
    return len(got)
