"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["stop_update_log", "transit_stops", "delay_frames", "feed_snapshots"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NA:
        return None
    return v


def rows(pdf: pd.DataFrame, digits: int = 6, json_cols=()) -> Counter:
    out = Counter()
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for c, v in zip(cols, rec):
            if c in json_cols and isinstance(v, str):
                v = json.dumps(json.loads(v), sort_keys=True)
            try:
                if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
                    vals.append(None)
                    continue
            except TypeError:
                pass
            vals.append(_norm(v, digits))
        out[tuple(vals)] += 1
    return out


def spark_rows(df, digits: int = 6, json_cols=()) -> Counter:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return rows(pdf, digits, json_cols)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6, json_cols=()) -> Counter:
    pdf = con.execute(sql).df()[columns]
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return rows(pdf, digits, json_cols)


def assert_same(df, con, sql: str, digits: int = 6, json_cols=()) -> None:
    got = spark_rows(df, digits, json_cols)
    want = duck_rows(con, sql, df.columns, digits, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
