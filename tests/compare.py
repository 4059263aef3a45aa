"""Run a report in Spark and its SQL statement in DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "ad_accounts", "campaign_entities", "adset_entities", "ad_entities", "connector_rows",
    "insight_records", "creative_responses", "reported_winners", "unreported_winners", "alert_receipts",
)


def duck(base: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base / (t + '.parquet')}')")
    return con.sql(sql).to_arrow_table()


def canon(v):
    """A comparable text form: decimals to 4 places, doubles to 9 significant digits, UTC times."""
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{v.quantize(decimal.Decimal('0.0001'))}"
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return "<null>"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if hasattr(v, "item"):
        return canon(v.item())
    if isinstance(v, int):
        return str(v)
    return repr(v)


def rows_of(table) -> Counter:
    cols = table.column_names
    data = table.to_pylist()
    out = Counter()
    for rec in data:
        out[tuple(canon(rec[c]) for c in cols)] += 1
    return out, cols


def assert_same(spark_df, base: Path, sql: str) -> None:
    got = spark_df.toArrow()
    want = duck(base, sql)
    assert list(got.column_names) == list(want.column_names), (got.column_names, want.column_names)
    g, _ = rows_of(got)
    w, _ = rows_of(want)
    if g != w:
        only_g = list((g - w).elements())[:5]
        only_w = list((w - g).elements())[:5]
        raise AssertionError(
            f"{sum(g.values())} spark rows vs {sum(w.values())} sql rows\n"
            f"only in spark: {only_g}\nonly in sql: {only_w}"
        )
