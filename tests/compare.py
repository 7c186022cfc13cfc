"""Result comparison helpers: normalise rows from Spark and DuckDB, then compare as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

from hitlog.plans.reference import reference_sql
from hitlog.sources.tables import LOG_EXTRACT, LOG_MESSAGES, LOG_STORE, table_path

TABLES = (LOG_MESSAGES, LOG_STORE, LOG_EXTRACT)


def norm_value(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in row) for row in rows)


def duck_rows(tables_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, tables_dir: str, name: str, ordered: bool = False):
    """Assert a Spark DataFrame equals reference query ``name`` (as a multiset, or in order)."""
    cols, expected = duck_rows(tables_dir, name)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = df.collect()
    got, want = norm_rows(actual), norm_rows(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{name}: {len(actual)} vs {len(expected)} rows; extra {extra}; missing {missing}")
    if ordered:
        assert [tuple(map(norm_value, r)) for r in actual] == [tuple(map(norm_value, r)) for r in expected]
