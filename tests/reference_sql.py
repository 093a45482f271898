"""Compare a Spark result with the query's reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = (
    "price_observations",
    "price_observations_late",
    "dim_date_prior",
    "dim_product_prior",
    "dim_platform_prior",
    "dim_condition_prior",
    "dim_sale_event_prior",
    "dim_stock_status_prior",
)


def duckdb_rows(sql: str, directory: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(df, sql: str, directory: str) -> int:
    """Assert that ``df`` and ``sql`` give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, directory)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    return len(got)
