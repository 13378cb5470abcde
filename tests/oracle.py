"""Run reference SQL on DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("campaigns", "daily_performance", "reviews", "review_labels", "model_replies")


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else Decimal(repr(v))
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, ordered: bool = True) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, root)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = normalise(s_rows), normalise(d_rows)
    if ordered:
        assert s == d, _diff(s, d)
    else:
        assert sorted(map(repr, s)) == sorted(map(repr, d)), _diff(s, d)


def _diff(s, d) -> str:
    only_s = [r for r in s if r not in d][:5]
    only_d = [r for r in d if r not in s][:5]
    return f"spark {len(s)} rows, sql {len(d)} rows; only spark: {only_s}; only sql: {only_d}"
