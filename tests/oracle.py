"""Compare a Spark result with an SQL statement of the expected result run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["price_assessments", "price_specifications", "feed_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _exact(v):
    """Decimals and whole numbers keep their kind and every digit; equal decimals read alike."""
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v if isinstance(v, int) else _norm(v)


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-6):
    """Same column names, kinds of values and rows; only floating-point numbers may differ, within ``rel``."""
    found = duck(data_dir).execute(sql)
    names = [column[0] for column in found.description]
    assert spark_df.columns == names, f"columns {spark_df.columns} vs {names} expected"
    got, want = ([tuple(_exact(v) for v in r) for r in rows] for rows in (spark_df.collect(), found.fetchall()))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if not ordered:
        got, want = (sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r)) for rows in (got, want))
    for a, b in zip(got, want, strict=True):
        for x, y in zip(a, b, strict=True):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert type(x) is type(y) and x == y, (a, b)
