"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["agreements", "import_batches", "institutions", "places", "field_labels", "org_units",
          "partner_catalog", "later_catalog", "key_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.collect()]


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (2, repr(round(v, 3))) if isinstance(v, float) else (1, repr(v))
                 for v in row)


def compare(df, con, sql, columns=None):
    """Return (ok, message) comparing the rows of ``df`` with those of ``sql`` as multisets.

    Floating-point values compare with a small tolerance (sums may be added in
    another order).
    """
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(sql_rows(con, sql, columns))
    if got == want:
        return True, f"{sum(got.values())} rows"
    a, b = sorted(got.elements(), key=_key), sorted(want.elements(), key=_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return True, f"{len(a)} rows (within tolerance)"
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark: {extra}; only in sql: {missing}")
