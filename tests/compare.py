"""Order-insensitive comparison of a Spark result with an expected table."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, list):
        return tuple(v)
    return v


class Table:
    """Rows with named columns, as fetched from DuckDB."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck_table(con, sql: str) -> Table:
    cur = con.execute(sql)
    return Table([d[0] for d in cur.description], cur.fetchall())


def rows_of(df, columns) -> list[tuple]:
    if isinstance(df, Table):
        idx = [df.columns.index(c) for c in columns]
        records = [tuple(r[i] for i in idx) for r in df.rows]
    elif isinstance(df, pd.DataFrame):
        records = df[columns].astype(object).where(df[columns].notna(), None).values.tolist()
    else:
        records = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, decimal.Decimal)) else float(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(actual, expected, columns, rel=1e-9, max_report=5):
    """Assert equal multisets of rows over ``columns``; doubles compared with tolerance."""
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel=rel) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
            if len(bad) >= max_report:
                break
    assert not bad, "rows differ (actual, expected):\n" + "\n".join(map(str, bad))
