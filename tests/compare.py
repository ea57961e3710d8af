"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for rec in cur.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from SQL"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"{label}: row {i} differs\nspark: {x}\nsql:   {y}"
