"""Comparison of Spark results with DuckDB reference statements."""

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
    return v


def _sort_key(row):
    key = []
    for x in row:
        if isinstance(x, float):
            x = f"{x:.6g}"
        key.append((x is None, str(x)))
    return tuple(key)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=_sort_key)


def same_value(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def assert_same_rows(spark_df, con, sql):
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns)
    ra, rb = rows_of(a), rows_of(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert len(x) == len(y) and all(same_value(u, v) for u, v in zip(x, y)), (x, y)
