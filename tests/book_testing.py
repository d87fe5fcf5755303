"""Helpers of the tests: where the data lie, and how rows are compared."""

import datetime as dt
import decimal
import math
import os

import duckdb

BOOK_TABLES = ("customers", "policies", "claims", "fraud_detection", "training_rows", "scoring_rows")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def book_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in BOOK_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    return v


def sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def same_value(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual, expected, ordered=False, tol=1e-9):
    a = [tuple(norm(v) for v in r) for r in actual]
    e = [tuple(norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: {x} vs {y}"
        assert all(same_value(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
