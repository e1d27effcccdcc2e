"""Table folders, a DuckDB reader and row comparison for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from lodgeflow.schemas import TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, f"sf{sf}")


def duck_for(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    """The DataFrame and the SQL give the same bag of rows (and order, if asked)."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        assert g == w, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
    return got
