"""Comparison helpers: a Spark result against DuckDB SQL over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["registrations", "municipalities", "lake_objects", "codebook_entries", "csv_lines", "gold_columns"]


def duck(base: str, sql: str, views: dict[str, str] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    for name, q in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {q}")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", round(v, 6))
    if isinstance(v, np.ndarray):
        return ("l", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float):
            return _norm(v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("t", v.tz_localize(None) if v.tzinfo else v)
    try:
        if pd.isna(v):
            return ("~null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return ("f", round(float(v), 6))
    return ("s", str(v))


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows())


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
