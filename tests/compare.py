"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pos_lines", "pos_export", "departments")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols, dtype=object)
    return cols, rows_of(pdf, cols)


def assert_same(sdf, sql: str, tables_dir: str) -> int:
    cols, got = spark_rows(sdf)
    want = rows_of(duckdb_result(sql, tables_dir), cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
    return len(got)
