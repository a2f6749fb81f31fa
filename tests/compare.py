"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("combinations", "drug_features", "cell_line_features")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_convert("UTC").tz_localize(None).value if v.tzinfo else v.value)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ("ts", ts.tz_convert("UTC").tz_localize(None).value if ts.tzinfo else ts.value)
    return ("str", str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (str, bytes)) and pd.isna(v) is True and not isinstance(v, float):
                v = None
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> None:
    expected = duckdb_result(data_dir, sql)
    got = spark_rows(spark_df)
    columns = columns or list(got.columns)
    assert sorted(columns) == sorted(expected.columns.intersection(columns).tolist()), \
        (columns, list(expected.columns))
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    a, b = sorted(a, key=_coarse), sorted(b, key=_coarse)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _coarse(row: tuple) -> tuple:
    """Sort key with numbers rounded, so float noise does not reorder rows."""
    return tuple((t[0], round(t[1], 3)) if t[0] == "num" else t for t in row)


def _close(x: tuple, y: tuple) -> bool:
    for u, v in zip(x, y):
        if u[0] == "num" and v[0] == "num":
            if not math.isclose(u[1], v[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
