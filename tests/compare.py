"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
    return out


def _equal(a, b, tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT or (not isinstance(a, (str, bytes, list, tuple)) and pd.isna(a)):
        return b is None or b is pd.NaT or (not isinstance(b, (str, bytes, list, tuple)) and pd.isna(b))
    if b is None or (not isinstance(b, (str, bytes, list, tuple)) and pd.isna(b)):
        return False
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def frame_diff(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9,
               ordered: bool = False) -> list[str]:
    """Differences between two results, as readable lines (empty when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} != {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
        return problems
    a = _normalise(actual)
    e = _normalise(expected)
    if not ordered:
        cols = key or list(a.columns)
        a = a.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
        e = e.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _equal(x, y, tol):
                problems.append(f"row {i} column {c}: {x!r} != {y!r}")
                if len(problems) > 10:
                    return problems
    return problems


def assert_matches_sql(df, sql: str, data_dir: str, key=None, tol: float = 1e-9, ordered: bool = False):
    expected = duckdb_result(sql, data_dir)
    actual = df.toPandas()
    problems = frame_diff(actual, expected, key=key, tol=tol, ordered=ordered)
    assert not problems, "\n".join(problems)
