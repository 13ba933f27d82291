"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(pd.notna(df[cols]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v) if not isinstance(v, (int, float)) else v)
                                            for v in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return str(a) == str(b) if not isinstance(a, (int, bool)) else a == b


def assert_matches(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    """Same columns, same number of rows and equal rows after sorting."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(cols, rg, rw):
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{rg}\n{rw}"
