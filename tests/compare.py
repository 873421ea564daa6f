"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "ledger_entries",
    "ledger_export",
    "account_holders",
    "access_log",
    "sensor_readings",
    "sensor_messages",
    "sensors",
    "sites",
    "currency_rates",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duck(tables_dir)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False):
    """Same multiset of rows (or same sequence when ``ordered``), floats within tolerance."""
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    got = _rows(spark_df.toPandas(), columns)
    want = _rows(expected, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    float_cols = {i for i, c in enumerate(columns) if any(isinstance(r[i], float) for r in got + want)}
    if not ordered:

        def strip(r):
            return tuple(None if i in float_cols else v for i, v in enumerate(r))

        got = sorted(got, key=lambda r: (_key(strip(r)), _key(r)))
        want = sorted(want, key=lambda r: (_key(strip(r)), _key(r)))
    for g, w in zip(got, want):
        for i, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, rel, abs_tol), f"column {columns[i]}: spark {g} vs reference {w}"
