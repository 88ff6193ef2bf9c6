"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["retail_lines", "stock_counts", "discount_requests", "customer_contacts",
          "campaigns", "upload_sessions", "upload_rows", "assistant_questions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) or isinstance(b, list):
        return list(a) == list(b)
    return a == b


def assert_same(spark_df, con, sql: str, sort: bool = True) -> int:
    """Rows of the Spark DataFrame equal the DuckDB rows (by column order)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_df = con.execute(sql).fetchall()
    exp = [tuple(_norm(v) for v in r) for r in exp_df]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if sort:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"width {len(g)} != {len(e)}"
        for a, b in zip(g, e):
            if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
                assert a.replace(tzinfo=None) == b.replace(tzinfo=None), (g, e)
            else:
                assert _close(a, b), f"{g} != {e}"
    return len(got)
