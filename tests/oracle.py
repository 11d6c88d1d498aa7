"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

from vistara.sources.tables import SOURCE_TABLES, table_path

SQL_DIR = Path(__file__).resolve().parent.parent / "vistara" / "plans" / "sql"


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    return con.execute(sql).df()


def _norm(v):
    """Make values from pandas comparable: integral floats as int, midnight timestamps as dates."""
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """Multiset comparison over the Spark result's columns, floats rounded to 6 places."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = run_duckdb(sql, tables_dir)
    missing = [c for c in cols if c not in want.columns]
    if missing or len(want.columns) != len(cols):
        return False, f"columns differ: spark {cols} duckdb {list(want.columns)}"
    g = sorted(rows_of(got, cols), key=_key)
    w = sorted(rows_of(want, cols), key=_key)
    if g == w:
        return True, f"{len(g)} rows equal"
    gs, ws = set(g), set(w)
    only_g = [r for r in g if r not in ws][:3]
    only_w = [r for r in w if r not in gs][:3]
    return False, f"spark {len(g)} rows, duckdb {len(w)} rows; only spark {only_g}; only duckdb {only_w}"
