"""Bag comparison of Spark results with DuckDB or with Python rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "source_rows", "target_rows", "landed_fields",
    "control_config", "run_log", "src_orders", "tgt_orders", "src_ledger", "tgt_ledger", "landed_orders",
    "src_order_details", "src_projects", "copy_task_docs",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating, Decimal)):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, date):
        return pd.Timestamp(v).isoformat()
    return v


def bag(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def assert_same_as_sql(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = bag(got), bag(want)
    assert g == w, f"extra {list((g - w).items())[:3]} missing {list((w - g).items())[:3]}"


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())
