"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _same(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, keys, rel=1e-7, abs_=1e-9):
    """Same columns, same number of rows and equal values row by row after
    sorting both frames on the key columns."""
    assert list(spark_pdf.columns) == list(sql_pdf.columns), (list(spark_pdf.columns), list(sql_pdf.columns))
    assert len(spark_pdf) == len(sql_pdf), (len(spark_pdf), len(sql_pdf))
    keys = list(keys)

    def rows(pdf):
        recs = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
        idx = [pdf.columns.get_loc(k) for k in keys]
        return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0)
                                                 for x in (r[i] for i in idx)))

    left, right = rows(spark_pdf), rows(sql_pdf)
    for lrow, rrow in zip(left, right):
        for name, a, b in zip(spark_pdf.columns, lrow, rrow):
            assert _same(a, b, rel, abs_), f"column {name}: spark={a!r} sql={b!r}\nrow spark={lrow}\nrow sql={rrow}"


def check_against_sql(df, sql: str, data_dir: str, keys, rel=1e-7, abs_=1e-9):
    assert_frames_match(df.toPandas(), duckdb_result(sql, data_dir), keys, rel, abs_)
