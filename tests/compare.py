"""Comparison of a Spark result with a DuckDB result over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq

TABLES = ["score_ref", "score_live", "monthly_txn", "monthly_activity", "monthly_ownership", "cust_profile",
          "var_rules"]


def duck(base_dir: str, sql: str, via_arrow: bool = True) -> pd.DataFrame:
    """Run SQL over the folder's tables, registered through Arrow or as DuckDB Parquet views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            if via_arrow:
                con.register(t, pq.read_table(path))
            else:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-6) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a = sorted(rows_of(spark_df, cols), key=_key)
    b = sorted(rows_of(duck_df, cols), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (c, ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, ra, rb)
            elif hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
                assert str(x)[:10] == str(y)[:10], (c, ra, rb)
            else:
                assert x == y or str(x) == str(y), (c, ra, rb)
