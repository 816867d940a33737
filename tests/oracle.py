"""Run DuckDB statements over the parquet tables of a data folder, registered as views by name."""

import datetime as dt
import decimal
import numbers
import os

import duckdb
import pandas as pd


def duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, numbers.Integral) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, (decimal.Decimal, numbers.Number)) and not isinstance(v, bool):
        f = round(float(v), 6)
        return int(f) if f.is_integer() else f
    return str(v)


def _rows(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.itertuples(index=False)),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def same_rows(spark_df, duck_df, key):
    cols = spark_df.columns
    a = sorted((tuple(_norm(v) for v in row) for row in spark_df.collect()),
               key=lambda t: tuple((x is None, str(x)) for x in t))
    b = _rows(duck_df[cols].astype(object))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y, (x, y)
