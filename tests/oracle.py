"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_for(folder):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (bool, int, str)):
        return v
    return repr(v)


def rows_of(values):
    return sorted(repr([_norm(x) for x in r]) for r in values)


def compare(df, con, sql):
    """(same columns, same rows) of a Spark DataFrame and a DuckDB query."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    spark_rows = df.collect()
    same_cols = df.columns == duck_cols
    return same_cols, rows_of(spark_rows) == rows_of(duck_rows), len(spark_rows), len(duck_rows)
