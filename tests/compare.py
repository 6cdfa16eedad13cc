"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["ratings", "movies", "survey_responses", "text_lines", "embeddings"]


def data_root() -> Path:
    """The folder that holds the tables of every scale."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())


def assert_same(df, con, sql, context=""):
    spark_rows = rows_of_spark(df)
    sql_rows = rows_of_sql(con, sql, df.columns)
    if spark_rows != sql_rows:
        only_spark = list((spark_rows - sql_rows).items())[:5]
        only_sql = list((sql_rows - spark_rows).items())[:5]
        raise AssertionError(
            f"{context}: {sum(spark_rows.values())} Spark rows vs {sum(sql_rows.values())} SQL rows;"
            f" only in Spark {only_spark}; only in SQL {only_sql}")
