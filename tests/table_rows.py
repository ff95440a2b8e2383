"""Rows from Spark and from DuckDB, and whether they are the same."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["purchases", "stat_files", "gen_requests", "model_outputs", "model_pairs", "lineitem", "conversations"]


def data(name: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd-rows copy."""
    return os.path.join(DATA_DIR, name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def row_key(row):
    return tuple(norm(v) for v in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(folder, sql):
    return duck(folder).sql(sql).fetchall()


def assert_same_rows(actual, expected):
    a, e = Counter(map(row_key, actual)), Counter(map(row_key, expected))
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
