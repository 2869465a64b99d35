"""Shared helpers: DuckDB views over a data folder and order-insensitive row comparison."""

import datetime
import decimal
import math

import duckdb

TABLES = ["customers", "products", "order_headers", "order_items", "payments", "product_exports"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, (dict, list, tuple)):
        return tuple(map(norm, v.values() if isinstance(v, dict) else v))
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(seq):
    return sorted((tuple(norm(v) for v in r) for r in seq), key=_sort_key)


def assert_same_rows(spark_rows, other_rows):
    a, b = rows(spark_rows), rows(other_rows)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def sql_rows(data_dir, sql):
    con = duck(data_dir)
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
