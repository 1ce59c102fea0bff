"""Helpers comparing Spark results with reference SQL run by DuckDB."""

import datetime as dt
import decimal
import os

import duckdb

SHOP_TABLES = (
    "store_customers", "store_products", "store_orders", "store_order_items",
    "store_order_events", "order_requests", "user_csv_lines",
)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(result):
    return [tuple(_norm(v) for v in r) for r in result]


def sort_key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def assert_same(spark_df, con, sql, ordered=False):
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
