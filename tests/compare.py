"""Helpers to compare a Spark job with its equivalent SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["bonus_ranks", "bonus_users", "bonus_outbox", "user_docs", "restaurant_docs",
                 "order_docs", "courier_feed", "delivery_feed"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(base_dir, sql)
    cols = columns or s_cols
    assert set(cols) <= set(d_cols), f"SQL lacks columns {set(cols) - set(d_cols)}"
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    left = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    only_spark = left - right
    only_sql = right - left
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}")
    return len(s_rows)
