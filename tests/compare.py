"""Result comparison helpers: Spark DataFrame against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if digits is not None:
            if v == 0:
                return 0.0
            mag = math.floor(math.log10(abs(v)))
            return round(v, max(0, digits - 1 - mag))
        return v
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits: int | None = None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int | None = 10) -> tuple[bool, str]:
    """Compare as multisets; ``digits`` rounds floats to that many significant digits."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_rows = rel.fetchall()
    s_cols = spark_df.columns
    d_cols = rel.columns
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    if a == b:
        return True, f"{len(spark_rows)} rows match"
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, (
        f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
        f"only in spark: {only_a}; only in duckdb: {only_b}"
    )
