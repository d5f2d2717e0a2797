"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

INPUTS = ("commodity_catalog", "price_bars", "bronze_prices", "dim_commodity", "dim_time", "fact_commodity_price")


def norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


def same(got, expect) -> bool:
    """Equal rows; a number that a last-digit difference rounds to the other side of an edge still counts."""

    def cell(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.01e-6)

    return len(got) == len(expect) and all(len(a) == len(b) and all(map(cell, a, b)) for a, b in zip(got, expect))


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in INPUTS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows(con.sql(sql).fetchall())
