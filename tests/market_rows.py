"""Test data folders, and rows of Spark and DuckDB results as comparable multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return Decimal(repr(value))
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str, tables: list[str] | None = None) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [
        "exchanges", "tokens", "markets", "funding_rates", "market_prices",
        "arbitrage_opportunities", "rate_feed", "price_feed", "listing_feed", "events",
    ]
    for name in names:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def make_db(spark, **tables):
    """A table bundle from small row lists; tables not given are empty."""
    from spreadscope.schema import ALL_TABLES
    from spreadscope.sources.tables import Tables

    frames = {name: spark.createDataFrame(rows, ALL_TABLES[name]) for name, rows in tables.items()}
    return Tables(lambda name: spark.createDataFrame([], ALL_TABLES[name]), frames)
