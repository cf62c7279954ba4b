"""Row comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["sale_records", "customer_roster", "product_catalog", "city_directory", "feed_batches",
          "outlet_directory", "sale_outlets", "events"]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else str(value)
    if isinstance(value, float):
        return repr(round(value, 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    return value


def normalized_rows(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in rows]


def sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalized_rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized_rows([tuple(r) for r in df.collect()])


def differences(expected: list[tuple], actual: list[tuple], limit: int = 5) -> list[str]:
    """Rows present in one side only, as a multiset comparison."""
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return [f"missing {r}" for r in missing] + [f"extra {r}" for r in extra]
