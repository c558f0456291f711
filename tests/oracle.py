"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from salesmart.sources.schema import TABLES


def canonical(value):
    """A comparable form: decimals by value, doubles to 9 significant digits, naive timestamps."""
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("n", float(f"{value:.9g}"))
    if isinstance(value, Decimal):
        return ("n", float(f"{float(value):.9g}"), value.normalize() if value else Decimal(0))
    if isinstance(value, int):
        return ("n", float(f"{value:.9g}"), Decimal(value))
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        value = value.replace(tzinfo=None)
    return ("v", value)


def duck_rows(path: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con.execute(sql).fetchall()


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, path: str, sql: str) -> None:
    got = as_multiset(spark_df.collect())
    want = as_multiset(duck_rows(path, sql))
    if got != want:
        only_got = [r for r in got if r not in want][:3]
        only_want = [r for r in want if r not in got][:3]
        raise AssertionError(
            f"spark {len(got)} rows, duckdb {len(want)} rows\n"
            f"only in spark: {only_got}\nonly in duckdb: {only_want}"
        )
