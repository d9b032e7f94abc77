"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "guest_visits", "package_invoices", "benefit_lines", "service_categories", "package_register",
    "east_visits", "east_invoices", "east_benefits", "west_visits", "west_invoices", "west_benefits",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, want = rows_of_duckdb(con, sql)
    got = rows_of_spark(spark_df)
    if len(cols) != len(spark_df.columns):
        return f"column count {spark_df.columns} vs {cols}"
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"spark rows {sum(got.values())} vs duckdb {sum(want.values())}; "
        f"only in spark: {extra}; only in duckdb: {missing}"
    )
