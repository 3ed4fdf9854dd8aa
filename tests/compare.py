"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["quote_pages", "market_pages", "board_pages", "bank_codes", "bank_branches", "bank_staff",
          "bank_merchants", "bank_customers", "bank_accounts", "bank_transactions", "bank_payments",
          "bank_balances"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _sort_key(row):
    exact = tuple((0, "") if isinstance(v, float) else (1, repr(v)) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-9)
    return a == b


def same_rows(got: Counter, want: Counter) -> bool:
    """Multiset equality, doubles equal within a relative 1e-9 (sums of
    doubles depend on the order rows are added in)."""
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))
                                    for x, y in zip(a, b))


def compare(df, con, sql: str) -> tuple[bool, str]:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    if got == want or same_rows(got, want):
        return True, f"{sum(got.values())} rows equal"
    extra, missing = got - want, want - got
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())}; "
                   f"only in spark {list(extra.items())[:3]}; only in sql {list(missing.items())[:3]}")
