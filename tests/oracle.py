"""Comparing Spark results with plain SQL run by DuckDB over the same Parquet tables.

Rows are compared as multisets; arrays as sets (order and repeats ignored);
structs field by field; integers and decimals exactly by value; doubles to
9 significant digits.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(value):
    """A comparable form: ints and decimals exact, doubles to 9 significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, Decimal):
        return ("n", format(value.normalize(), "f"))
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        items = {norm(v) for v in value}
        return ("<set>",) + tuple(sorted(items, key=repr))
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def compare(df, root: str, sql: str) -> str | None:
    """None when ``df`` equals the SQL result as a multiset; else a short diff."""
    names, expected_raw = duckdb_rows(root, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = Counter(spark_rows(df))
    expected = Counter(tuple(norm(v) for v in row) for row in expected_raw)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    return f"rows {sum(got.values())} vs {sum(expected.values())}; missing {missing}; extra {extra}"
