"""Compare query results as multisets of rows, independent of row order.

Numbers compare after rounding to six decimals (so a count read as a double
equals the same count read as an integer), NaN equals NaN, times compare in
UTC, arrays compare element-wise and maps by their sorted entries.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from tabcorpus.sources.tables import TABLES


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (int, float, Decimal)) or type(v).__module__ == "numpy":
        try:
            f = float(v)
        except (TypeError, ValueError):
            return v
        return "NaN" if math.isnan(f) else round(f, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(sql: str, folder: str, cols: list[str]) -> Counter:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    at = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in at) for row in res.fetchall())


def assert_same(df, sql: str, folder: str) -> None:
    cols, got = spark_rows(df)
    want = duckdb_rows(sql, folder, cols)
    extra, lacking = got - want, want - got
    assert not extra and not lacking, (
        f"{sum(extra.values())} rows only in the query, e.g. {list(extra)[:3]}; "
        f"{sum(lacking.values())} rows only in SQL, e.g. {list(lacking)[:3]}")
