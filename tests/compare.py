"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["order_extract", "order_resends", "products", "territories", "currency_rates"]


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", float(v), str(v.normalize()) if v == v else str(v))
    if isinstance(v, float):
        return ("num", v, None)
    if isinstance(v, int):
        return ("num", float(v), str(Decimal(v)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, tuple) and a and a[0] == "num" and isinstance(b, tuple) and b and b[0] == "num":
        if a[2] is not None and b[2] is not None:
            return Decimal(a[2]) == Decimal(b[2])
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
