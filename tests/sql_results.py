"""Compare a job with the SQL statement that states its result."""

import glob
import math
import os

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat().replace("T", " ").replace("+00:00", "")
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    if isinstance(v, dict):
        return str(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql):
    """The Spark result and the SQL result hold the same rows (any order, floats to 1e-9)."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    left = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
