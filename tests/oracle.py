"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 3}e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalized_rows(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 6):
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    e, g = normalized_rows(expected, digits), normalized_rows(got, digits)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
