"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["order_lines", "pending_lines", "cv_scores", "color_map", "state_income",
          "age_bands", "size_lists"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_rows, duck_rows, digits: int = 6, tol: float = 1e-6):
    a = normalise(spark_rows, digits)
    b = normalise(duck_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare(spark, df, sql: str, data_dir: str, digits: int = 6):
    """Collect ``df`` and the SQL result, then compare them as multisets."""
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    duck_rows = con.execute(sql).fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.execute(sql).description]
    assert_same(spark_rows, duck_rows, digits)
