"""Comparison of a job's rows with those of a DuckDB statement over the same tables."""

import math
from pathlib import Path

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_matches_sql(df, root: str, sql: str):
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(duckdb_rows(root, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
