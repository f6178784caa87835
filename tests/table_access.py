"""Where the test tables lie, and what DuckDB says about them."""

from __future__ import annotations

import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con.execute(sql).fetchall()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def as_multiset(values) -> dict:
    out: dict = {}
    for v in values:
        key = tuple(tuple(x) if isinstance(x, list) else x for x in v)
        out[key] = out.get(key, 0) + 1
    return out
