"""Where the sample tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ("profit_base", "segment_map", "product_catalog", "statement_chart", "terminal_legacy", "terminal_migrated")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
