"""Running reference SQL in DuckDB over the landed Parquet tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ["store_txn", "txn_arrivals", "landing_lines", "file_manifest"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]
