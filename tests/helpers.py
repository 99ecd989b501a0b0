"""Comparison of result tables as multisets, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    """Rows as sorted normalised tuples (None sorts first)."""
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is not None, x) for x in r))


def duckdb_rows(data_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())
