"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("event_log", "features_wide", "wide_raw", "train_rows", "score_rows", "source_rows")


def duckdb_rows(tables_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _key(row):
    return tuple((x[0], repr(x[1:])) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def _close(a, b, tol=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, names: list[str], sql_rows, tol: float = 1e-9) -> None:
    """Equal as multisets, floats within ``tol``; columns matched by position."""
    got = sorted((tuple(_norm(r[n]) for n in names) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"{g} != {w}"
