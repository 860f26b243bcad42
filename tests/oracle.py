"""Run DuckDB statements over the input tables and compare with Spark results."""

from __future__ import annotations

import os

import duckdb

TABLES = ("play_feed", "play_games", "game_docs", "schedules", "rosters", "player_prices")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalised(con, relation: str, columns) -> str:
    kinds = {row[0]: row[1] for row in con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()}
    cols = []
    for name in columns:
        kind = kinds[name]
        if "TIME ZONE" in kind:
            cols.append(f"CAST(timezone('UTC', \"{name}\") AS TIMESTAMP) AS \"{name}\"")
        elif kind in ("DOUBLE", "FLOAT"):
            cols.append(f"round(\"{name}\", 6) AS \"{name}\"")
        else:
            cols.append(f"\"{name}\"")
    return "SELECT " + ", ".join(cols) + f" FROM {relation}"


def assert_same_rows(sdf, tables_dir: str, sql: str):
    """The Spark result and the statement's result are equal as multisets."""
    columns = list(sdf.columns)
    got = sdf.toArrow()
    con = connect(tables_dir)
    con.register("spark_result", got)
    con.execute(f"CREATE TEMP TABLE sql_result AS {sql}")
    a = _normalised(con, "spark_result", columns)
    b = _normalised(con, "sql_result", columns)
    n_got = con.execute("SELECT count(*) FROM spark_result").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM sql_result").fetchone()[0]
    missing = con.execute(f"SELECT * FROM (({b}) EXCEPT ALL ({a})) LIMIT 5").fetchall()
    extra = con.execute(f"SELECT * FROM (({a}) EXCEPT ALL ({b})) LIMIT 5").fetchall()
    assert n_got == n_want and not missing and not extra, \
        f"rows {n_got} vs {n_want}; missing {missing}; unexpected {extra}"
