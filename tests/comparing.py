"""The test tables, and comparing Spark results with SQL run on them by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("qa_users", "qa_posts", "qa_comments", "forum_comments", "target_lines",
          "score_exports", "link_exports")


def tables_dir(scale: str) -> str:
    """Folder of the test tables at one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per test table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    base = tables_dir(scale)
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
