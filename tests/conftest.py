"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ("leagues", "teams", "player_seasons", "player_usage", "player_advanced", "player_misc",
               "player_scoring", "team_playtypes", "team_seasons")


def data_dir(name: str) -> str:
    """A folder of the test data named by TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mixlens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mixlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_clean(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _clean(x)) for k, x in v.items()))
    return v


def _key(row, places):
    return repr(tuple(round(v, places) + 0.0 if isinstance(v, float) else v for v in row))


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, places=4):
    return sorted((tuple(_clean(v) for v in r) for r in df.collect()), key=lambda r: _key(r, places))


def rows_of_sql(root, sql, places=4):
    cur = duck(root).execute(sql)
    names = [d[0] for d in cur.description]
    res = cur.fetchall()
    return names, sorted((tuple(_clean(v) for v in r) for r in res), key=lambda r: _key(r, places))


def assert_same_rows(df, root, sql, places=4, rel=1e-7):
    """The rows of ``df`` on the columns the SQL names equal the SQL's rows."""
    names, want = rows_of_sql(root, sql, places)
    assert set(names) <= set(df.columns), (names, df.columns)
    got = rows_of_spark(df.select(*names), places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
