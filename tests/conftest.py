"""Shared fixtures: one local Spark session, the table folders, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from tessera.session import get_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[8]", app_name="tessera-tests", shuffle_partitions=8,
                          conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duckdb_rows(data_dir: str, sql: str, tables: list[str]) -> list:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, expected_rows, columns=None):
    got = spark_df.select(*columns).collect() if columns else spark_df.collect()
    a, b = normalize(got), normalize(expected_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def shuffled_rows(df) -> int:
    """Run a query and count the rows that it sends between tasks."""
    df.collect()

    def count(node) -> int:
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return count(node.executedPlan())
        if "QueryStage" in name:
            return count(node.plan())
        written, children = node.metrics().get("shuffleRecordsWritten"), node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(count(children.apply(k)) for k in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())
