"""Shared fixtures: one local Spark session, the test table folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidemark-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _split(row):
    """Exact part (everything but floats) and the floats of a row."""
    exact = tuple("<float>" if isinstance(v, float) else normalise(v) for v in row)
    return exact, tuple(v for v in row if isinstance(v, float))


def assert_same_rows(spark_df, duck_rows, columns=None, rel_tol: float = 1e-9):
    """The Spark result and the reference rows are equal as bags (order ignored); floats
    match within a relative tolerance, everything else exactly."""
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    groups: dict = {}
    for row in want:
        exact, floats = _split(row)
        groups.setdefault(exact, []).append(floats)
    unexpected = []
    for row in got:
        exact, floats = _split(row)
        candidates = groups.get(exact, [])
        match = next((i for i, f in enumerate(candidates)
                      if all(math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12) for a, b in zip(f, floats))), None)
        if match is None:
            unexpected.append(row)
        else:
            candidates.pop(match)
    missing = [k for k, v in groups.items() for _ in v]
    assert not unexpected, f"{len(unexpected)} unexpected rows, e.g. {unexpected[:3]}; missing e.g. {missing[:3]}"


__all__ = ["assert_same_rows", "data_dir", "duck_for"]
