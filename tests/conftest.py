"""Shared fixtures: a local session, the data folders, and a SQL oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from offerlake.session import build_session

# Collected timestamps are rendered in the process time zone; results are UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("offer_history", "result_pages", "postal_codes", "search_keys", "sweep_pages", "backfill_pages")


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        app_name="offerlake-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"},
    )
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="offerlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


# Columns that decide which version of an offer is current.
VERSION_KEY = "id, try_cast(dateActualisation AS TIMESTAMP), departement_recherche, intitule, dateCreation"


@pytest.fixture(scope="session")
def odd_untied(odd) -> str:
    """The odd tables, minus history rows tied on every version key yet different elsewhere.

    Such rows are equally current, so any one may be kept; removing them gives
    inputs with nulls, repeats and shared keys whose expected output is exact.
    """
    out = tempfile.mkdtemp(prefix="offerlake-odd-untied-")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW h AS SELECT * FROM read_parquet('{odd}/offer_history.parquet')")
    con.execute(
        f"""COPY (
          SELECT * FROM h WHERE ({VERSION_KEY}) IN (
            SELECT ({VERSION_KEY}) FROM (SELECT DISTINCT * FROM h)
            GROUP BY ALL HAVING count(*) = 1)
        ) TO '{out}/offer_history.parquet' (FORMAT parquet)"""
    )
    for name in TABLES[1:]:
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{odd}/{name}.parquet')) TO '{out}/{name}.parquet' (FORMAT parquet)"
        )
    return out


def oracle(sql: str, root: str) -> list[tuple]:
    """Run SQL in DuckDB with the raw tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalize(value):
    """Engine-neutral form of a value: nested rows become tuples, floats round."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert two results hold the same multiset of rows."""
    key = repr
    a = sorted((normalize(r) for r in actual), key=key)
    e = sorted((normalize(r) for r in expected), key=key)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )
