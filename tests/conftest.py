"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = (SparkSession.builder.master("local[4]").appName("ledgerline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .config("spark.sql.warehouse.dir", scratch + "/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_root() + "/sf0.1"


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root() + "/odd"


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_root() + "/sf0.001"


TABLES = ["tickets_train", "tickets_score", "ticket_addresses", "address_coords",
          "tumour_samples", "fungi", "card_txns", "curve_points"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Compare a Spark result with an expected pandas frame as multisets of rows."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = rows_of(got, cols)
    b = rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    keyfn = (lambda r: tuple((x is None, str(x)) for x in r))
    if key:
        idx = [cols.index(k) for k in key]
        keyfn = (lambda r: tuple((r[i] is None, str(r[i])) for i in idx))
    a.sort(key=keyfn)
    b.sort(key=keyfn)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            elif hasattr(x, "isoformat") or hasattr(y, "isoformat"):
                assert str(pd.Timestamp(x)) == str(pd.Timestamp(y)), (c, ra, rb)
            else:
                if isinstance(x, bool) or isinstance(y, bool):
                    assert bool(x) == bool(y), (c, ra, rb)
                else:
                    assert x == y, (c, ra, rb)
