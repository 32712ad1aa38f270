"""Each job with a DuckDB statement of its result returns the same rows, at sf0.01 and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from shiftlens.plans import jobs, report_run
from shiftlens.plans.oracle import ORACLE_SQL
from shiftlens.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, rows_of


FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield con
    con.close()


def _py(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, duck, name):
    df = getattr(jobs, name, None) or getattr(report_run, name)
    df = df(spark, folder)
    expected_rel = duck.sql(ORACLE_SQL[name])
    assert [c.lower() for c in expected_rel.columns] == df.columns, f"columns differ: {expected_rel.columns} vs {df.columns}"
    expected = [tuple(_py(v) for v in r) for r in expected_rel.fetchall()]
    actual = rows_of(df)
    assert_same_rows(actual, expected, df.columns)
