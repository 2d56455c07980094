"""Each report of the standard run against its reference SQL, run in DuckDB.

The reference SQL is written separately from the Spark jobs, over views named
after the input tables.  Rows are compared as unordered multisets, together
with the column names and their order.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from snapshot_rows import data_root, sorted_rows
from fleetgrowth.plans import batch, steps
from fleetgrowth.plans.reference import reference_sql

JOBS = {
    name: getattr(module, name)
    for module in (batch, steps)
    for name in reference_sql()
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}
REPORTS = sorted(JOBS)


def _duckdb(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module")
def engines():
    return {}


def _check(spark, engines, folder: str, name: str):
    con = engines.get(folder)
    if con is None:
        con = engines[folder] = _duckdb(folder)
    df = JOBS[name](spark, folder)
    got = sorted_rows(df.collect())
    res = con.execute(reference_sql()[name])
    want = sorted_rows(res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert len(got) == len(want)
    assert got == want


def test_every_reference_has_a_report():
    assert set(reference_sql()) - set(REPORTS) == set()


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, engines, sf_small, name):
    _check(spark, engines, sf_small, name)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_on_odd_rows(spark, engines, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows snapshot beside the scaled ones")
    _check(spark, engines, folder, name)
