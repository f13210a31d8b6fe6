"""Every report with reference SQL returns exactly what the SQL returns (DuckDB)."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import assert_same_rows
from moodlake.jobs import dashboard, dedup, fetched, lake, ops, sql, upkeep

JOB_MODULES = [dashboard, dedup, fetched, lake, ops, upkeep]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    expected = duck(root).sql(sql.load(name)).df()
    got = job(name)(spark, root).toPandas()
    assert_same_rows(got, expected)
