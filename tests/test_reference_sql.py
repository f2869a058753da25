"""Jobs compared with their independent DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from platewise import jobs, reference_sql
from platewise.schemas import SOURCE_TABLES


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_job_matches_reference_sql(spark, sf01, name):
    got = getattr(jobs, name)(spark, sf01)
    expected = _duck(sf01).execute(reference_sql.job_sql(name)).fetchall()
    actual = [tuple(r) for r in got.collect()]
    assert len(actual) == len(expected)
    assert _norm(actual) == _norm(expected)
