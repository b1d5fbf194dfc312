"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from ledgerlake import jobs
from ledgerlake.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def con(sf_dir):
    return duckdb_over(sf_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf_dir, con, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, sf_dir), con, REFERENCE_SQL[name])
