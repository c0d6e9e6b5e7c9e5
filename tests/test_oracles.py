"""Each job with a DuckDB statement returns the same rows as that statement (smallest tables)."""

from __future__ import annotations

import pytest

from fluxcast.plans import sql as oracle
from fluxcast.plans.catalog import JOBS
from tests.compare import assert_same_rows

NAMES = [n for n in oracle.available() if n in JOBS]


def test_every_statement_has_a_job():
    assert set(oracle.available()) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, sf_small, name):
    assert_same_rows(JOBS[name](spark, sf_small), sf_small, oracle.statement(name))
