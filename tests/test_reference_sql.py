"""Every job that has a DuckDB statement beside it returns the same rows as that statement."""

from __future__ import annotations

import pytest

from creditlens.plans import reference_sql, reference_sql_names
from creditlens.plans.catalog import JOBS
from tests.compare import assert_same

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    assert_same(JOBS[name](spark, small_dir), small_dir, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, reference_sql(name))


def test_every_statement_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)
