"""Approximate profiles against exact answers computed with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from creditlens.plans import audit_jobs
from tests.conftest import data_root

NUMERIC = ["person_age", "person_income", "person_emp_length", "loan_amnt", "loan_int_rate", "loan_percent_income"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("table set not present")
    return path


def _apps(folder):
    return f"read_parquet('{os.path.join(folder, 'loan_applications.parquet')}')"


def test_distinct_counts_within_five_percent(spark, folder):
    got = {r.measure: r.approx_distinct for r in audit_jobs.approx_distinct_profiles(spark, folder).collect()}
    con = duckdb.connect()
    t = _apps(folder)
    exact = {
        "applicants": con.sql(f"SELECT count(DISTINCT applicant_id) FROM {t}").fetchall()[0][0],
        "customer_profiles": con.sql(
            f"SELECT count(*) FROM (SELECT DISTINCT person_age, person_income, person_home_ownership, person_emp_length, "
            f"cb_person_default_on_file, cb_person_cred_hist_length FROM {t})"
        ).fetchall()[0][0],
        "loan_profiles": con.sql(
            f"SELECT count(*) FROM (SELECT DISTINCT loan_intent, loan_grade, loan_amnt, loan_int_rate, "
            f"loan_percent_income, loan_status FROM {t})"
        ).fetchall()[0][0],
    }
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_quantile_ranks(spark, folder):
    rows = audit_jobs.approx_numeric_quantiles(spark, folder).collect()
    con = duckdb.connect()
    cur = (
        f"(SELECT * FROM {_apps(folder)} "
        "QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1)"
    )
    for c in NUMERIC:
        vals = np.array(
            sorted(
                v
                for (v,) in con.sql(f"SELECT {c}::DOUBLE FROM {cur} WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)").fetchall()
            )
        )
        mine = [r for r in rows if r.column_name == c]
        assert len(mine) == 5
        for r in mine:
            assert r.n == len(vals)
            lo = np.searchsorted(vals, r.value, side="left") + 1
            hi = np.searchsorted(vals, r.value, side="right")
            assert hi >= lo, "value must be one of the column's values"
            target = r.q * r.n
            assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1, (c, r.q, lo, hi, target)
