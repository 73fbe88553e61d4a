"""The nightly pipeline resumes after a stop without duplicating rows."""

from __future__ import annotations

import tempfile

from creditlens.plans.pipeline import run_nightly, star_audit
from creditlens.sources.tables import TableStore


def _inventory(df):
    return sorted((r.table_name, r.n_rows) for r in df.collect())


def test_resume_matches_uninterrupted_run(spark, small_dir):
    whole = run_nightly(spark, small_dir, tempfile.mkdtemp(prefix="nightly-a-"), run_id="r1")
    out = tempfile.mkdtemp(prefix="nightly-b-")
    partial = run_nightly(spark, small_dir, out, run_id="r2", stop_after="star_schema")
    assert {r.table_name for r in partial.collect()} == {"raw_export", "dim_customer", "dim_loan", "dim_date", "fact_credit"}
    resumed = run_nightly(spark, small_dir, out, run_id="r2")
    assert _inventory(resumed) == _inventory(whole)
    assert len(_inventory(whole)) == 7
    store = TableStore(spark, out)
    fact = store.read("fact_credit", "r2")
    assert fact.count() == fact.select("application_id").distinct().count()
    assert dict(_inventory(whole))["quality_audit"] == 21


def test_star_audit_takes_over_the_search_for_orphan_keys(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="nightly-star-"))
    run_nightly(spark, small_dir, store.root, run_id="r1", stop_after="star_schema")
    audit = star_audit(store, "r1")
    assert "Join" not in audit._jdf.queryExecution().optimizedPlan().toString()
    found = audit.where("check = 'orphan'").collect()
    assert sorted(tuple(r) for r in found) == [("fact_credit", f"{key}_id", "orphan", 0) for key in ("customer", "date", "loan")]
