"""Reports keep their rows for empty groups and tables, and results don't follow the files' layout."""

from __future__ import annotations

import pytest

from creditlens.operators import model, profile, quality
from creditlens.plans import lending_jobs, model_jobs, refresh_jobs, stream_jobs
from creditlens.plans.common import applications
from creditlens.sources.tables import TableStore, input_root


def test_zscore_summary_of_an_empty_table(spark):
    none = spark.createDataFrame([], "application_id long, x double, y double")
    got = quality.zscore_summary(none, ["x", "y"]).collect()
    assert [(r.column_name, r.mean, r.n_outliers, r.pct) for r in got] == [("x", None, 0, None), ("y", None, 0, None)]


def test_approximate_counts_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (1, 1), (None, None), (1, None)], "a int, b int")
    assert profile.approx_distinct(rows, {"both": ["a", "b"]}).first().approx_distinct == 4


def test_age_group_without_decisions_has_a_row(spark, tmp_path):
    apps = spark.createDataFrame([(1, 22, 0, "2024-01-01")], "application_id long, person_age int, loan_status int, received_at string")
    decided = spark.createDataFrame([(1, "APPROVED", "2024-01-02")], "application_id long, decision string, decided_at string")
    for name, table in (("loan_applications", apps), ("credit_decisions", decided)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in lending_jobs.approval_rate_gap(spark, str(tmp_path)).collect()}
    assert got == {("under_30", 1, 1, 1.0, None), ("45_plus", 0, 0, None, None)}


def test_forest_does_not_follow_the_file_splits(spark, small_dir):
    def probabilities():
        return {r.application_id: r.probability for r in model_jobs.tree_default_model(spark, small_dir).collect()}

    before, found = spark.conf.get("spark.sql.files.maxPartitionBytes"), probabilities()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        assert probabilities() == pytest.approx(found, abs=1e-12)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_second_call_continues(spark, small_dir):
    """A stream has nothing left to read, and a merge starts from the published table; both give the same rows."""
    rows = lambda df: sorted(map(repr, df.collect()))
    for job in (stream_jobs.stream_approval_rates, refresh_jobs.upsert_applications):
        assert rows(job(spark, small_dir)) == rows(job(spark, small_dir))
    store = TableStore(spark, input_root(spark, "current_applications", small_dir))
    assert store.read("current_applications").count() == applications(spark, small_dir).select("application_id").distinct().count()
