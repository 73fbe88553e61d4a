"""Physical plans: JVM-side expressions only, pruned scans, and map-side reduction before shuffles."""

from __future__ import annotations

import pytest

from creditlens.plans.catalog import JOBS

# Jobs whose DataFrame is planned lazily (no writes or streams while building it).
LAZY = [
    n
    for n in JOBS
    if not n.startswith("stream_")
    and n
    not in {
        "build_star_schema",
        "dim_customer",
        "dim_loan",
        "dim_date",
        "ingest_landing_csv",
        "merge_status_updates",
        "upsert_applications",
        "incremental_star_refresh",
        "quality_audit",
        "credit_risk_report",
        "nightly_refresh",
        "table_overwrite",
        "logistic_fit",
        "score_applications",
        "holdout_roc_auc",
        "feature_importance",
        "classification_metrics",
        "tree_default_model",
        "score_band_monitoring",
    }
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udfs(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in text, f"{name} runs Python per row: {op}"


def test_flagship_reads_only_needed_columns(spark, small_dir):
    text = plan_text(JOBS["default_rate_by_grade"](spark, small_dir))
    assert "ReadSchema: struct<application_id:bigint,received_at:timestamp_ntz,loan_grade:string,loan_status:int>" in text


def test_current_rows_take_one_sort(spark, small_dir):
    text = plan_text(JOBS["default_rate_by_grade"](spark, small_dir))
    assert "WindowGroupLimit" not in text and text.count("Sort [application_id") == 1
    assert "partial_count" in text or "partial_sum" in text


def test_top_outliers_limit_before_the_shuffle(spark, small_dir):
    text = plan_text(JOBS["zscore_top_outliers"](spark, small_dir))
    partial = text.index("WindowGroupLimit [column_name")
    assert "Partial" in text[partial:]


def test_regional_lookup_is_broadcast(spark, small_dir):
    text = plan_text(JOBS["regional_enrichment"](spark, small_dir))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text


def test_decision_summary_combines_before_the_shuffle(spark, small_dir):
    text = plan_text(JOBS["approval_funnel"](spark, small_dir))
    assert "partial_max" in text
