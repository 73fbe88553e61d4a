"""Names of the registered jobs, for the command line and the test suite."""

from __future__ import annotations

from creditlens.plans import analysis_jobs as ana
from creditlens.plans import building_blocks as blk
from creditlens.plans import audit_jobs as aud
from creditlens.plans import history_jobs as hist
from creditlens.plans import ingest_jobs as ing
from creditlens.plans import lending_jobs as lend
from creditlens.plans import model_jobs as mdl
from creditlens.plans import pipeline as pipe
from creditlens.plans import refresh_jobs as ref
from creditlens.plans import segment_reports as seg
from creditlens.plans import stream_jobs as strm
from creditlens.plans import star_jobs as st
from creditlens.plans import validation_jobs as val

JOBS = {
    "default_rate_by_grade": seg.default_rate_by_grade,
    "default_rate_by_home_ownership": seg.default_rate_by_home_ownership,
    "default_rate_by_intent": seg.default_rate_by_intent,
    "default_rate_by_prior_default": seg.default_rate_by_prior_default,
    "default_rate_by_age_band": seg.default_rate_by_age_band,
    "default_rate_by_income_band": seg.default_rate_by_income_band,
    "default_rate_by_employment": seg.default_rate_by_employment,
    "default_rate_by_income_share": seg.default_rate_by_income_share,
    "share_by_home_ownership": seg.share_by_home_ownership,
    "share_by_intent": seg.share_by_intent,
    "share_by_grade": seg.share_by_grade,
    "share_by_status": seg.share_by_status,
    "interest_by_home_ownership": seg.interest_by_home_ownership,
    "interest_by_income_band": seg.interest_by_income_band,
    "describe_table": aud.describe_table,
    "missing_profile": aud.missing_profile,
    "distinct_values": aud.distinct_values,
    "duplicate_applications": aud.duplicate_applications,
    "approx_distinct_profiles": aud.approx_distinct_profiles,
    "approx_numeric_quantiles": aud.approx_numeric_quantiles,
    "zscore_outliers": aud.zscore_outliers,
    "zscore_summary": aud.zscore_summary,
    "zscore_top_outliers": aud.zscore_top_outliers,
    "code_rule_violations": aud.code_rule_violations,
    "catalog_rule_violations": aud.catalog_rule_violations,
    "iqr_outliers": aud.iqr_outliers,
    "treat_outliers": aud.treat_outliers,
    "normalize_categories": aud.normalize_categories,
    "impute_mean": aud.impute_mean,
    "impute_median": aud.impute_median,
    "impute_mode": aud.impute_mode,
    "impute_constant": aud.impute_constant,
    "correlation_matrix": ana.correlation_matrix,
    "default_correlation": ana.default_correlation,
    "income_amount_density": ana.income_amount_density,
    "segment_lift": ana.segment_lift,
    "relative_risk": ana.relative_risk,
    "amount_by_income_band": ana.amount_by_income_band,
    "interest_gap": ana.interest_gap,
    "adjusted_interest_gap": ana.adjusted_interest_gap,
    "monthly_default_trend": ana.monthly_default_trend,
    "late_arrivals": ana.late_arrivals,
    "build_star_schema": st.build_star_schema,
    "dim_customer": st.dim_customer,
    "dim_loan": st.dim_loan,
    "dim_date": st.dim_date,
    "analysis_view": st.analysis_view,
    "complete_case_fact": st.complete_case_fact,
    "null_profile": st.null_profile,
    "table_row_counts": lend.table_row_counts,
    "approval_funnel": lend.approval_funnel,
    "approval_rate_gap": lend.approval_rate_gap,
    "fairness_metrics": lend.fairness_metrics,
    "merge_status_updates": ref.merge_status_updates,
    "portfolio_exposure": lend.portfolio_exposure,
    "vintage_default_curve": lend.vintage_default_curve,
    "referential_integrity": lend.referential_integrity,
    "regional_enrichment": lend.regional_enrichment,
    "default_rate_by_unemployment_band": lend.default_rate_by_unemployment_band,
    "model_features": mdl.model_features,
    "train_test_split": mdl.train_test_split,
    "logistic_fit": mdl.logistic_fit,
    "score_applications": mdl.score_applications,
    "holdout_roc_auc": mdl.holdout_roc_auc,
    "feature_importance": mdl.feature_importance,
    "classification_metrics": mdl.classification_metrics,
    "tree_default_model": mdl.tree_default_model,
    "score_band_monitoring": mdl.score_band_monitoring,
    "rate_roc_auc": mdl.rate_roc_auc,
    "ingest_landing_csv": ing.ingest_landing_csv,
    "landing_rejects_by_file": ing.landing_rejects_by_file,
    "upsert_applications": ref.upsert_applications,
    "incremental_star_refresh": ref.incremental_star_refresh,
    "quality_audit": pipe.quality_audit,
    "credit_risk_report": pipe.credit_risk_report,
    "nightly_refresh": pipe.nightly_refresh,
    "stream_approval_rates": strm.stream_approval_rates,
    "stream_status_monitor": strm.stream_status_monitor,
    "stream_landing_ingest": strm.stream_landing_ingest,
    "stream_application_scoring": strm.stream_application_scoring,
    "table_scan": blk.table_scan,
    "table_overwrite": blk.table_overwrite,
    "conform_columns": blk.conform_columns,
    "default_flag": blk.default_flag,
    "age_band": blk.age_band,
    "income_band": blk.income_band,
    "surrogate_key": blk.surrogate_key,
    "customer_key_map": blk.customer_key_map,
    "loan_key_map": blk.loan_key_map,
    "preview": blk.preview,
    "encode_prior_default": blk.encode_prior_default,
    "one_hot_home_ownership": blk.one_hot_home_ownership,
    "one_hot_intent": blk.one_hot_intent,
    "encode_grade": blk.encode_grade,
    "default_rate_by_region": seg.default_rate_by_region,
    "interest_by_grade": seg.interest_by_grade,
    "approval_by_grade_and_age": lend.approval_by_grade_and_age,
    "applicant_track_record": hist.applicant_track_record,
    "application_versions": hist.application_versions,
    "delinquency_roll_rates": hist.delinquency_roll_rates,
    "payment_seasonality": hist.payment_seasonality,
    "expected_losses": hist.expected_losses,
    "portfolio_history": hist.portfolio_history,
    "champion_model": val.champion_model,
    "model_backtest": val.model_backtest,
    "explained_scores": val.explained_scores,
    "model_fairness": val.model_fairness,
    "group_disparity_tests": val.group_disparity_tests,
    "model_against_underwriting": val.model_against_underwriting,
    "population_drift": val.population_drift,
    "matched_decisions": lend.matched_decisions,
    "credit_scorecard": val.credit_scorecard,
    "enriched_default_model": val.enriched_default_model,
    "stream_default_alerts": strm.stream_default_alerts,
}
