"""The nightly pipeline: ingest, star schema, quality audit, risk report and model.

``run_nightly`` is the single entry point. It takes the input tables folder and
an output folder and runs the stages in order. Every table is published as a
whole new version through the output folder's manifest, tagged with the run
id, so a failed stage fails the run without leaving a half-written table, and
running again with the same run id resumes: stages whose tables are already
published for that run are not recomputed, and no rows are duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, band_order, clean_text, nan_to_null
from creditlens.operators import association, model as M, profile, quality
from creditlens.operators.ranking import exact_auc
from creditlens.operators.segments import group_stats, multi_event_rate
from creditlens.plans.audit_jobs import code_rules
from creditlens.plans.common import applications, current_of
from creditlens.plans.ingest_jobs import ingest
from creditlens.plans.star_jobs import publish_star
from creditlens.sources.inputs import Inputs
from creditlens.sources.tables import TableStore, new_run_id, read_table, stage, work_root

RISK_DIMENSIONS = ["age_band", "income_band", "home_ownership", "intent", "grade", "prior_default"]


def audit_table(cur: DataFrame) -> DataFrame:
    """21 rows (check, subject, n_checked, n_flagged): missing values, z-score outliers, range rules."""
    raw = cur.select(*S.RAW_COLUMNS)
    missing = profile.missing(raw, S.RAW_COLUMNS, nan=True, with_rows=True).select(
        F.lit("missing").alias("check"),
        F.col("column_name").alias("subject"),
        F.col("n_rows").alias("n_checked"),
        F.col("n_missing").alias("n_flagged"),
    )
    z = quality.zscore_summary(cur, S.AUDIT_NUMERIC_COLUMNS, S.ZSCORE_THRESHOLD, with_rows=True).select(
        F.lit("zscore").alias("check"),
        F.col("column_name").alias("subject"),
        F.col("n_rows").alias("n_checked"),
        F.col("n_outliers").alias("n_flagged"),
    )
    rules = quality.rule_counts(cur, code_rules()).select(
        F.lit("rule").alias("check"), F.col("rule").alias("subject"), "n_checked", F.col("violations").alias("n_flagged")
    )
    flagged = missing.unionByName(z).unionByName(rules)
    return flagged.select("check", "subject", F.col("n_checked").cast("bigint"), F.col("n_flagged").cast("bigint"))


def star_audit(store: TableStore, run_id: str | None = None) -> DataFrame:
    """NULL counts of every column of the written star tables, plus the orphan fact keys found when they were published."""
    parts = []
    for name in ("dim_customer", "dim_loan", "dim_date", "fact_credit"):
        t = store.read(name, run_id)
        parts.append(
            profile.missing(t, nan=False).select(
                F.lit(name).alias("table_name"), "column_name", F.lit("null").alias("check"), F.col("n_missing").alias("n_flagged")
            )
        )
    parts.append(
        store.read("orphan_keys", run_id).select(
            F.lit("fact_credit").alias("table_name"),
            F.col("key_name").alias("column_name"),
            F.lit("orphan").alias("check"),
            F.col("orphans").cast("bigint").alias("n_flagged"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def risk_segments(cur: DataFrame) -> DataFrame:
    """Default rate per (dimension, segment) for every reported segmentation, in one aggregation."""
    income = nan_to_null("person_income")
    dims = {
        "age_band": band("person_age", S.AGE_BAND_EDGES, S.AGE_BAND_LABELS),
        "income_band": band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS),
        "home_ownership": clean_text("person_home_ownership"),
        "intent": clean_text("loan_intent"),
        "grade": clean_text("loan_grade"),
        "prior_default": clean_text("cb_person_default_on_file"),
    }
    return multi_event_rate(cur, dims, "default_flag").select("dimension", "segment", "total", "defaults", "default_rate")


def publish_risk_report(spark: SparkSession, cur: DataFrame, store: TableStore, run_id: str | None) -> DataFrame:
    """Write the segment report, pricing statistics, correlations and the model's AUC and top coefficients."""
    report = store.write(risk_segments(cur), "risk_report", run_id)
    rate = nan_to_null("loan_int_rate")
    priced = cur.withColumn("_rate", rate)
    store.write(
        group_stats(priced, {"person_home_ownership": clean_text("person_home_ownership")}, "_rate"),
        "interest_by_home_ownership",
        run_id,
    )
    income = nan_to_null("person_income")
    store.write(
        group_stats(
            priced,
            {
                "income_band": band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS),
                "band_order": band_order(income, S.INCOME_BAND_EDGES),
            },
            "_rate",
        ),
        "interest_by_income_band",
        run_id,
    )
    store.write(association.correlation_matrix(cur, ["person_age", "person_income", "loan_amnt"]), "correlation_matrix", run_id)
    frame = store.write(M.model_frame(cur), "model_frame", run_id)
    train = frame.filter("in_train")
    lr = M.fit_logistic(train)
    lr.write().save(f"{store.root}/models/logistic/{run_id or new_run_id()}-{new_run_id()}")
    scored = M.score(lr, frame.filter(~F.col("in_train")))
    store.write(exact_auc(scored, "margin", "label"), "model_auc", run_id)
    store.write(M.importance(M.coefficient_table(spark, lr), M.feature_spread(train), 10), "model_top_coefficients", run_id)
    return report


def quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit current applications (missing values, z-scores, rules) and the written star schema; return the audit."""
    store = TableStore(spark, work_root(spark, "quality_audit"))
    run = new_run_id()
    apps = applications(spark, tables_dir)
    publish_star(apps, store, run)
    store.write(star_audit(store, run), "star_audit", run)
    return store.write(audit_table(stage(current_of(apps), "current_applications")), "quality_audit", run)


def credit_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per (dimension, segment) of current applications, published with pricing, correlation and model results."""
    store = TableStore(spark, work_root(spark, "risk_report"))
    cur = stage(current_of(applications(spark, tables_dir)), "current_applications")
    return publish_risk_report(spark, cur, store, new_run_id())


STAGES = ["ingest", "star_schema", "quality_audit", "risk_report"]
STAGE_TABLES = {
    "ingest": ["raw_export"],
    "star_schema": ["dim_customer", "dim_loan", "dim_date", "fact_credit", "orphan_keys"],
    "quality_audit": ["quality_audit"],
    "risk_report": ["risk_report", "model_top_coefficients"],
}
INVENTORY_TABLES = ["raw_export", "dim_customer", "dim_loan", "dim_date", "fact_credit", "quality_audit", "risk_report"]


def run_nightly(
    spark: SparkSession, tables_dir: str, out_dir: str, run_id: str | None = None, stop_after: str | None = None
) -> DataFrame:
    """Run (or resume) the nightly stages in order; returns the inventory (table_name, n_rows) of the run.

    ``stop_after`` ends the run after the named stage, which is how an
    interrupted run is reproduced in tests.
    """
    store = TableStore(spark, out_dir)
    run_id = run_id or new_run_id()

    def done(stage: str) -> bool:
        latest = store.latest(run_id)
        if latest is None:
            return False
        have = {r.table_name for r in latest.select("table_name").collect()}
        return set(STAGE_TABLES[stage]) <= have

    def current_rows() -> DataFrame:
        if store.path_of("current_applications", run_id) is None:
            store.write(current_of(applications(spark, tables_dir)), "current_applications", run_id)
        return store.read("current_applications", run_id)

    for step in STAGES:
        if not done(step):
            if step == "ingest":
                ingest(read_table(spark, tables_dir, "landing_lines"), store, run_id)
            elif step == "star_schema":
                publish_star(applications(spark, tables_dir), store, run_id, cur=current_rows())
            elif step == "quality_audit":
                store.write(star_audit(store, run_id), "star_audit", run_id)
                store.write(audit_table(current_rows()), "quality_audit", run_id)
            elif step == "risk_report":
                publish_risk_report(spark, current_rows(), store, run_id)
        if step == stop_after:
            break
    return store.inventory(run_id, INVENTORY_TABLES)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly pipeline for this folder of tables and return its table inventory.

    A run that was stopped is continued, unless an input file was replaced since; its inventory is published last and marks it as finished.
    """
    store = Inputs(spark, "nightly", tables_dir, ["loan_applications", "landing_lines"]).store
    run_id = store.open_run("inventory") or new_run_id()
    return store.write(run_nightly(spark, tables_dir, store.root, run_id), "inventory", run_id)
