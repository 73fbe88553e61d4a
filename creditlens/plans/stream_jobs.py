"""Stream jobs run over the given tables folder until they have caught up with it.

Each job keeps one checkpoint for each input folder under the session's shared
checkpoint folder, so a later call continues where the last one stopped, or
starts anew when an earlier input file was replaced or removed; the
streaming modules can equally be pointed at a landing folder and left running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.current import current_applications
from creditlens.plans.common import applications
from creditlens.sources.inputs import Inputs
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import TableStore, new_run_id
from creditlens.streaming import alerts, decisions, landing, scoring, status
from creditlens.streaming.common import table_stream

SCORING_TRAINED_BEFORE = "2025-01-01"


def _place(spark: SparkSession, job: str, tables_dir: str, table: str) -> tuple[TableStore, str]:
    store = Inputs(spark, job, tables_dir, [table]).store
    return store, f"{store.root}/_checkpoint"


def stream_approval_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily decision counts from the credit_decisions stream, repeated decision ids counted once."""
    store, checkpoint = _place(spark, "stream_approval_rates", tables_dir, "credit_decisions")
    out = decisions.run(table_stream(spark, tables_dir, "credit_decisions"), store, checkpoint)
    return out.select("day", "decisions", "approved", "declined", "referred", "other", "approval_share")


def stream_status_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loans and defaults from the servicer report stream, late reports counted in their month."""
    store, checkpoint = _place(spark, "stream_status_monitor", tables_dir, "status_updates")
    return status.run(table_stream(spark, tables_dir, "status_updates"), store, checkpoint)


def stream_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landing lines, ingested from the landing_lines stream."""
    store, checkpoint = _place(spark, "stream_landing_ingest", tables_dir, "landing_lines")
    return landing.run(table_stream(spark, tables_dir, "landing_lines"), store, checkpoint)


def stream_application_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest default score of every application, scored from the stream with a model trained beforehand."""
    store, checkpoint = _place(spark, "stream_application_scoring", tables_dir, "loan_applications")
    if store.path_of("model") is None:
        cur = current_applications(applications(spark, tables_dir))
        history = cur.filter(F.to_date("received_at") < F.lit(SCORING_TRAINED_BEFORE).cast("date"))
        path = f"{store.root}/models/{new_run_id()}"
        scoring.train(history).write().save(path)
        # a model counts once it is saved whole
        store.write(spark.createDataFrame([(path,)], "path string"), "model")
    model_path = store.read("model").first().path
    return scoring.run(table_stream(spark, tables_dir, "loan_applications"), model_path, store, checkpoint)


def stream_default_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each loan that turned serious, raised from the servicer report stream, with all that its applicant owes.

    Applications that land after their reports get their alerts on the next call.
    """
    inputs = Inputs(spark, "stream_default_alerts", tables_dir, ["loan_applications", "status_updates"])
    with Scratch(spark, "borrowers") as scratch:
        borrowers = scratch.keep(current_applications(inputs.tables["loan_applications"]).select("application_id", "applicant_id"), "borrowers")
        if inputs.any_unseen():
            landed = inputs.unseen("loan_applications").select("applicant_id").distinct()
            alerts.raise_alerts(inputs.store, borrowers, landed)
        reports = table_stream(spark, tables_dir, "status_updates")
        out = alerts.run(reports, borrowers, inputs.store, f"{inputs.store.root}/_checkpoint")
    if inputs.any_unseen():
        inputs.publish({})
    return out
