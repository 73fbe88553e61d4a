"""Stream jobs: quality of the scoring stream and exactly-once results across a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from pyspark.sql import functions as F

from creditlens.operators.current import current_applications
from creditlens.operators.history import default_alerts
from creditlens.operators.ranking import exact_auc
from creditlens.plans import stream_jobs
from creditlens.plans.common import applications
from creditlens.sources.tables import TableStore
from creditlens.streaming import alerts, decisions, status
from creditlens.streaming.common import table_stream
from tests.conftest import data_root


def test_scoring_stream_quality(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scores = stream_jobs.stream_application_scoring(spark, folder)
    cur = current_applications(applications(spark, folder))
    assert scores.count() == cur.count()
    assert scores.filter((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0
    recent = cur.filter(F.to_date("received_at") >= F.lit("2025-01-01").cast("date")).select(
        "application_id", F.when(F.col("loan_status") == 1, 1).otherwise(0).alias("label")
    )
    auc = exact_auc(recent.join(scores, "application_id"), "default_probability", "label").collect()[0].auc
    assert auc >= 0.65


def _copy_in_two(src_dir: str, name: str) -> tuple[str, str]:
    """A landing folder holding only the first of two copies of a table file, and the second file."""
    landing_dir = tempfile.mkdtemp(prefix="landing-")
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(landing_dir, f"{name}.parquet"))
    return landing_dir, os.path.join(src_dir, f"{name}.parquet")


def test_restart_counts_each_decision_once(spark, small_dir):
    landing_dir, src = _copy_in_two(small_dir, "credit_decisions")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    first = decisions.run(table_stream(spark, landing_dir, "credit_decisions"), store, checkpoint)
    first_rows = sorted(tuple(r) for r in first.collect())
    # A second delivery of the same decisions arrives after a restart: nothing is counted twice.
    shutil.copy(src, os.path.join(landing_dir, "credit_decisions_redelivered.parquet"))
    again = decisions.run(table_stream(spark, landing_dir, "credit_decisions"), store, checkpoint)
    assert sorted(tuple(r) for r in again.collect()) == first_rows


def test_tables_in_part_files(spark, small_dir, tmp_path):
    """A table may be a folder of part files; parts added later count too."""
    rows = lambda df: sorted(map(repr, df.collect()))
    for job, name in ((stream_jobs.stream_approval_rates, "credit_decisions"), (stream_jobs.stream_status_monitor, "status_updates")):
        whole = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        first, second = whole.randomSplit([0.5, 0.5], seed=1)
        first.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        job(spark, str(tmp_path))
        second.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, small_dir))


def test_restart_status_monitor(spark, small_dir):
    landing_dir, src = _copy_in_two(small_dir, "status_updates")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    first = sorted(tuple(r) for r in status.run(table_stream(spark, landing_dir, "status_updates"), store, checkpoint).collect())
    shutil.copy(src, os.path.join(landing_dir, "status_updates_redelivered.parquet"))
    again = sorted(tuple(r) for r in status.run(table_stream(spark, landing_dir, "status_updates"), store, checkpoint).collect())
    assert again == first


def test_landing_stream_equals_batch_ingest_across_restart(spark, small_dir):
    from creditlens.sources import landing as batch_landing
    from creditlens.streaming import landing

    landing_dir, src = _copy_in_two(small_dir, "landing_lines")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    landing.run(table_stream(spark, landing_dir, "landing_lines", max_files=1), store, checkpoint)
    shutil.copy(src, os.path.join(landing_dir, "landing_lines_redelivered.parquet"))
    streamed = landing.run(table_stream(spark, landing_dir, "landing_lines", max_files=1), store, checkpoint)
    lines = spark.read.parquet(os.path.join(small_dir, "landing_lines.parquet"))
    batch = batch_landing.accepted_rows(batch_landing.parse_landing(lines))
    got = sorted(map(repr, (tuple(r) for r in streamed.collect())))
    want = sorted(map(repr, (tuple(r) for r in batch.select(*streamed.columns).collect())))
    assert got == want


def test_newer_version_replaces_score(spark, small_dir):
    from creditlens.streaming import scoring

    landing_dir, src = _copy_in_two(small_dir, "loan_applications")
    apps = spark.read.parquet(src)
    cur = current_applications(apps)
    model = scoring.train(cur)
    model_path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.write().save(model_path)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    scoring.run(table_stream(spark, landing_dir, "loan_applications"), model_path, store, checkpoint)
    # A later correction of ten applications (made up for the test): a much larger amount, received a year later.
    corrected = (
        cur.orderBy("application_id")
        .limit(10)
        .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 365 DAYS"))
        .withColumn("loan_amnt", F.col("loan_amnt") * 4)
        .withColumn("loan_percent_income", F.lit(0.9))
    )
    written = os.path.join(tempfile.mkdtemp(prefix="corrections-"), "out")
    corrected.coalesce(1).write.parquet(written)
    part = [f for f in os.listdir(written) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(written, part), os.path.join(landing_dir, "loan_applications_corrections.parquet"))
    final = scoring.run(table_stream(spark, landing_dir, "loan_applications"), model_path, store, checkpoint)
    assert final.count() == final.select("application_id").distinct().count() == cur.count()
    expected = {r.application_id: r.default_probability for r in scoring.probabilities(model, corrected).collect()}
    got = {r.application_id: r.default_probability for r in final.filter(F.col("application_id").isin(list(expected))).collect()}
    assert got == pytest.approx(expected)


def test_alerts_are_raised_once_and_corrected(spark):
    """Made-up reports in three deliveries: one repeats, one is late and makes an earlier report the first serious one."""
    folder = tempfile.mkdtemp(prefix="reports-")
    store, checkpoint = TableStore(spark, tempfile.mkdtemp(prefix="store-")), tempfile.mkdtemp(prefix="ck-")
    borrowers = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "application_id long, applicant_id long")

    def deliver(name, rows):
        rows = [(u, a, dt.date.fromisoformat(p), dt.datetime.fromisoformat(r), s, d, b) for u, a, p, r, s, d, b in rows]
        path = f"{tempfile.mkdtemp(prefix='file-')}/out"
        spark.createDataFrame(rows, alerts.REPORTS_SCHEMA).coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        shutil.copy(os.path.join(path, part), os.path.join(folder, f"status_updates_{name}.parquet"))
        out = alerts.run(table_stream(spark, folder, "status_updates"), borrowers, store, checkpoint)
        return {r.application_id: (r.update_id, r.alerted_at.day, r.loans, r.total_balance) for r in out.collect()}

    written = lambda: store.read_log(alerts.ALERTS, alerts.ALERTS_SCHEMA).count()
    first = [
        (10, 1, "2024-03-01", "2024-04-10", 0, 90, 100.0),
        (11, 2, "2024-03-01", "2024-04-09", 0, 0, 40.0),
        (12, 2, "2024-04-01", "2024-04-11", 0, 0, 30.0),  # not known at the alert
        (13, 3, "2024-03-01", "2024-04-10", 0, 89, 5.0),
        (14, 99, "2024-03-01", "2024-04-10", 1, 120, 5.0),  # unknown loan
    ]
    assert deliver("a", first) == {1: (10, 10, 2, 140.0)} and written() == 1
    assert deliver("b", first) == {1: (10, 10, 2, 140.0)} and written() == 1
    late = [(15, 1, "2024-02-01", "2024-04-05", 1, None, float("nan")), (16, 3, "2024-04-01", "2024-04-20", 1, None, None)]
    assert deliver("c", late) == {1: (15, 5, 1, 0.0), 3: (16, 20, 1, 0.0)} and written() == 3


def test_alerts_gather_only_the_reports_of_people_with_a_serious_one(spark, monkeypatch):
    """Made-up reports; ids, applicants and figures may be null, and rows may repeat."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    borrowers = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None), (None, 9), (5, 10)], "application_id long, applicant_id long")
    everyone = borrowers.select("applicant_id").distinct()
    gathered = []
    monkeypatch.setattr(alerts, "default_alerts", lambda reports: gathered.append(sorted(r.update_id for r in reports.collect())) or default_alerts(reports))
    alerts.raise_alerts(store, borrowers, everyone)
    assert gathered == []  # no reports yet
    month, day = dt.date(2024, 3, 1), lambda d: dt.datetime(2024, 4, d)
    reports = [
        (10, 1, month, day(9), 1, None, 100.0),
        (10, 1, month, day(9), 1, None, 100.0),
        (11, 2, month, day(8), None, None, 40.0),
        (12, 3, month, day(8), 0, 89, 5.0),
        (13, 4, month, day(8), 1, 120, 5.0),
        (14, None, month, day(8), 1, 120, 5.0),
        (15, 5, month, day(8), None, 90, None),
    ]
    store.append_log(spark.createDataFrame(reports, alerts.REPORTS_SCHEMA), alerts.REPORTS)
    alerts.raise_alerts(store, borrowers, everyone.where("applicant_id <> 10"))
    assert gathered == [[10, 10, 11]]
    alerts.raise_alerts(store, borrowers, everyone)
    found = {r.application_id: (r.applicant_id, r.update_id, r.loans, r.total_balance) for r in alerts.current_alerts(store).collect()}
    assert found == {1: (7, 10, 2, 140.0), 5: (10, 15, 1, 0.0)}
