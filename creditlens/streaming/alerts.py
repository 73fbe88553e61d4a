"""Alerts from the servicer report stream when a loan first turns serious.

Each micro-batch adds its reports to a log and works out the alerts of only the
applicants it names, from all their reports so far. An alert is written when it
is new or when a late report has changed it, so a micro-batch replayed after a
restart raises nothing twice. Readers take the last version of each alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.current import latest_per_key
from creditlens.operators.history import default_alerts, is_serious
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import TableStore, new_run_id
from creditlens.streaming.common import run_until_caught_up

REPORTS = "reports"
REPORTS_SCHEMA = (
    "update_id bigint, application_id bigint, period date, reported_at timestamp_ntz, loan_status int, days_past_due int, outstanding_balance double"
)
ALERTS = "alerts"
ALERTS_SCHEMA = "application_id bigint, applicant_id bigint, update_id bigint, alerted_at timestamp_ntz, loans bigint, total_balance double"


def raise_alerts(store: TableStore, borrowers: DataFrame, applicants: DataFrame) -> None:
    """Write the alerts of these applicants that are new or have changed.

    ``borrowers`` tells the applicant of every current application. Most people
    never miss a payment: only the reports of those with a serious one are
    gathered, and written once for the several steps that read them.
    """
    reports = store.read_log(REPORTS, REPORTS_SCHEMA)
    if reports.isEmpty():
        return
    late = borrowers.join(reports.where(is_serious()).select("application_id"), "application_id", "left_semi")
    with Scratch(store.spark, "alerts") as scratch:
        at_risk = scratch.keep(late.select("applicant_id").distinct().join(applicants, "applicant_id", "left_semi"), "at-risk")
        theirs = borrowers.join(at_risk, "applicant_id", "left_semi")
        found = default_alerts(scratch.keep(reports.join(theirs, "application_id"), "reports"))
        fresh = found.join(current_alerts(store), found.columns, "left_anti")
        store.append_log(fresh.withColumn("version", F.lit(new_run_id())), ALERTS)


def current_alerts(store: TableStore) -> DataFrame:
    """The last version of every alert."""
    log = store.read_log(ALERTS, f"{ALERTS_SCHEMA}, version string")
    return latest_per_key(log, "application_id", ["version"]).drop("version")


def run(updates: DataFrame, borrowers: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    columns = [c.split()[0] for c in REPORTS_SCHEMA.split(", ")]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.append_log(batch.select(*columns), REPORTS)
        named = borrowers.join(batch.select("application_id"), "application_id", "left_semi")
        raise_alerts(store, borrowers, named.select("applicant_id").distinct())

    run_until_caught_up(updates, checkpoint, "append", handle, "default_alerts")
    return current_alerts(store)
