"""Jobs about how applications, loans and the whole book developed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import clean_text
from creditlens.operators import history, payments
from creditlens.plans.common import applications, current
from creditlens.sources.inputs import Inputs
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import read_table


def applicant_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each applicant's earlier loans on the day they applied."""
    return history.track_record(current(spark, tables_dir), read_table(spark, tables_dir, "status_updates"))


def application_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of all applications, brought up to date with the files landed since the last call.

    Versions valid at an instant t (valid_from <= t, valid_to later or NULL)
    reproduce any report as it stood then. Applications without new rows keep
    their history; a row that lands late takes its place among the others.
    """
    inputs = Inputs(spark, "application_versions", tables_dir, ["loan_applications"])
    if inputs.any_unseen():
        rows, known = inputs.tables["loan_applications"], inputs.store.find("history")
        if known is None:
            table = history.versions(rows, S.RAW_COLUMNS)
        else:
            touched = inputs.unseen("loan_applications").select("application_id").distinct()
            table = history.versions(rows.join(touched, "application_id", "left_semi"), S.RAW_COLUMNS)
            table = known.join(touched, "application_id", "left_anti").unionByName(table)
        inputs.publish({"history": table})
    return inputs.store.read("history")


def delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often loans move from one payment state to another between reports."""
    out = payments.roll_rates(payments.state_reports(read_table(spark, tables_dir, "status_updates")))
    return out.orderBy("from_state", "to_state")


def payment_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and default rates per month against the same month a year earlier."""
    return payments.seasonality(read_table(spark, tables_dir, "status_updates")).orderBy("month")


def expected_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance likely to be lost to default within a year, per loan grade and payment state."""
    grades = current(spark, tables_dir).select("application_id", clean_text("loan_grade").alias("grade"))
    with Scratch(spark, "losses") as scratch:
        reports = scratch.keep(payments.state_reports(read_table(spark, tables_dir, "status_updates")), "reports")
        return scratch.result(payments.expected_losses(reports, scratch.keep(grades, "grades")))


def portfolio_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and balance in each payment state, month by month, and how many entered and left."""
    known = applications(spark, tables_dir).select("application_id").distinct()
    reports = payments.state_reports(read_table(spark, tables_dir, "status_updates"))
    with Scratch(spark, "book") as scratch:
        reports = scratch.keep(reports.join(known, "application_id", "left_semi"), "reports")
        return scratch.result(payments.book_history(reports))
