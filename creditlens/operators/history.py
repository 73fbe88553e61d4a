"""What was known when: versions of an application, and an applicant's earlier loans.

Both follow events in time instead of comparing every pair of a person's loans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import utc_date
from creditlens.operators.ranking import prefix_sums

#: Balances are added up exactly, to this many decimals.
MONEY = "decimal(38,8)"


def versions(rows: DataFrame, values: Sequence[str], key: str = "application_id", received: str = "received_at") -> DataFrame:
    """One row per version of each key: version, valid_from, valid_to, is_current and the values.

    A row opens a version when any value differs from the row received before
    it; NULL equals NULL and NaN equals NaN. Repeated rows open none.
    """
    by_key = Window.partitionBy(key)
    state = F.struct(*values)
    before = F.lag(state).over(by_key.orderBy(received))
    opened = rows.withColumn("_same", F.coalesce(before.isNotNull() & before.eqNullSafe(state), F.lit(False))).where("not _same")
    until = F.lead(received).over(by_key.orderBy(received))
    return opened.select(
        F.col(key).cast("bigint").alias(key),
        F.row_number().over(by_key.orderBy(received)).alias("version"),
        F.col(received).alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
        *values,
    )


def report_changes(reports: DataFrame) -> DataFrame:
    """Adds what each report changes of its loan's state: ``reported`` and ``defaults`` (1 for the first such report) and ``balance``.

    The balance is the one that the report of the latest period states. A repeated report changes nothing.
    """
    arrived = Window.partitionBy("application_id").orderBy("reported_at", "update_id")
    until = arrived.rowsBetween(Window.unboundedPreceding, 0)
    defaulted = F.coalesce(F.col("loan_status") == 1, F.lit(False))
    zero = F.lit(0).cast(MONEY)
    latest = F.struct("period", "reported_at", "update_id", F.coalesce(F.col("outstanding_balance").try_cast(MONEY), zero).alias("amount"))
    known = reports.select(
        "*",
        F.lag(F.lit(1)).over(arrived).isNull().cast("int").alias("reported"),
        (defaulted & (F.count_if(defaulted).over(until) == 1)).cast("int").alias("defaults"),
        F.max(latest).over(until)["amount"].alias("_owed"),
    )
    return known.withColumn("balance", F.col("_owed") - F.coalesce(F.lag("_owed").over(arrived), zero)).drop("_owed")


def track_record(apps: DataFrame, updates: DataFrame) -> DataFrame:
    """Per application, its applicant's earlier loans as known on its application date.

    Every loan and every servicer report is an event that changes the
    applicant's totals from the following day on: one more loan, one more loan
    with a report or a default, or another balance in place of the last known
    one. Events are summed per applicant and day, so an applicant has at most as
    many rows as there are days, and a running sum over them gives the totals.
    """
    apps = apps.select("application_id", "applicant_id", "application_date")
    reports = report_changes(updates).select(
        "application_id", F.date_add(utc_date("reported_at", updates.schema["reported_at"].dataType), 1).alias("day"), "reported", "defaults", "balance"
    ).where("reported <> 0 or defaults <> 0 or balance <> 0")
    next_day = F.date_add("application_date", 1)
    on_loans = reports.join(apps, "application_id").select(
        "applicant_id", F.greatest("day", next_day).alias("day"), F.lit(False).alias("asked"), F.lit(0).alias("loans"), "reported", "defaults", "balance"
    )
    none = [F.lit(0).alias("reported"), F.lit(0).alias("defaults"), F.lit(0).cast(MONEY).alias("balance")]
    applied = apps.select("applicant_id", next_day.alias("day"), F.lit(False).alias("asked"), F.lit(1).alias("loans"), *none)
    # a day on which the totals are asked for, with no event of its own; the others need not be moved again
    asked = apps.select("applicant_id", F.col("application_date").alias("day"), F.lit(True).alias("asked"), F.lit(0).alias("loans"), *none)
    totals = ["loans", "reported", "defaults", "balance"]
    days = on_loans.unionByName(applied).unionByName(asked).groupBy("applicant_id", "day").agg(F.max("asked").alias("asked"), *[F.sum(c).alias(c) for c in totals])
    until = Window.partitionBy("applicant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select("applicant_id", F.col("day").alias("application_date"), "asked", *[F.sum(c).over(until).alias(c) for c in totals]).where("asked")
    return apps.join(known, ["applicant_id", "application_date"]).select(
        F.col("application_id").cast("bigint"),
        F.col("loans").cast("bigint").alias("prior_loans"),
        F.col("reported").cast("bigint").alias("prior_reported"),
        F.col("defaults").cast("bigint").alias("prior_defaults"),
        F.col("balance").cast("double").alias("prior_balance"),
    )


def is_serious() -> Column:
    """Whether a servicer report says that the loan has defaulted or is 90 days late."""
    return (F.col("loan_status") == 1) | (F.col("days_past_due") >= 90)


def default_alerts(reports: DataFrame) -> DataFrame:
    """One row per loan that ever had a serious report: the first such report, and what its applicant owed by then.

    ``reports`` are servicer reports with the loan's ``applicant_id``. As in
    :func:`track_record`, every report changes its applicant's totals, and running
    sums over range buckets give the totals at each instant; a person with very
    many loans is spread over several buckets.
    """
    first = reports.where(is_serious()).groupBy("application_id", "applicant_id").agg(F.min(F.struct("reported_at", "update_id")).alias("first"))
    changes = report_changes(reports).select("applicant_id", "reported_at", F.col("reported").alias("loans"), "balance")
    totals = ["loans", "balance"]
    instants = changes.groupBy("applicant_id", "reported_at").agg(*[F.sum(c).cast(MONEY).alias(c) for c in totals])
    known = prefix_sums(instants, ["applicant_id"], "reported_at", totals)
    known = known.select("applicant_id", F.col("reported_at").alias("alerted_at"), *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in totals])
    alerts = first.select("application_id", "applicant_id", "first.update_id", F.col("first.reported_at").alias("alerted_at"))
    return alerts.join(known, ["applicant_id", "alerted_at"]).select(
        F.col("application_id").cast("bigint"), F.col("applicant_id").cast("bigint"), F.col("update_id").cast("bigint"), "alerted_at",
        F.col("loans").cast("bigint"), F.col("balance").cast("double").alias("total_balance"),
    )
