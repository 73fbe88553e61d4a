"""Track records, versions and payment states on hand-computed rows (all made up), and files that land late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators import history, payments
from creditlens.plans import history_jobs
from creditlens.plans.common import applications
from tests.test_refresh import Folder, _rows

REPORTS = "update_id long, application_id long, period date, reported_at timestamp_ntz, loan_status int, days_past_due int, outstanding_balance double"
DAY = lambda text: dt.date.fromisoformat(text)
TIME = lambda text: dt.datetime.fromisoformat(text)


def reports(spark, rows):
    return spark.createDataFrame([(u, a, DAY(p), TIME(r), *rest) for u, a, p, r, *rest in rows], REPORTS)


def test_track_record(spark):
    """One person with four loans, two on the same day; a report counts from the day after it arrives."""
    loans = [(1, 9, "2024-01-10"), (2, 9, "2024-03-01"), (3, 9, "2024-03-01"), (4, 9, "2024-06-01"), (5, 8, "2024-06-01")]
    apps = spark.createDataFrame([(a, p, DAY(d)) for a, p, d in loans], "application_id long, applicant_id long, application_date date")
    updates = reports(spark, [
        (10, 1, "2024-02-01", "2024-02-29 23:59:59", 0, 0, 500.1),
        (10, 1, "2024-02-01", "2024-02-29 23:59:59", 0, 0, 500.1),  # repeated
        (11, 1, "2024-04-01", "2024-05-02 10:00:00", 1, 95, 480.2),
        (12, 1, "2024-03-01", "2024-05-20 10:00:00", 0, 10, 490.0),  # late: an older month than the last known one
        (13, 2, "2024-04-01", "2024-05-31 00:00:00", 0, 0, float("nan")),
        (14, 3, "2024-05-01", "2024-06-01 00:00:00", 1, 99, 70.0),  # arrives on the day itself: not known yet
        (15, 5, "2024-05-01", "2023-01-01 00:00:00", 1, 99, 7.0),  # before its own loan, which is no earlier one
        (16, 77, "2024-05-01", "2023-01-01 00:00:00", 1, 99, 7.0),  # unknown loan
    ])
    got = {r[0]: tuple(r)[1:] for r in history.track_record(apps, updates).collect()}
    assert got == {1: (0, 0, 0, 0.0), 2: (1, 1, 0, 500.1), 3: (1, 1, 0, 500.1), 4: (3, 2, 1, 480.2), 5: (0, 0, 0, 0.0)}


def test_only_asked_days_are_moved_on(spark):
    """A loan with many reports has many days, and only its application date is joined back to it."""
    apps = spark.createDataFrame([(1, 9, DAY("2024-01-01")), (2, 9, DAY("2024-02-10"))], "application_id long, applicant_id long, application_date date")
    updates = reports(spark, [(i, 1, "2024-01-01", f"2024-01-{i:02} 10:00:00", i // 20, 0, 100.0 - i) for i in range(2, 31)])
    record = history.track_record(apps, updates)
    assert {tuple(r) for r in record.collect()} == {(1, 0, 0, 0, 0.0), (2, 1, 1, 1, 70.0)}
    plan = record._jdf.queryExecution().optimizedPlan().toString()
    assert any("Filter" in step and "asked" in step for step in plan.splitlines())


def test_a_person_with_very_many_loans(spark):
    """Half of all loans are one person's; totals equal those counted loan by loan."""
    apps = spark.range(3000).select(F.col("id").alias("application_id"), F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("applicant_id"),
                                    F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 100).cast("int")).alias("application_date"))
    got = history.track_record(apps, reports(spark, []))
    assert {r.application_id: r.prior_loans for r in got.collect()} == {i: (i % 100) // 2 * 30 if i % 2 == 0 else 0 for i in range(3000)}


def test_late_rows_take_their_place_in_the_history(spark, odd_dir):
    """Files landing one by one, the oldest rows last, give the history made from all files at once."""
    apps, folder = applications(spark, odd_dir), Folder()
    for part in (2, 1, 0):
        folder.add("loan_applications", apps.where(F.pmod(F.xxhash64("received_at"), F.lit(3)) == part))
        got = history_jobs.application_versions(spark, folder.path)
        assert _rows(got) == _rows(history.versions(applications(spark, folder.path), S.RAW_COLUMNS))
    assert _rows(history_jobs.application_versions(spark, folder.path)) == _rows(got)


def test_versions_compare_null_and_nan(spark):
    rows = [("2024-01-01", None, 1.0), ("2024-01-02", None, 1.0), ("2024-01-03", "a", 1.0), ("2024-01-04", "a", float("nan")), ("2024-01-05", "a", float("nan")), ("2024-01-06", None, None), ("2024-01-07", None, 1.0)]
    table = spark.createDataFrame([(1, TIME(t), a, b) for t, a, b in rows], "application_id long, received_at timestamp_ntz, a string, b double")
    got = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history.versions(table, ["a", "b"]).sort("version").collect()]
    assert got == [(1, 1, 3, False), (2, 3, 4, False), (3, 4, 6, False), (4, 6, 7, False), (5, 7, None, True)]


BOOK = [
    (1, 1, "2023-01-01", "2023-02-01 00:00:00", 0, 0, 100.0),
    (2, 1, "2023-03-01", "2023-04-01 00:00:00", 0, 35, 90.0),
    (3, 1, "2023-03-01", "2023-05-01 00:00:00", 0, 20, 80.0),  # replaces the report above
    (4, 1, "2023-02-01", "2023-06-01 00:00:00", 0, 0, 95.0),  # late, takes its place
    (5, 1, "2024-03-01", "2024-04-01 00:00:00", 1, None, None),
    (6, 2, "2023-01-01", "2023-02-01 00:00:00", 0, -1, 5.0),  # no valid state
    (7, 2, "2023-02-01", "2023-03-01 00:00:00", None, 5, 5.0),
    (8, 2, "2024-03-01", "2024-04-01 00:00:00", 0, 90, 50.0),
]


def test_moves_between_states(spark):
    got = {tuple(r) for r in payments.roll_rates(payments.state_reports(reports(spark, BOOK))).collect()}
    assert got == {("current", "current", 1, 0.5), ("current", "1-29", 1, 0.5), ("1-29", "default", 1, 1.0)}


def test_losses_within_a_year(spark):
    """A default twelve months later counts, one fourteen months later does not."""
    grades = spark.createDataFrame([(1, "A"), (2, "A")], "application_id long, grade string")
    got = {r.state: tuple(r)[2:] for r in payments.expected_losses(payments.state_reports(reports(spark, BOOK)), grades).collect()}
    assert got == {"default": (1, 0.0, 0, 0, 1.0, 0.0), "90+": (1, 50.0, 0, 0, None, None)}
    more = BOOK + [(9, 3, "2024-03-01", "2024-04-01 00:00:00", 0, 5, 10.0), (10, 4, "2024-02-01", "2024-04-01 00:00:00", 0, 0, 20.0)]
    grades = spark.createDataFrame([(i, "A") for i in range(1, 5)], "application_id long, grade string")
    got = {r.state: tuple(r)[2:] for r in payments.expected_losses(payments.state_reports(reports(spark, more)), grades).collect()}
    assert got["1-29"] == (1, 10.0, 1, 1, 1.0, 10.0) and got["current"] == (1, 20.0, 2, 0, 0.0, 0.0)


def test_book_by_month(spark):
    got = {(str(r.month)[:7], r.state): tuple(r)[2:] for r in payments.book_history(payments.state_reports(reports(spark, BOOK))).collect()}
    assert len(got) == 15 * 6
    assert got["2023-01", "current"] == (1, 100.0, 1, 0) and got["2023-02", "current"] == (1, 95.0, 0, 0)
    assert got["2023-03", "current"] == (0, 0.0, 0, 1) and got["2023-03", "1-29"] == (1, 80.0, 1, 0) and got["2024-02", "1-29"] == (1, 80.0, 0, 0)
    assert got["2024-03", "default"] == (1, 0.0, 1, 0) and got["2024-03", "90+"] == (1, 50.0, 1, 0) and got["2024-03", "1-29"] == (0, 0.0, 0, 1)


def test_seasons(spark):
    rows = [(1, "2022-01-01", 10), (2, "2023-01-01", 0), (3, "2023-01-01", 5), (4, "2023-07-01", 0), (5, "2024-07-01", None), (6, "2025-07-01", 0)]
    table = reports(spark, [(i, i, p, "2025-08-01 00:00:00", 0, late, 1.0) for i, p, late in rows])
    got = {str(r.month)[:7]: (r.loans, r.late_rate, r.late_change, r.late_index) for r in payments.seasonality(table).collect()}
    index = pytest.approx((2 / 3) / (2 / 5))
    assert got == {"2022-01": (1, 100.0, None, index), "2023-01": (2, 50.0, -50.0, index), "2023-07": (1, 0.0, None, 0.0), "2024-07": (1, None, None, 0.0), "2025-07": (1, 0.0, None, 0.0)}


def test_no_reports(spark):
    none = reports(spark, [])
    states = payments.state_reports(none)
    assert payments.roll_rates(states).count() == payments.seasonality(none).count() == payments.book_history(states).count() == 0
    assert payments.expected_losses(states, spark.createDataFrame([], "application_id long, grade string")).count() == 0
