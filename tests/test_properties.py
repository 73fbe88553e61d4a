"""Property checks on generated application sets against brute-force Python.

Generated rows are made up for the test; they include NULL and odd category
spellings, NULL statuses and repeated application ids with several versions.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.functions import clean_text, flag
from creditlens.operators.current import current_applications
from creditlens.operators.segments import event_rate

GRADES = st.one_of(st.none(), st.sampled_from(["A", " b", "B", "c ", "Z", ""]))
ROWS = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.integers(0, 5),
        GRADES,
        st.one_of(st.none(), st.sampled_from([0, 1])),
    ),
    min_size=1,
    max_size=40,
)


def brute(rows):
    latest = {}
    for app, t, grade, status in rows:
        if app not in latest or t > latest[app][0]:
            latest[app] = (t, grade, status)
    out = defaultdict(lambda: [0, 0])
    for _, grade, status in latest.values():
        key = None if grade is None else grade.strip().upper()
        out[key][0] += 1
        out[key][1] += 1 if status == 1 else 0
    return {k: tuple(v) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_grade_rates_match_brute_force(spark, rows):
    # Versions of one application share the id; ties on time are made exact copies.
    seen = {}
    fixed = []
    for app, t, grade, status in rows:
        if (app, t) in seen:
            grade, status = seen[(app, t)]
        seen[(app, t)] = (grade, status)
        fixed.append((app, t, grade, status))
    df = spark.createDataFrame(
        [(a, dt.datetime(2024, 1, 1) + dt.timedelta(hours=t), g, s) for a, t, g, s in fixed],
        "application_id bigint, received_at timestamp_ntz, loan_grade string, loan_status int",
    )
    cur = current_applications(df.repartition(3)).withColumn("default_flag", flag("loan_status", 1))
    got = {r.loan_grade: (r.total, r.defaults) for r in event_rate(cur, {"loan_grade": clean_text("loan_grade")}).collect()}
    assert got == brute(fixed)
    rates = event_rate(cur, {"loan_grade": clean_text("loan_grade")}).select(
        (F.col("default_rate") - F.col("defaults") * 100.0 / F.col("total")).alias("d")
    )
    assert all(abs(r.d) < 1e-9 for r in rates.collect())
