"""Matched decisions on hand-made rows and against all pairs. All applications here are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa

from creditlens.operators import matching
from creditlens.operators.matching import matched_decisions

SCHEMA = (
    "application_id long, final_decision string, application_date date, person_age int, loan_grade string, loan_intent string,"
    " cb_person_default_on_file string, person_income double, loan_amnt double"
)
START = dt.date(2024, 1, 1)


def _row(key, decision, day=0, age=30, grade="B", income=50_000.0, amount=10_000.0, intent="MEDICAL"):
    return key, decision, START + dt.timedelta(days=day), age, grade, intent, "N", income, amount


def _found(spark, rows):
    return {r.application_id: tuple(r)[1:] for r in matched_decisions(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_limits_are_inclusive(spark):
    rows = [
        _row(1, "DECLINED"),
        _row(2, "APPROVED", day=90, age=31, income=55_000.0),
        _row(3, "APPROVED", day=-90, age=None, grade=" b", amount=9_000.0, income=54_000.0),
        _row(4, "APPROVED", day=91),
        _row(5, "APPROVED", income=55_000.5),
        _row(6, "APPROVED", amount=8_999.0),
        _row(7, "APPROVED", grade="C"),
        _row(8, "APPROVED", income=float("nan")),
        _row(9, "DECLINED", income=None), _row(10, "DECLINED", grade=None), _row(11, "DECLINED", income=-5.0), _row(12, "APPROVED", income=-5.0),
        _row(13, "DECLINED", income=0.0), _row(14, "APPROVED", income=0.0, age=29), _row(15, "DECLINED", age=None),
    ]
    none = (0, 0, None)
    assert _found(spark, rows) == {1: (2, 1, 3), 9: none, 10: none, 11: none, 13: (1, 0, 14), 15: (2, 0, 3)}


def test_equals_all_pairs_where_most_rows_are_alike(spark):
    """A third of the rows are one profile; ties in distance go to the smallest id."""
    rng = random.Random(3)
    rows = []
    for key in range(1200):
        decision = rng.choice(["APPROVED", "DECLINED"])
        rows.append(_row(key, decision) if key % 3 == 0 else _row(
            key, decision, rng.randrange(300), rng.choice([None, 22, 30, 55]), rng.choice("AB"), rng.choice([0.0, 1.0, 45e3, 50e3, 55e3, 6e6]), rng.randrange(8000, 12500, 250) * 1.0))
    want = {}
    for d in (r for r in rows if r[1] == "DECLINED"):
        near = [a for a in rows if a[1] == "APPROVED" and a[4:7] == d[4:7] and abs((a[2] - d[2]).days) <= 90
                and 10 * abs(a[7] - d[7]) <= d[7] and 10 * abs(a[8] - d[8]) <= d[8]]
        older = sum(a[3] is not None and d[3] is not None and a[3] > d[3] for a in near)
        want[d[0]] = len(near), older, min(near, key=lambda a: (abs(a[7] - d[7]), abs(a[8] - d[8]), a[0]))[0] if near else None
    assert _found(spark, rows) == want


def test_counts_alike_profiles_without_writing_pairs():
    """More alike profiles than are held at once: one row for each declined one, equal to a count over all pairs."""
    rng = np.random.default_rng(5)

    def some(size, **more):
        numbers = {"day": rng.integers(19_000, 19_181, size).astype("int32"), "person_income": rng.uniform(45e3, 55e3, size).round(), "loan_amnt": rng.uniform(8e3, 12e3, size)}
        return pa.table({**{c: ["B"] * size for c in matching.ALIKE}, **numbers, "person_age": rng.integers(20, 60, size) * 1.0, **more})

    approved = some(3000, n=rng.integers(1, 6, 3000), first_id=rng.permutation(3000))
    declined = some(500)
    found = matching._compared(approved, declined).to_pylist()
    a = {c: approved[c].to_numpy() for c in approved.column_names if c not in matching.ALIKE}
    assert len(found) == len(declined)
    for row in found:
        far = [np.abs(a[c] - row[c]) for c in matching.AMOUNTS]
        near = (np.abs(a["day"] - row["day"]) <= 90) & (far[0] * 10 <= row["person_income"]) & (far[1] * 10 <= row["loan_amnt"])
        assert row["matches"] == a["n"][near].sum() and row["older_matches"] == a["n"][near & (a["person_age"] > row["person_age"])].sum()
        assert (row["person_income_distance"], row["loan_amnt_distance"], row["first_id"]) == min(zip(far[0][near], far[1][near], a["first_id"][near]))


def test_no_rows(spark):
    assert _found(spark, []) == {}
