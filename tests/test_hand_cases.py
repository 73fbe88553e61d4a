"""Hand-computed cases: a six-application table and operator edge cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, split_bucket
from creditlens.operators import association, model as M, profile, quality, star
from creditlens.operators.current import current_applications
from creditlens.operators.segments import event_rate, share
from creditlens.operators.servicing import key_integrity
from creditlens.plans.audit_jobs import code_rules
from creditlens.plans.star_jobs import credit_fact, customer_dimension, loan_dimension

COLUMNS = ["application_id", "received_at", "application_date"] + S.RAW_COLUMNS
T0 = dt.datetime(2024, 1, 1, 12, 0)
D0 = dt.date(2024, 1, 1)
SIX = [
    (1, T0, D0, 24, 29999.0, "RENT", 0.0, "EDUCATION", "A", 3000.0, 7.5, 1, 0.10, "N", 2),
    (2, T0, D0, 24, 29999.0, "RENT", 0.0, "EDUCATION", "A", 3000.0, 7.5, 1, 0.10, "N", 2),
    (3, T0, D0, 25, 30000.0, "OWN", None, "MEDICAL", "B", 6000.0, 10.0, 0, 0.20, "N", 3),
    (4, T0, D0, 55, 100000.0, "MORTGAGE", 10.0, "VENTURE", "C", 31000.0, None, 0, 0.31, "Y", 20),
    (5, T0, D0, 17, 50000.0, "OTHER", 1.0, "PERSONAL", "G", 0.0, 50.5, 0, 0.00, "N", 0),
    (6, T0, D0, 101, 70000.0, "RENT", 5.0, "HOMEIMPROVEMENT", "D", 21000.0, 50.0, 1, 0.30, "Y", 30),
]
SCHEMA = (
    "application_id bigint, received_at timestamp_ntz, application_date date, person_age int, person_income double, "
    "person_home_ownership string, person_emp_length double, loan_intent string, loan_grade string, loan_amnt double, "
    "loan_int_rate double, loan_status int, loan_percent_income double, cb_person_default_on_file string, "
    "cb_person_cred_hist_length int"
)


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, SCHEMA)


def test_star_counts_and_complete_cases(six):
    dc, dl = customer_dimension(six), loan_dimension(six)
    f = credit_fact(six, dc, dl)
    assert (dc.count(), dl.count(), f.count()) == (5, 5, 6)
    no_nulls = F.lit(True)
    for c in S.RAW_COLUMNS:
        no_nulls = no_nulls & F.col(c).isNotNull()
    assert sorted(r.application_id for r in six.filter(no_nulls).collect()) == [1, 2, 5, 6]
    keys = {r.application_id: (r.customer_id, r.loan_id) for r in f.collect()}
    assert keys[1] == keys[2] == (1, 1)


def test_bands_and_rates(six):
    flagged = six.withColumn("default_flag", F.when(F.col("loan_status") == 1, 1).otherwise(0))
    rates = {
        r.age_band: (r.defaults, r.total)
        for r in event_rate(flagged, {"age_band": band("person_age", S.AGE_BAND_EDGES, S.AGE_BAND_LABELS)}).collect()
    }
    assert rates == {"18-24": (2, 3), "25-34": (0, 1), "55+": (1, 2)}
    inc = six.select("application_id", band("person_income", S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS).alias("b"))
    assert [r.b for r in inc.orderBy("application_id").collect()] == ["< 30k", "< 30k", "30k-50k", "100k+", "50k-70k", "70k-100k"]


def test_rules_and_catalog(six):
    got = {r.rule: r.violations for r in quality.rule_counts(six, code_rules()).collect()}
    assert got == {"invalid_age": 2, "invalid_interest_rate": 1, "invalid_loan_amount": 1}
    dom = {r.column_name: r.violations for r in quality.domain_violations(six, S.CATALOG_RANGES, {}, ["loan_int_rate"]).collect()}
    assert dom["loan_int_rate"] == 2
    assert [r.application_id for r in six.filter(F.col("loan_percent_income") > 0.30).collect()] == [4]


def test_missing_and_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, 3.0)], "application_id bigint, x double")
    nulls = {r.column_name: r.n_missing for r in profile.missing(df, ["x"], nan=False).collect()}
    both = {r.column_name: r.n_missing for r in profile.missing(df, ["x"], nan=True).collect()}
    assert nulls["x"] == 1 and both["x"] == 2
    filled = {r.application_id: r.x for r in quality.impute_mean(df, ["x"]).collect()}
    assert filled == {1: 1.0, 2: 2.0, 3: 2.0, 4: 3.0}


def test_zscore_cases(spark):
    df = spark.createDataFrame([(i, 0.0) for i in range(19)] + [(19, 100.0)], "application_id bigint, x double")
    out = quality.zscore_outliers(df, ["x"]).collect()
    assert len(out) == 1 and out[0].z == pytest.approx(4.248529, abs=1e-6)
    s = quality.zscore_summary(df, ["x"]).collect()[0]
    assert s.mean == pytest.approx(5.0) and s.sd == pytest.approx(22.360680, abs=1e-6)
    edge = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, 1.0)], "application_id bigint, x double")
    assert quality.zscore_outliers(edge, ["x"], threshold=1.0).count() == 0
    for rows in ([], [(1, 5.0)], [(1, 2.0), (2, 2.0)], [(1, None), (2, None)]):
        d = spark.createDataFrame(rows, "application_id bigint, x double")
        assert quality.zscore_outliers(d, ["x"]).count() == 0


def test_iqr_and_median(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "application_id bigint, x double")
    out = quality.iqr_outliers(df, ["x"]).collect()
    assert len(out) == 1 and out[0].value == 10.0
    assert (out[0].q1, out[0].q3, out[0].lower, out[0].upper) == pytest.approx((1.75, 4.75, -2.75, 9.25))
    med = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "application_id bigint, x double")
    filled = {r.application_id: r.x for r in quality.impute_median(med, ["x"]).collect()}
    assert filled[5] == pytest.approx(2.5)


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, None)], "application_id bigint, c string")
    assert {r.application_id: r.c for r in quality.impute_mode(df, ["c"]).collect()}[4] == "a"


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    rows = {(r.col_a, r.col_b): r.r for r in association.correlation_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("x", "x")] is None and rows[("y", "y")] == 1.0


def test_key_integrity(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    child = spark.createDataFrame([(2,), (3,), (3,)], "k bigint")
    r = key_integrity(parent, child, "k", "k").collect()[0]
    assert (r.parent_keys, r.child_keys, r.orphans, r.unused) == (2, 2, 1, 1)


def test_encoders_of_unknown_values(spark):
    df = spark.createDataFrame([("OTHER", "Z", None)], "person_home_ownership string, loan_grade string, cb_person_default_on_file string")
    feats = M.feature_expressions()
    row = df.select(*[feats[n].alias(n) for n in ["home_mortgage", "home_own", "home_rent", "grade", "prior_default"]]).collect()[0]
    assert list(row) == [0.0, 0.0, 0.0, 0.0, 0.0]


def test_calendar_row(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "application_date date")
    r = star.date_dimension(df, "application_date").collect()[0]
    assert (r.date_id, r.month_name, r.quarter) == (20240229, "February", "2024-Q1")


def test_metrics_at_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "probability double, label int")
    m = M.confusion(df.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))).collect()[0]
    assert (m.accuracy, m.precision, m.recall) == pytest.approx((0.75, 1.0, 0.5))
    assert m.f1 == pytest.approx(2 / 3)


def test_current_rows_survive_repartitioning(spark, small_dir):
    apps = spark.read.parquet(f"{small_dir}/loan_applications.parquet")
    a = current_applications(apps).select("application_id", "received_at")
    b = current_applications(apps.repartition(7, "loan_grade")).select("application_id", "received_at")
    assert sorted(a.collect()) == sorted(b.collect())


def test_shares_sum_to_hundred(spark, small_dir):
    apps = spark.read.parquet(f"{small_dir}/loan_applications.parquet")
    total = share(current_applications(apps), "loan_intent").agg(F.sum("pct")).collect()[0][0]
    assert math.isclose(total, 100.0, rel_tol=1e-9)


def test_split_is_disjoint_complete_and_stable(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "application_id")
    a = ids.select("application_id", split_bucket("application_id").alias("b"))
    b = ids.repartition(3).select("application_id", split_bucket("application_id").alias("b"))
    assert sorted(a.collect()) == sorted(b.collect())
    share_train = a.filter("b < 70").count() / 5000
    assert 0.66 < share_train < 0.74
