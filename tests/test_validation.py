"""Explained, chosen and tested default models, and variance tests against known values."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import split_bucket
from creditlens.operators import scorecard
from creditlens.operators.disparity import f_tail, variance_between_groups
from creditlens.operators.ranking import exact_auc
from creditlens.plans import model_jobs, validation_jobs
from creditlens.plans.common import applications, current
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("f, between, within, p", [
    (4.964603, 1, 10, 0.05), (3.492828, 2, 20, 0.05), (2.525215, 4, 60, 0.05), (10.0, 1, 1, 1 - 2 / math.pi * math.atan(10**0.5)), (1.0, 7, 7, 0.5),
    (9.487729 / 4, 4, 1e10, 0.05), (3.841459, 1, 1e12, 0.05), (0.5, 3, 1e7, 0.682270), (0.0, 2, 9, 1.0), (1e9, 3, 1e5, 0.0),
])
def test_f_distribution(f, between, within, p):
    """Critical values from printed tables; with very many rows those of the chi-squared distribution."""
    assert f_tail(f, between, within) == pytest.approx(p, abs=1e-6)


def test_variance_of_small_groups(spark):
    """By hand: means 2, 5 and 5 around 4, so 18 between and 6 within the groups."""
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0), ("c", 4.0), ("c", 5.0), ("c", 6.0), (None, 99.0), ("a", None)]
    table = spark.createDataFrame(rows, "g string, y double")
    got = {(r.outcome, r.attribute): tuple(r)[2:] for r in variance_between_groups(table, {"y": F.col("y"), "same": F.lit(1)}, {"g": F.col("g"), "none": F.lit(None)}).collect()}
    assert got["y", "g"] == pytest.approx((9, 2, 6, 9.0, 0.75, 1 / (1 + 3) ** 3))
    assert got["same", "g"] == (10, 2, 7, None, None, None) and got["y", "none"] == (0, -1, 0, None, None, None)


def test_contributions_explain_the_margin(spark, folder):
    scores = validation_jobs.explained_scores(spark, folder)
    frame = model_jobs.train_test_split(spark, folder).join(scores, "application_id").collect()
    rest = [r.margin - sum(r.contributions) for r in frame]
    assert max(rest) - min(rest) < 1e-9
    train = [r.contributions for r in frame if r.in_train]
    assert all(abs(sum(c) / len(train)) < 1e-9 for c in zip(*train))
    names = list(S.ATTRIBUTE_FEATURES)
    for r in frame[:500]:
        adverse = sorted((-c, n) for c, n in zip(r.contributions, names) if c > 0)
        assert r.main_reasons == [n for _, n in adverse[:3]]
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.margin)))
    labelled = model_jobs.model_features(spark, folder).join(scores, "application_id").join(model_jobs.train_test_split(spark, folder), "application_id")
    assert exact_auc(labelled.where("not in_train"), "margin", "label").first().auc >= 0.65


def test_backtest_knows_only_the_past(spark, folder):
    got = {r.quarter: r for r in validation_jobs.model_backtest(spark, folder).collect()}
    assert list(got) == [f"{y}-Q{q}" for y in (2023, 2024, 2025) for q in (1, 2, 3, 4)]
    latest: dict = {}
    for r in applications(spark, folder).sort("received_at").collect():
        if str(r.received_at) < "2024-04-01":
            latest[r.application_id] = r
    complete = lambda r: all(r[c] is not None and r[c] == r[c] for c in S.RAW_COLUMNS if c != "loan_status")
    assert got["2024-Q2"].n_train == sum(str(r.application_date) < "2024-04-01" and complete(r) for r in latest.values())
    tests = sum(r.n_test for r in got.values())
    assert sum(r.auc * r.n_test for r in got.values()) / tests >= 0.65
    assert all(abs(r.mean_probability - r.defaults / r.n_test) < 0.08 for r in got.values())


def test_champion_is_chosen_on_validation_rows(spark, folder):
    rows = validation_jobs.champion_model(spark, folder).collect()
    assert [r.model for r in rows if r.selected] == [max(rows, key=lambda r: r.validation_auc).model]
    assert len(rows) == 3 and min(r.holdout_auc for r in rows) >= 0.6 and max(r.holdout_auc for r in rows if r.selected) >= 0.65


def test_underwriting_and_model_approve_as_many(spark, folder):
    got = {(r.underwriting, r.model): r for r in validation_jobs.model_against_underwriting(spark, folder).collect()}
    assert got["approved", "declined"].n == got["declined", "approved"].n
    rate = lambda rows: sum(r.defaults for r in rows) / sum(r.n for r in rows)
    assert rate([r for (_, model), r in got.items() if model == "approved"]) < rate([r for (own, _), r in got.items() if own == "approved"])


def test_fairness_of_predictions(spark, folder):
    rows = validation_jobs.model_fairness(spark, folder).collect()
    held = model_jobs.score_applications(spark, folder).count()
    for attribute, reference in (("age", "25_to_44"), ("home", "MORTGAGE")):
        groups = {r.group_value: r for r in rows if r.attribute == attribute}
        assert sum(r.n for r in groups.values()) == held
        assert (groups[reference].disparate_impact, groups[reference].equal_opportunity_diff) == (1.0, 0.0)


@pytest.mark.parametrize("job", [validation_jobs.champion_model, validation_jobs.model_backtest, validation_jobs.explained_scores, validation_jobs.model_fairness, validation_jobs.group_disparity_tests, validation_jobs.model_against_underwriting])
def test_nothing_to_learn_from(spark, small_dir, tmp_path, job):
    """Empty tables."""
    for name in ("loan_applications", "credit_decisions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == {"champion_model": 3, "model_backtest": 12, "group_disparity_tests": 9}.get(job.__name__, 0)


def test_scorecard_adds_up_to_a_ranking_of_risk(spark, folder):
    card = validation_jobs.credit_scorecard(spark, folder)
    bins: dict = {}
    for r in card.collect():
        bins.setdefault(r.attribute, []).append(r)
    apps = current(spark, folder).withColumn("in_train", split_bucket("application_id", S.SPLIT_SEED) < S.TRAIN_PERCENT)
    rows = scorecard.score(apps, card).collect()
    train = [r for r in rows if r.in_train]

    def bin_of(value, listed):
        if value is None or value != value:
            return listed[0]
        if isinstance(value, str):
            return next((b for b in listed if b.category == value.strip().upper()), listed[0])
        return next(b for b in listed[1:] if (b.lower is None or b.lower <= value) and (b.upper is None or value < b.upper))

    assert list(bins) == list(S.ATTRIBUTE_FEATURES)
    for attribute, listed in bins.items():
        assert [b.bin for b in listed] == list(range(len(listed))) and len(listed) <= 11
        met = [bin_of(r[attribute], listed).bin for r in train]
        assert [met.count(b.bin) for b in listed] == [b.n for b in listed]
        assert sum(b.defaults for b in listed) == sum(r.default_flag for r in train)
    assert all(r.points == sum(bin_of(r[a], listed).points for a, listed in bins.items()) for r in rows)
    held = spark.createDataFrame([(-float(r.points), r.default_flag) for r in rows if not r.in_train], "risk double, label int")
    assert exact_auc(held, "risk", "label").first().auc >= 0.65


def test_scorecard_of_one_class_tells_nothing_apart(spark, folder):
    rows = current(spark, folder).where("default_flag = 0").withColumn("label", F.lit(0))
    for train in (rows, rows.limit(0)):
        points = scorecard.build(train).groupBy("attribute").agg(F.count_distinct("points").alias("n"))
        assert points.where("n <> 1").count() == 0 and points.count() == 11


def test_more_facts_for_the_default_model(spark, folder):
    got = {r.feature_set: r for r in validation_jobs.enriched_default_model(spark, folder).collect()}
    assert {name: r.n_features for name, r in got.items()} == {"application": 18, "region": 21, "history": 22, "all": 25}
    split = model_jobs.train_test_split(spark, folder).groupBy("in_train").count().collect()
    complete = model_jobs.model_features(spark, folder).count()
    assert all(r.n_train + r.n_holdout == complete for r in got.values()) and len(split) == 2
    plain = model_jobs.holdout_roc_auc(spark, folder).first()
    assert got["application"].auc == pytest.approx(plain.auc, abs=1e-3) and got["application"].auc_gain == 0
    assert all(r.auc >= 0.65 and r.auc_gain == r.auc - got["application"].auc for r in got.values())
