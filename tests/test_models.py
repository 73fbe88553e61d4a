"""Model jobs: exact row sets, laws of the metrics and minimum quality at sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators.ranking import exact_auc
from creditlens.plans import model_jobs as mj
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def features(spark, mid_dir):
    return mj.model_features(spark, mid_dir).join(mj.train_test_split(spark, mid_dir), "application_id").cache()


def test_scores_cover_exactly_the_held_out_rows(spark, mid_dir, features):
    scored = mj.score_applications(spark, mid_dir)
    held = features.filter(~F.col("in_train"))
    assert scored.count() == held.count()
    assert scored.join(held, "application_id", "left_anti").count() == 0
    bad = scored.filter(
        (F.abs(F.col("probability") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-9)
        | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1).otherwise(0))
    )
    assert bad.count() == 0
    assert exact_auc(scored, "margin", "label").collect()[0].auc >= 0.65


def test_holdout_auc(spark, mid_dir, features):
    row = mj.holdout_roc_auc(spark, mid_dir).collect()[0]
    held = features.filter(~F.col("in_train"))
    assert row.n_pos == held.filter("label = 1").count()
    assert row.n_neg == held.filter("label = 0").count()
    assert row.auc >= 0.65


def test_classification_metric_laws(spark, mid_dir, features):
    m = mj.classification_metrics(spark, mid_dir).collect()[0]
    held = features.filter(~F.col("in_train"))
    pos, neg = held.filter("label = 1").count(), held.filter("label = 0").count()
    assert m.tp + m.fn == pos and m.fp + m.tn == neg
    assert m.accuracy >= max(pos, neg) / (pos + neg) - 0.02
    assert m.precision == pytest.approx(m.tp / (m.tp + m.fp))
    assert m.f1 == pytest.approx(2 * m.precision * m.recall / (m.precision + m.recall))


def test_feature_importance_laws(spark, mid_dir):
    rows = mj.feature_importance(spark, mid_dir).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    imps = [r.importance for r in rows]
    assert imps == sorted(imps, reverse=True)
    assert all(r.importance == pytest.approx(abs(r.coefficient)) for r in rows)


def test_logistic_fit_rows(spark, mid_dir):
    rows = mj.logistic_fit(spark, mid_dir).collect()
    assert len(rows) == 19 and rows[-1].feature == "intercept"


def test_tree_model_quality_and_repeatability(spark, mid_dir):
    a = mj.tree_default_model(spark, mid_dir)
    assert exact_auc(a, "probability", "label").collect()[0].auc >= 0.65
    b = mj.tree_default_model(spark, mid_dir)
    diff = a.alias("a").join(b.alias("b"), "application_id").filter(
        F.abs(F.col("a.probability") - F.col("b.probability")) > 1e-12
    )
    assert diff.count() == 0


def test_score_band_laws(spark, mid_dir, features):
    bands = mj.score_band_monitoring(spark, mid_dir)
    assert bands.agg(F.sum("n")).collect()[0][0] == features.count()
    assert bands.agg(F.sum("defaults")).collect()[0][0] == features.filter("label = 1").count()
    hi = bands.filter("score_band >= 5").agg(F.sum("defaults") / F.sum("n")).collect()[0][0]
    lo = bands.filter("score_band <= 2").agg(F.sum("defaults") / F.sum("n")).collect()[0][0]
    assert hi > lo


def test_returned_coefficients_rank_held_out_rows(spark, mid_dir):
    fitted = {r.feature: r.coefficient for r in mj.logistic_fit(spark, mid_dir).collect()}
    rows = mj.model_features(spark, mid_dir).join(mj.train_test_split(spark, mid_dir), "application_id").where("not in_train").collect()
    margins = [(fitted["intercept"] + sum(fitted[f] * x for f, x in zip(S.FEATURE_NAMES, r.features)), float(r.label)) for r in rows]
    assert exact_auc(spark.createDataFrame(margins, "margin double, label double"), "margin", "label").first().auc >= 0.65
