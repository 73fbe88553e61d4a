"""Default-model jobs: features, split, logistic fit, scoring, evaluation, trees and monitoring.

Training rows are the complete current applications whose MD5 split bucket is
below 70; held-out rows are the rest. Every job refits the model from the
tables it is given, so each stays a self-contained Spark job; ``logistic_fit``
also saves the model for scoring jobs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import month_start, nan_to_null, split_bucket
from creditlens.operators import model as M
from creditlens.operators.ranking import exact_auc
from creditlens.plans.common import applications, current
from creditlens.sources.tables import new_run_id, stage, work_root


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen-number feature vector and label of each complete current application."""
    return M.model_frame(current(spark, tables_dir)).select("application_id", "features", "label")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 70/30 split of every application id, from an MD5 hash of '42:<id>'."""
    ids = applications(spark, tables_dir).select("application_id").distinct()
    return ids.select(
        F.col("application_id").cast("bigint"),
        (split_bucket("application_id", S.SPLIT_SEED) < S.TRAIN_PERCENT).alias("in_train"),
    )


def _frame(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Complete cases with features, label and split flag, written once for fitting and scoring."""
    return stage(M.model_frame(current(spark, tables_dir), keep), "model_frame")


def _fit(frame: DataFrame) -> LogisticRegressionModel:
    return M.fit_logistic(frame.filter("in_train"))


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the logistic default model on the training split, save it, and return its coefficients."""
    frame = _frame(spark, tables_dir)
    model = _fit(frame)
    model.write().save(f"{work_root(spark, 'models')}/logistic/{new_run_id()}")
    return M.coefficient_table(spark, model)


def _scored_holdout(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    frame = _frame(spark, tables_dir, keep)
    model = _fit(frame)
    return M.score(model, frame.filter(~F.col("in_train")))


def score_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and predicted class of each held-out application."""
    s = _scored_holdout(spark, tables_dir)
    return s.select(
        "application_id", "margin", "probability", F.col("prediction").cast("int"), F.col("label").cast("int")
    )


def holdout_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact held-out area under the ROC curve of the logistic model's margin."""
    return exact_auc(_scored_holdout(spark, tables_dir), "margin", "label")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest absolute coefficients, also scaled by each feature's training spread."""
    frame = _frame(spark, tables_dir)
    train = frame.filter("in_train")
    model = M.fit_logistic(train)
    return M.importance(M.coefficient_table(spark, model), M.feature_spread(train), 10)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 on held-out applications."""
    return M.confusion(_scored_holdout(spark, tables_dir))


def tree_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest default probabilities for held-out applications, same features and split."""
    frame = _frame(spark, tables_dir)
    model = M.fit_forest(frame.filter("in_train"))
    s = M.score(model, frame.filter(~F.col("in_train")))
    return s.select("application_id", "probability", F.col("label").cast("int"))


def score_band_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application month and score decile: applications, defaults and mean predicted probability."""
    frame = _frame(spark, tables_dir, keep=[month_start("application_date").alias("month")])
    model = _fit(frame)
    s = M.score(model, frame)
    band_col = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return s.groupBy("month", band_col.alias("score_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("defaults"),
        F.avg("probability").alias("mean_probability"),
    )


def rate_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the priced interest rate against default."""
    cur = current(spark, tables_dir)
    rate = nan_to_null("loan_int_rate")
    rows = cur.filter(F.col("loan_status").isin(0, 1) & rate.isNotNull()).select(
        rate.alias("score"), F.col("loan_status").alias("label")
    )
    return exact_auc(rows, "score", "label")
