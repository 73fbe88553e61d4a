"""Default models: feature encoding, repeatable split, Spark ML fitting, scoring and evaluation.

Features are built with SQL expressions into an ``array<double>`` and turned
into an ML vector with ``array_to_vector`` (JVM side). Fitting uses Spark ML's
distributed L-BFGS (logistic regression) and tree ensembles; scoring is the
fitted model's ``transform``. Evaluation is exact and distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import split_bucket


def feature_expressions() -> dict[str, Column]:
    """The eighteen model features as DOUBLE expressions over the raw columns, in vector order.

    Text compares exactly: 'y', ' RENT' and 'b' encode as no match.
    """
    def eq(c: str, v: str) -> Column:
        return F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))

    grade = F.coalesce(
        F.array_position(F.array(*[F.lit(g) for g in S.GRADE_VALUES]), F.col("loan_grade")), F.lit(0)
    ).cast("double")
    return {
        "person_age": F.col("person_age").cast("double"),
        "person_income": F.col("person_income").cast("double"),
        "person_emp_length": F.col("person_emp_length").cast("double"),
        "cb_person_cred_hist_length": F.col("cb_person_cred_hist_length").cast("double"),
        "prior_default": eq("cb_person_default_on_file", "Y"),
        "home_mortgage": eq("person_home_ownership", "MORTGAGE"),
        "home_own": eq("person_home_ownership", "OWN"),
        "home_rent": eq("person_home_ownership", "RENT"),
        "intent_education": eq("loan_intent", "EDUCATION"),
        "intent_medical": eq("loan_intent", "MEDICAL"),
        "intent_venture": eq("loan_intent", "VENTURE"),
        "intent_personal": eq("loan_intent", "PERSONAL"),
        "intent_homeimprovement": eq("loan_intent", "HOMEIMPROVEMENT"),
        "intent_debtconsolidation": eq("loan_intent", "DEBTCONSOLIDATION"),
        "grade": grade,
        "loan_amnt": F.col("loan_amnt").cast("double"),
        "loan_int_rate": F.col("loan_int_rate").cast("double"),
        "loan_percent_income": F.col("loan_percent_income").cast("double"),
    }


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is neither NULL nor NaN."""
    ok = F.lit(True)
    for c in cols:
        x = F.col(c)
        test = x.isNotNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            test = test & ~F.isnan(x)
        ok = ok & test
    return df.filter(ok)


MODEL_ATTRIBUTES = [c for c in S.RAW_COLUMNS if c != "loan_status"]


def model_frame(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Complete cases with application_id, features (array<double>), label (DOUBLE) and in_train."""
    feats = feature_expressions()
    cc = complete_cases(current, MODEL_ATTRIBUTES)
    return cc.select(
        F.col("application_id").cast("bigint").alias("application_id"),
        F.array(*[feats[n] for n in S.FEATURE_NAMES]).alias("features"),
        F.when(F.col("loan_status") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        (split_bucket("application_id", S.SPLIT_SEED) < S.TRAIN_PERCENT).alias("in_train"),
        *keep,
    )


def with_vector(df: DataFrame, col: str = "features", out: str = "fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def fit_logistic(train: DataFrame, max_iter: int = S.MAX_ITER) -> LogisticRegressionModel:
    """Binomial logistic regression with intercept and no penalty, at most ``max_iter`` iterations."""
    lr = LogisticRegression(
        featuresCol="fv",
        labelCol="label",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )
    return lr.fit(with_vector(train).select("fv", "label"))


def _in_key_order(train: DataFrame, partitions: int = 64) -> DataFrame:
    """Rows dealt by key into a fixed number of partitions and put in key order there.

    Training then repeats however the files are split.
    """
    ordered = with_vector(train).select("application_id", "fv", "label")
    return ordered.repartition(partitions, "application_id").sortWithinPartitions("application_id")


def fit_forest(train: DataFrame, seed: int = S.SPLIT_SEED) -> RandomForestClassificationModel:
    """Random forest on the same features."""
    rf = RandomForestClassifier(
        featuresCol="fv", labelCol="label", numTrees=60, maxDepth=8, seed=seed, subsamplingRate=1.0
    )
    return rf.fit(_in_key_order(train))


def fit_boosted(train: DataFrame, seed: int = S.SPLIT_SEED) -> GBTClassificationModel:
    """Gradient-boosted trees on the same features."""
    boosted = GBTClassifier(featuresCol="fv", labelCol="label", maxIter=25, maxDepth=4, stepSize=0.2, seed=seed)
    return boosted.fit(_in_key_order(train))


class LinearModel(NamedTuple):
    """Coefficients of a logistic model, one for each feature, and its intercept."""

    coefficients: list[float]
    intercept: float

    def margin(self, features: str = "features") -> Column:
        return self.margin_of([F.col(features)[i] for i in range(len(self.coefficients))])

    def margin_of(self, values: Sequence[Column]) -> Column:
        """The margin as one plain sum, which Spark compiles, unlike functions over arrays."""
        return sum((x * F.lit(c) for x, c in zip(values, self.coefficients, strict=True)), F.lit(self.intercept))


def has_both_classes(rows: DataFrame) -> bool:
    return rows.select("label").distinct().count() > 1


def fit_linear(train: DataFrame, n_features: int = len(S.FEATURE_NAMES)) -> LinearModel:
    """The logistic regression of :func:`fit_logistic`; all zero when the rows lack a class, as there is nothing to tell apart."""
    if not has_both_classes(train):
        return LinearModel([0.0] * n_features, 0.0)
    model = fit_logistic(train)
    return LinearModel([float(c) for c in model.coefficients.toArray()], float(model.intercept))


def linear_margin(features: Column, coefficients: Column, intercept: Column) -> Column:
    return F.aggregate(F.zip_with(features, coefficients, lambda x, c: x * c), intercept, lambda a, b: a + b)


def logistic(margin: str | Column) -> Column:
    margin = F.col(margin) if isinstance(margin, str) else margin
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def explained(frame: DataFrame, model: LinearModel, attributes: Mapping[str, Sequence[str]], reasons: int = 3) -> DataFrame:
    """Margin and probability of every row, what each attribute adds to the margin, and the main adverse reasons.

    An attribute adds its features' distance from their training means, times
    their coefficients: nothing for the average applicant.
    """
    names = S.FEATURE_NAMES
    means = frame.where("in_train").agg(*[F.avg(F.col("features")[i]) for i in range(len(names))]).first()
    part = lambda i: F.lit(model.coefficients[i]) * (F.col("features")[i] - F.lit(means[i] or 0.0))
    adds = {a: sum((part(names.index(f)) for f in features), F.lit(0.0)) for a, features in attributes.items()}
    out = frame.select("*", model.margin().alias("margin"), F.array(*adds.values()).alias("contributions"))
    ranked = F.array_sort(F.array(*[F.struct((-out["contributions"][i]).alias("less"), F.lit(a).alias("name")) for i, a in enumerate(adds)]))
    adverse = F.slice(F.filter(ranked, lambda r: r["less"] < 0), 1, reasons)
    return out.withColumn("probability", logistic("margin")).withColumn("main_reasons", F.transform(adverse, lambda r: r["name"]))


def score(model, df: DataFrame) -> DataFrame:
    """Adds margin (raw score of the default class), probability and prediction (probability > 0.5)."""
    out = model.transform(with_vector(df))
    return (
        out.withColumn("margin", vector_to_array("rawPrediction")[1])
        .withColumn("probability", vector_to_array("probability")[1])
        .withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)))
        .drop("fv", "rawPrediction")
    )


def coefficient_table(spark, model: LogisticRegressionModel, names: Sequence[str] = S.FEATURE_NAMES) -> DataFrame:
    """(feature, coefficient) rows for every feature and the intercept (19 numbers from the model)."""
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = list(zip(names, coefs)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_spread(train: DataFrame, names: Sequence[str] = S.FEATURE_NAMES) -> DataFrame:
    """(feature, sd): sample standard deviation of each feature over the rows, one aggregation."""
    aggs = [F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(len(names))]
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"s{i}").alias("sd")) for i, n in enumerate(names)])
    return train.agg(*aggs).select(F.inline(rows))


def importance(coefs: DataFrame, spread: DataFrame, k: int = 10) -> DataFrame:
    """Top-k features by abs(coefficient), ties by name; also scaled by the feature's spread."""
    j = coefs.filter(F.col("feature") != "intercept").join(spread, "feature", "left")
    ranked = j.select(
        "feature",
        "coefficient",
        F.abs("coefficient").alias("importance"),
        (F.abs("coefficient") * F.col("sd")).alias("std_importance"),
    ).orderBy(F.col("importance").desc(), F.col("feature").asc())
    top = ranked.limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "coefficient", "importance", "std_importance")


def confusion(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """tp, fp, tn, fn, accuracy and default-class precision, recall and F1 in one aggregation."""
    p, y = F.col(prediction), F.col(label)
    c = scored.agg(
        F.count_if((p == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (y == 0)).cast("bigint").alias("tn"),
        F.count_if((p == 0) & (y == 1)).cast("bigint").alias("fn"),
    )
    precision = F.try_divide(F.col("tp"), F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") + F.col("fp")))
    recall = F.try_divide(F.col("tp"), F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") + F.col("fn")))
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    c = c.select(
        "tp",
        "fp",
        "tn",
        "fn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.when(total > 0, total)).alias("accuracy"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
    )
    f1 = F.try_divide(
        F.lit(2.0) * F.col("precision") * F.col("recall"),
        F.when((F.col("precision") + F.col("recall")) > 0, F.col("precision") + F.col("recall")),
    )
    return c.withColumn("f1", f1)
