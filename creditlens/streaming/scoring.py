"""Score applications as they land with a default model trained on earlier applications.

The model is a saved Spark ML ``PipelineModel``: a SQL stage that normalises
category spellings into indicators and caps numbers to their documented
ranges, mean imputation of missing numbers, and a logistic regression. Every
row therefore gets a score, whatever its NULL or invalid values. Each
micro-batch's scores are added to a log; the result keeps, per application, the
score of its latest received row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators.current import latest_per_key
from creditlens.sources.tables import TableStore
from creditlens.streaming.common import run_until_caught_up

LOG = "stream_scores_log"
LOG_SCHEMA = "application_id bigint, received_at timestamp_ntz, default_probability double"
NUMERIC = [c for c in S.NUMERIC_RAW_COLUMNS if c != "loan_status"]


def _feature_sql() -> tuple[str, list[str], list[str]]:
    """SQL of the feature stage, the capped numeric columns and the indicator columns it adds."""
    exprs, numeric, indicators = [], [], []
    bounds = dict(S.CATALOG_RANGES)
    for c in NUMERIC:
        lo, hi = bounds[c]
        x = f"CAST({c} AS DOUBLE)"
        exprs.append(
            f"CASE WHEN isnan({x}) THEN NULL WHEN {x} < {lo} THEN {float(lo)} WHEN {x} > {hi} THEN {float(hi)} "
            f"ELSE {x} END AS f_{c}"
        )
        numeric.append(f"f_{c}")
    for c, values in S.CATEGORY_DOMAINS.items():
        norm = f"regexp_replace(upper({c}), '[\\\\s\\\\-_]', '')"
        for v in values:
            name = f"f_{c}_{v.lower()}"
            exprs.append(f"CASE WHEN {norm} = '{v}' THEN 1.0 ELSE 0.0 END AS {name}")
            indicators.append(name)
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__", numeric, indicators


def default_pipeline() -> Pipeline:
    sql, numeric, indicators = _feature_sql()
    imputed = [f"{c}_i" for c in numeric]
    return Pipeline(
        stages=[
            SQLTransformer(statement=sql),
            Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed + indicators, outputCol="fv"),
            LogisticRegression(featuresCol="fv", labelCol="label", maxIter=100, regParam=0.0),
        ]
    )


def train(current: DataFrame) -> PipelineModel:
    """Fit the pipeline on the given current applications, label 1 when loan_status = 1."""
    labelled = current.withColumn("label", F.when(F.col("loan_status") == 1, 1.0).otherwise(0.0))
    return default_pipeline().fit(labelled)


def probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        F.col("application_id").cast("bigint"),
        "received_at",
        vector_to_array("probability")[1].alias("default_probability"),
    )


def latest_scores(log: DataFrame) -> DataFrame:
    latest = latest_per_key(log, "application_id", ["received_at"])
    return latest.select(
        "application_id",
        "default_probability",
        F.when(F.col("default_probability") >= 0.5, 1).otherwise(0).cast("int").alias("predicted"),
    )


def run(applications: DataFrame, model_path: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Score the application stream with the saved model; returns the latest score per application."""
    model = PipelineModel.load(model_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.append_log(probabilities(model, batch), LOG)

    run_until_caught_up(applications, checkpoint, "append", handle, "application_scoring")
    return latest_scores(store.read_log(LOG, LOG_SCHEMA))
