"""Jobs that explain, choose and question the default model, and compare groups and decisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, clean_text, nan_to_null, quarter_label, split_bucket
from creditlens.operators import decisions as dec
from creditlens.operators import model as M
from creditlens.operators import regional, scorecard
from creditlens.operators.disparity import variance_between_groups
from creditlens.operators.drift import BASELINE, distribution_shift
from creditlens.operators.history import track_record
from creditlens.operators.ranking import exact_auc, prefix_sums
from creditlens.plans.common import applications, current
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import new_run_id, read_table, work_root

FITTED_BELOW, CHOSEN_BELOW = 60, 70
QUARTERS = [dt.date(year, month, 1) for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)]


def champion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three kinds of default model fitted on the same rows; the best on validation rows is saved for scoring jobs.

    Held-out rows only measure: they take no part in fitting or choosing.
    """
    fits = {"gradient_boosting": M.fit_boosted, "logistic_regression": M.fit_logistic, "random_forest": M.fit_forest}
    bucket = split_bucket("application_id", S.SPLIT_SEED)
    part = F.when(bucket < FITTED_BELOW, "train").when(bucket < CHOSEN_BELOW, "validation").otherwise("holdout")
    with Scratch(spark, "champion") as scratch:
        frame = scratch.keep(M.model_frame(current(spark, tables_dir), [part.alias("part")]), "frame")
        sizes = {r.part: r["count"] for r in frame.groupBy("part").count().collect()}
        train, rest = frame.where("part = 'train'"), frame.where("part <> 'train'")
        # without both classes there is nothing to learn: every application is as likely to default
        models = {name: fit(train) for name, fit in fits.items()} if M.has_both_classes(train) else {}
        scored = [
            (M.score(models[name], rest) if models else rest.withColumn("probability", F.lit(0.5))).select(F.lit(name).alias("model"), "part", "probability", "label")
            for name in fits
        ]
        aucs = exact_auc(scored[0].unionAll(scored[1]).unionAll(scored[2]), "probability", "label", by=["model", "part"])
        auc = {(r.model, r.part): r.auc for r in aucs.collect()}
    best = max(sorted(fits), key=lambda name: -1 if auc.get((name, "validation")) is None else auc[name, "validation"])
    if models:
        models[best].write().save(f"{work_root(spark, 'models')}/champion/{best}/{new_run_id()}")
    rows = [
        (name, *[sizes.get(p, 0) for p in ("train", "validation", "holdout")], auc.get((name, "validation")), auc.get((name, "holdout")), name == best)
        for name in sorted(fits)
    ]
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_validation bigint, n_holdout bigint, validation_auc double, holdout_auc double, selected boolean"
    )


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model refitted each quarter on what was known then, and tested on the quarter's applications.

    A delivered row is what was known from its arrival until the next row of its
    application arrives, so one pass over the deliveries serves all quarters.
    The quarters' coefficients are joined to the test rows, which are scored and
    ranked together.
    """
    apps = applications(spark, tables_dir)
    until = F.lead("received_at").over(Window.partitionBy("application_id").orderBy("received_at"))
    moment = lambda day: F.lit(day).cast("timestamp_ntz").cast(apps.schema["received_at"].dataType)
    label = {q: f"{q.year}-Q{q.month // 3 + 1}" for q in QUARTERS}
    with Scratch(spark, "backtest") as scratch:
        known = M.model_frame(apps.withColumn("known_until", until), ["application_date", "received_at", "known_until"])
        known = scratch.keep(known, "known")
        fitted = []
        for q in QUARTERS:
            then = (F.col("received_at") < moment(q)) & (F.col("known_until").isNull() | (F.col("known_until") >= moment(q)))
            train = scratch.keep(known.where(then & (F.col("application_date") < F.lit(q))).select("features", "label"), f"train-{q}")
            n, positive = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
            model = M.fit_linear(train) if 0 < positive < n else None
            fitted.append((label[q], n, model and model.coefficients, model and model.intercept))
            scratch.drop(f"train-{q}")
        models = spark.createDataFrame(fitted, "quarter string, n_train bigint, coefficients array<double>, intercept double")
        test = known.where("known_until is null").withColumn("quarter", quarter_label("application_date"))
        test = test.join(F.broadcast(models), "quarter")  # one row a quarter
        margin = M.linear_margin(F.col("features"), F.col("coefficients"), F.col("intercept"))
        test = scratch.keep(test.select("quarter", "label", M.logistic(margin).alias("probability"), margin.alias("margin")), "test")
        counts = test.groupBy("quarter").agg(
            F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 1).alias("defaults"), F.avg("probability").alias("mean_probability")
        )
        aucs = exact_auc(test.where("margin is not null"), "margin", "label", by=["quarter"]).select("quarter", "auc")
        out = models.join(counts, "quarter", "left").join(aucs, "quarter", "left").na.fill(0, ["n_test", "defaults"])
        return scratch.result(out.select("quarter", "n_train", "n_test", "defaults", "mean_probability", "auc").coalesce(1).sortWithinPartitions("quarter"))


def explained_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default risk of every complete application, what each attribute adds to it, and its main adverse reasons."""
    with Scratch(spark, "explained") as scratch:
        frame = scratch.keep(M.model_frame(current(spark, tables_dir)), "frame")
        out = M.explained(frame, M.fit_linear(frame.where("in_train")), S.ATTRIBUTE_FEATURES)
        return scratch.result(out.select("application_id", "margin", "probability", "contributions", "main_reasons"))


def model_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the model's own predictions treat age groups and housing types, on held-out applications."""
    with Scratch(spark, "fairness") as scratch:
        frame = scratch.keep(M.model_frame(current(spark, tables_dir), ["person_age", "person_home_ownership"]), "frame")
        probability = M.logistic(M.fit_linear(frame.where("in_train")).margin())
        scored = frame.where("not in_train").withColumn("probability", probability)
        scored = scored.withColumn("approved", (F.col("probability") <= 0.5).cast("int")).withColumn("good", (F.col("label") == 0).cast("int"))
        age = F.col("person_age")
        groups = {"age": F.when(age < 25, "under_25").when(age < 45, "25_to_44").otherwise("45_plus"), "home": clean_text("person_home_ownership")}
        also = {"default_share": F.avg("label"), "mean_probability": F.avg("probability")}
        out = dec.approval_rates(scored, groups, {"age": "25_to_44", "home": "MORTGAGE"}, also)
        return scratch.result(out.select(
            "attribute", "group_value", F.col("decided").alias("n"), "default_share", "mean_probability", F.col("approval_rate").alias("favourable_rate"),
            "disparate_impact", "good_rate", "equal_opportunity_diff",
        ))


def group_disparity_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether approval, interest rate and default differ between age, income and housing groups by more than chance."""
    summary = dec.decision_summary(read_table(spark, tables_dir, "credit_decisions")).select("application_id", "final_decision")
    rows = current(spark, tables_dir).join(summary, "application_id", "left")
    outcomes = {
        "approved": F.when(F.col("final_decision") == "APPROVED", 1).when(F.col("final_decision") == "DECLINED", 0),
        "interest_rate": nan_to_null("loan_int_rate"),
        "defaulted": F.col("default_flag"),
    }
    attributes = {
        "age_band": band("person_age", S.AGE_BAND_EDGES, S.AGE_BAND_LABELS),
        "income_band": band(nan_to_null("person_income"), S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS),
        "home_ownership": clean_text("person_home_ownership"),
    }
    return variance_between_groups(rows, outcomes, attributes)


def model_against_underwriting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaults among held-out applications as the underwriters decided and as the model would have, at as many approvals.

    The model approves those of lowest probability. Their ranks come from range
    buckets, so no task sorts all applications.
    """
    summary = dec.decision_summary(read_table(spark, tables_dir, "credit_decisions")).where("final_decision is not null")
    with Scratch(spark, "underwriting") as scratch:
        frame = scratch.keep(M.model_frame(current(spark, tables_dir), ["loan_amnt"]), "frame")
        risk = M.logistic(M.fit_linear(frame.where("in_train")).margin())
        decided = frame.where("not in_train").join(summary, "application_id")
        decided = scratch.keep(decided.select(
            F.struct(risk.alias("probability"), "application_id").alias("risk"), F.lower("final_decision").alias("underwriting"), "label", "loan_amnt", F.lit(1).alias("one")
        ), "decided")
        approved = decided.where("underwriting = 'approved'").count()
        ranked = prefix_sums(decided, [], "risk", ["one"])
        ranked = ranked.withColumn("model", F.when(F.col("one_before") < approved, "approved").otherwise("declined"))
        out = ranked.groupBy("underwriting", "model").agg(
            F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(F.col("label") == 1).cast("bigint").alias("defaults"), F.sum("loan_amnt").alias("amount")
        )
        return scratch.result(out.select("underwriting", "model", "n", "defaults", (F.col("defaults") * 100.0 / F.col("n")).alias("default_rate"), "amount"))


def population_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each quarter's applicants have moved from those of 2022, attribute by attribute."""
    day = F.col("application_date")
    period = F.when(F.year(day) == 2022, BASELINE).when(F.year(day) > 2022, quarter_label(day))
    attributes = list(S.ATTRIBUTE_FEATURES)
    with Scratch(spark, "drift") as scratch:
        rows = scratch.keep(current(spark, tables_dir).select(period.alias("period"), *attributes).where("period is not null"), "rows")
        numbers = {a: nan_to_null(F.col(a).cast("double")) for a in attributes if a not in S.CATEGORY_COLUMNS}
        out = distribution_shift(rows, numbers, {a: clean_text(a) for a in attributes if a in S.CATEGORY_COLUMNS})
        return scratch.result(out.withColumnRenamed("period", "quarter"))


def credit_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable points card, built on the training applications; it also scores incomplete applications."""
    with Scratch(spark, "scorecard") as scratch:
        train = current(spark, tables_dir).where(split_bucket("application_id", S.SPLIT_SEED) < S.TRAIN_PERCENT)
        return scorecard.build(scratch.keep(train.select(F.col("default_flag").alias("label"), *S.ATTRIBUTE_FEATURES), "train"))


def enriched_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether regional figures and the applicant's own loan history, as known on the day, improve the default model.

    One table holds the numbers of all feature sets side by side; each model takes
    its part of them. Missing regional figures are filled with the training mean.
    """
    history = ["prior_loans", "prior_reported", "prior_defaults", "prior_balance"]
    sets = {"application": [], "region": regional.FIGURES, "history": history, "all": [*regional.FIGURES, *history]}
    with Scratch(spark, "enriched") as scratch:
        used = ["application_id", "applicant_id", "application_date", "branch_region", *S.RAW_COLUMNS]
        apps = scratch.keep(current(spark, tables_dir).select(*used), "current")
        known = regional.enrich(apps, read_table(spark, tables_dir, "regional_indicators"), clean_text("branch_region"))
        frame = M.model_frame(known, [nan_to_null(c).alias(c) for c in regional.FIGURES])
        frame = frame.join(track_record(apps, read_table(spark, tables_dir, "status_updates")), "application_id")
        # in key order, so that sums in training do not depend on how the files are split
        frame = scratch.keep(frame.repartition("application_id").sortWithinPartitions("application_id"), "frame")
        means = frame.where("in_train").agg(*[F.avg(c).alias(c) for c in regional.FIGURES]).first()
        frame = frame.na.fill({c: means[c] or 0.0 for c in regional.FIGURES})
        sizes = {(r.in_train, r.label): r["count"] for r in frame.groupBy("in_train", "label").count().collect()}
        n_train, n_holdout = (sum(n for (train, _), n in sizes.items() if train == side) for side in (True, False))
        values = {name: [*[F.col("features")[i] for i in range(len(S.FEATURE_NAMES))], *[F.col(c).cast("double") for c in more]] for name, more in sets.items()}
        models = {
            name: M.fit_linear(frame.where("in_train").select(F.array(*own).alias("features"), "label"), len(own))
            for name, own in values.items()
        }
        risk = lambda name: M.logistic(models[name].margin_of(values[name]))
        scored = frame.where("not in_train").select("label", F.inline(F.array(*[F.struct(F.lit(n).alias("feature_set"), risk(n).alias("probability")) for n in sets])))
        auc = {r.feature_set: r.auc for r in exact_auc(scored, "probability", "label", by=["feature_set"]).collect()}
    if not (sizes.get((True, 0.0)) and sizes.get((True, 1.0))):
        auc = {}  # nothing was learnt
    gain = lambda name: None if auc.get(name) is None else auc[name] - auc["application"]
    rows = [(name, len(S.FEATURE_NAMES) + len(more), n_train, n_holdout, auc.get(name), gain(name)) for name, more in sets.items()]
    return spark.createDataFrame(rows, "feature_set string, n_features int, n_train bigint, n_holdout bigint, auc double, auc_gain double")
