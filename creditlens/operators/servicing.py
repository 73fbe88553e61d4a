"""Servicer reports: latest status per application, exposure, vintage curves, key integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.current import latest_per_key


def latest_reports(updates: DataFrame) -> DataFrame:
    """Per application_id, the report with the greatest period, then reported_at, then update_id."""
    return latest_per_key(updates, "application_id", ["period", "reported_at", "update_id"])


def exposure(apps: DataFrame, updates: DataFrame, grade: Column) -> DataFrame:
    """Per grade: loans with a latest report, their balance, and the defaulted part of both."""
    latest = latest_reports(updates).select("application_id", "loan_status", "outstanding_balance")
    j = apps.select("application_id", grade.alias("grade")).join(latest, "application_id", "inner")
    defaulted = F.col("loan_status") == 1
    g = j.groupBy("grade").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0.0)).alias("balance"),
        F.count_if(defaulted).cast("bigint").alias("defaulted_loans"),
        F.coalesce(F.sum(F.when(defaulted, F.col("outstanding_balance"))), F.lit(0.0)).alias("defaulted_balance"),
    )
    return g.withColumn(
        "default_share",
        F.try_divide(F.col("defaulted_balance"), F.when(F.col("balance") != 0, F.col("balance"))),
    )


def months_between_months(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")


def vintage_curve(apps: DataFrame, updates: DataFrame, vintage: Column) -> DataFrame:
    """Cumulative default share of each vintage by months on book.

    Reports are first reduced to one row per application (its last reported
    period and its first defaulting period), combined map-side, so repeated or
    copied reports never reach the join; months on book grow with the period,
    so taking the extremes before the join gives the same curve. The curve is
    then built from per-vintage counts, never from pairs of reports.
    """
    per_report = updates.groupBy("application_id").agg(
        F.max("period").alias("_last_period"),
        F.min(F.when(F.col("loan_status") == 1, F.col("period"))).alias("_first_default_period"),
    )
    a = apps.select("application_id", "application_date", vintage.alias("vintage"))
    per_app = a.join(per_report, "application_id", "inner").select(
        "vintage",
        months_between_months(F.col("application_date"), F.col("_last_period")).alias("last_m"),
        months_between_months(F.col("application_date"), F.col("_first_default_period")).alias("first_default_m"),
    )
    per_vintage = per_app.groupBy("vintage").agg(F.max("last_m").alias("max_m"))
    firsts = (
        per_app.filter(F.col("first_default_m").isNotNull())
        .groupBy("vintage", F.greatest(F.col("first_default_m"), F.lit(0)).alias("months_on_book"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    loans = a.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"))
    grid = per_vintage.filter(F.col("max_m") >= 0).select(
        "vintage", F.explode(F.sequence(F.lit(0), F.col("max_m"))).alias("months_on_book")
    )
    curve = grid.join(firsts, ["vintage", "months_on_book"], "left").join(loans, "vintage", "inner")
    w = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    defaulted = F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w)
    return curve.select(
        "vintage",
        F.col("months_on_book").cast("int"),
        F.col("loans").cast("bigint"),
        defaulted.cast("bigint").alias("defaulted"),
    ).withColumn("cum_default_rate", F.col("defaulted") * F.lit(100.0) / F.col("loans"))


def key_integrity(parent: DataFrame, child: DataFrame, key: str, key_name: str) -> DataFrame:
    """Distinct parent and child keys, child keys without a parent (orphans) and parent keys without a child (unused)."""
    p = parent.select(F.col(key).alias("_k")).distinct().withColumn("_p", F.lit(True))
    c = child.select(F.col(key).alias("_k")).distinct().withColumn("_c", F.lit(True))
    j = p.join(c, "_k", "full_outer")
    return j.agg(
        F.lit(key_name).alias("key_name"),
        F.count_if(F.col("_p").isNotNull()).cast("bigint").alias("parent_keys"),
        F.count_if(F.col("_c").isNotNull()).cast("bigint").alias("child_keys"),
        F.count_if(F.col("_p").isNull()).cast("bigint").alias("orphans"),
        F.count_if(F.col("_c").isNull()).cast("bigint").alias("unused"),
    )
