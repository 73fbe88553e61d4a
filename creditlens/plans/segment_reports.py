"""Default-rate, share and pricing reports over current applications.

Each report is one aggregation over the current applications: a shuffle on the
application id to pick current rows, then a grouped aggregate with map-side
partial aggregation. The outputs have a handful of rows, so their final sort
is free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, band_order, clean_text, nan_to_null
from creditlens.operators.segments import event_rate, group_stats, share
from creditlens.plans.common import current


def _rate_report(df: DataFrame, name: str, expr) -> DataFrame:
    out = event_rate(df, {name: expr})
    return out.select(name, "total", "defaults", "default_rate").orderBy(F.col(name).asc_nulls_last())


def default_rate_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per loan grade, grades trimmed and upper-cased; the flagship report."""
    return _rate_report(current(spark, tables_dir), "loan_grade", clean_text("loan_grade"))


def default_rate_by_home_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per housing type, highest rate first."""
    out = event_rate(current(spark, tables_dir), {"person_home_ownership": clean_text("person_home_ownership")})
    return out.orderBy(F.col("default_rate").desc(), F.col("person_home_ownership").asc_nulls_last())


def default_rate_by_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per loan purpose, highest rate first."""
    out = event_rate(current(spark, tables_dir), {"loan_intent": clean_text("loan_intent")})
    return out.orderBy(F.col("default_rate").desc(), F.col("loan_intent").asc_nulls_last())


def default_rate_by_prior_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate by the earlier-default flag (N, then Y)."""
    return _rate_report(
        current(spark, tables_dir), "cb_person_default_on_file", clean_text("cb_person_default_on_file")
    )


def default_rate_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per age band; invalid low ages fall in the first band, high ones in the last."""
    return _rate_report(
        current(spark, tables_dir), "age_band", band("person_age", S.AGE_BAND_EDGES, S.AGE_BAND_LABELS)
    )


def default_rate_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per income band, in band order."""
    income = nan_to_null("person_income")
    out = event_rate(
        current(spark, tables_dir),
        {
            "income_band": band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS),
            "band_order": band_order(income, S.INCOME_BAND_EDGES),
        },
    )
    return out.select("income_band", "band_order", "total", "defaults", "default_rate").orderBy(
        F.col("band_order").asc_nulls_last()
    )


def default_rate_by_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants employed under one year against all others."""
    emp = nan_to_null("person_emp_length")
    employment_band = F.when(emp < 1, F.lit("under 1 year")).when(emp >= 1, F.lit("1 year or more"))
    return _rate_report(current(spark, tables_dir), "employment_band", employment_band)


def default_rate_by_income_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans taking more than 30% of income against the rest, by the stored income share."""
    share_col = nan_to_null("loan_percent_income")
    above = F.when(share_col.isNotNull(), share_col > F.lit(0.30))
    return _rate_report(current(spark, tables_dir), "above_30pct", above)


def _share_report(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    out = share(current(spark, tables_dir), column)
    return out.select(column, "total", "pct").orderBy(F.col("total").desc(), F.col(column).asc_nulls_last())


def share_by_home_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage per raw home-ownership value, largest first."""
    return _share_report(spark, tables_dir, "person_home_ownership")


def share_by_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage per raw loan purpose, largest first."""
    return _share_report(spark, tables_dir, "loan_intent")


def share_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage per raw loan grade."""
    out = share(current(spark, tables_dir), "loan_grade")
    return out.select("loan_grade", "total", "pct").orderBy(F.col("loan_grade").asc_nulls_last())


def share_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of loan status, NULL included."""
    out = share(current(spark, tables_dir), "loan_status")
    return out.select("loan_status", "total", "pct").orderBy(F.col("loan_status").asc_nulls_last())


def interest_by_home_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest-rate count, mean and sample standard deviation per housing type, highest mean first."""
    df = current(spark, tables_dir).withColumn("_rate", nan_to_null("loan_int_rate"))
    out = group_stats(df, {"person_home_ownership": clean_text("person_home_ownership")}, "_rate")
    return out.orderBy(F.col("mean_rate").desc_nulls_last(), F.col("person_home_ownership").asc_nulls_last())


def interest_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest-rate statistics per income band, in band order."""
    income = nan_to_null("person_income")
    df = current(spark, tables_dir).withColumn("_rate", nan_to_null("loan_int_rate"))
    out = group_stats(
        df,
        {
            "income_band": band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS),
            "band_order": band_order(income, S.INCOME_BAND_EDGES),
        },
        "_rate",
    )
    return out.orderBy(F.col("band_order").asc_nulls_last())


def default_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per branch region, codes trimmed and upper-cased; NULL its own group."""
    out = event_rate(current(spark, tables_dir), {"region_code": clean_text("branch_region")})
    return out.orderBy(F.col("default_rate").desc(), F.col("region_code").asc_nulls_last())


def interest_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest-rate count, mean and sample standard deviation per loan grade (trimmed, upper-cased)."""
    df = current(spark, tables_dir).withColumn("_rate", nan_to_null("loan_int_rate"))
    out = group_stats(df, {"loan_grade": clean_text("loan_grade")}, "_rate")
    return out.orderBy(F.col("loan_grade").asc_nulls_last())
