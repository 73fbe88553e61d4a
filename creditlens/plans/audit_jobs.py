"""Profiling and data-quality jobs over the application table.

Profiles of the delivered table (``describe_table``, ``missing_profile``,
``distinct_values``, ``duplicate_applications``, ``approx_distinct_profiles``)
read every row, repeats included. The outlier, rule, capping and imputation
jobs read the current applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import nan_to_null
from creditlens.operators import profile, quality
from creditlens.plans.common import applications, current
from creditlens.sources.tables import stage


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample sd and extremes of each raw column, all delivered rows."""
    return profile.describe(applications(spark, tables_dir), S.RAW_COLUMNS)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL-or-NaN count and percentage of every column of the delivered table."""
    return profile.missing(applications(spark, tables_dir), nan=True)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value (NULL included) of the four category columns, with its row count."""
    return profile.distinct_values(applications(spark, tables_dir), S.CATEGORY_COLUMNS)


def duplicate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application ids delivered more than once: rows, versions, first and last arrival, changed columns."""
    df = applications(spark, tables_dir)
    compare = [c for c in df.columns if c not in ("application_id", "received_at", "source_file")]
    return profile.duplicates(df, "application_id", "received_at", compare)


def approx_distinct_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog counts of applicants, customer profiles and loan profiles over all rows."""
    return profile.approx_distinct(
        applications(spark, tables_dir),
        {"applicants": ["applicant_id"], "customer_profiles": S.CUSTOMER_ATTRS, "loan_profiles": S.LOAN_ATTRS},
    )


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1/25/50/75/99th percentiles of the numeric audit columns, with exact counts."""
    return profile.approx_quantiles(
        current(spark, tables_dir), S.AUDIT_NUMERIC_COLUMNS, [0.01, 0.25, 0.5, 0.75, 0.99]
    )


def _audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications' id and numeric audit columns, written once for the passes that follow."""
    cols = current(spark, tables_dir).select("application_id", *S.AUDIT_NUMERIC_COLUMNS)
    return stage(cols, "audited_numbers")


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value more than three sample standard deviations from its column mean."""
    return quality.zscore_outliers(_audited(spark, tables_dir), S.AUDIT_NUMERIC_COLUMNS, S.ZSCORE_THRESHOLD)


def zscore_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier count and share, mean, sd and three-sigma bounds per numeric column."""
    return quality.zscore_summary(_audited(spark, tables_dir), S.AUDIT_NUMERIC_COLUMNS, S.ZSCORE_THRESHOLD)


def zscore_top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most extreme z-score outliers of each numeric column."""
    return quality.top_outliers(_audited(spark, tables_dir), S.AUDIT_NUMERIC_COLUMNS, 5, S.ZSCORE_THRESHOLD)


def code_rules() -> dict:
    """The three range rules of the audit: NULL and NaN never violate."""
    age, rate, amount = F.col("person_age"), nan_to_null("loan_int_rate"), nan_to_null("loan_amnt")
    return {
        "invalid_age": (age < 18) | (age > 100),
        "invalid_interest_rate": (rate < 0) | (rate > 50),
        "invalid_loan_amount": amount <= 0,
    }


def code_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the age, interest-rate and amount rules among current applications."""
    return quality.rule_counts(current(spark, tables_dir), code_rules())


def catalog_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every catalog range and value list, and NULL counts, per raw column."""
    allowed = dict(S.CATEGORY_DOMAINS)
    allowed["loan_status"] = S.LOAN_STATUS_VALUES
    return quality.domain_violations(current(spark, tables_dir), S.CATALOG_RANGES, allowed, S.RAW_COLUMNS)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences of their column, exact quartiles."""
    return quality.iqr_outliers(_audited(spark, tables_dir), S.AUDIT_NUMERIC_COLUMNS, S.IQR_MULTIPLIER)


def treat_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications with out-of-domain numbers capped to the catalog bounds."""
    df = current(spark, tables_dir).select("application_id", *S.AUDIT_NUMERIC_COLUMNS)
    return quality.cap(df, S.CAP_BOUNDS)


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category spellings mapped onto the documented value lists; unmappable values blanked."""
    df = current(spark, tables_dir)
    mapped = {c: quality.normalize_category(c, vals) for c, vals in S.CATEGORY_DOMAINS.items()}
    lost = F.lit(0)
    for c, m in mapped.items():
        lost = lost + F.when(F.col(c).isNotNull() & m.isNull(), F.lit(1)).otherwise(F.lit(0))
    return df.select("application_id", *[m.alias(c) for c, m in mapped.items()], lost.cast("int").alias("unmapped"))


IMPUTE_NUMERIC = ["person_income", "person_emp_length", "loan_amnt", "loan_int_rate", "loan_percent_income"]


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing numbers (NULL or NaN) filled with the column mean."""
    df = stage(current(spark, tables_dir).select("application_id", *IMPUTE_NUMERIC), "impute_input")
    return quality.impute_mean(df, IMPUTE_NUMERIC)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing numbers (NULL or NaN) filled with the exact interpolated column median."""
    df = stage(current(spark, tables_dir).select("application_id", *IMPUTE_NUMERIC), "impute_input")
    return quality.impute_median(df, IMPUTE_NUMERIC)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL categories filled with the most common raw value (ties: smallest)."""
    df = stage(current(spark, tables_dir).select("application_id", *S.CATEGORY_COLUMNS), "impute_input")
    return quality.impute_mode(df, S.CATEGORY_COLUMNS)


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL categories filled with 'UNKNOWN'."""
    df = current(spark, tables_dir).select("application_id", *S.CATEGORY_COLUMNS)
    return quality.impute_constant(df, S.CATEGORY_COLUMNS)
