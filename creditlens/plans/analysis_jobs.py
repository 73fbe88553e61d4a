"""Association, comparison and trend jobs over current applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, clean_text, month_start, nan_to_null, utc_date
from creditlens.operators import association
from creditlens.operators.segments import compare_rates, event_rate, lift
from creditlens.plans.common import applications, current


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of age, income and loan amount (9 rows)."""
    return association.correlation_matrix(current(spark, tables_dir), ["person_age", "person_income", "loan_amnt"])


DEFAULT_CORRELATION_COLUMNS = [
    "person_age",
    "person_income",
    "person_emp_length",
    "cb_person_cred_hist_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
]


def default_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each numeric attribute with the default flag."""
    return association.correlation_with(current(spark, tables_dir), DEFAULT_CORRELATION_COLUMNS, "default_flag")


def income_amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per 10,000 income by 1,000 amount cell, replacing a scatter plot."""
    return association.density_grid(
        current(spark, tables_dir), "person_income", "loan_amnt", 10000, 1000, ("income_cell", "amount_cell")
    )


def _segmentations() -> dict:
    income = nan_to_null("person_income")
    return {
        "age_band": band("person_age", S.AGE_BAND_EDGES, S.AGE_BAND_LABELS),
        "home_ownership": clean_text("person_home_ownership"),
        "income_band": band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS),
        "grade": clean_text("loan_grade"),
    }


def segment_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's default rate over the overall rate, for age, housing, income and grade."""
    return lift(current(spark, tables_dir), _segmentations())


def relative_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate of risk segments against their baseline segments, and the ratio."""
    age = F.col("person_age")
    home = clean_text("person_home_ownership")
    income = nan_to_null("person_income")
    emp = nan_to_null("person_emp_length")
    prior = clean_text("cb_person_default_on_file")
    share_col = nan_to_null("loan_percent_income")
    comparisons = {
        "young": (age < 25, age >= 25),
        "renter": (home == "RENT", home.isNotNull() & (home != "RENT")),
        "low_income": (income < 30000, income >= 100000),
        "short_employment": (emp < 1, emp >= 1),
        "prior_default": (prior == "Y", prior == "N"),
        "high_share": (share_col > 0.30, share_col <= 0.30),
    }
    return compare_rates(current(spark, tables_dir), comparisons, "default_flag")


def amount_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loan amount per income band and its ratio to the lowest band's mean."""
    income = nan_to_null("person_income")
    amount = nan_to_null("loan_amnt")
    df = current(spark, tables_dir).filter(income.isNotNull())
    g = df.groupBy(band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS).alias("income_band")).agg(
        F.count(amount).cast("bigint").alias("n_amount"), F.avg(amount).alias("mean_amount")
    )
    lowest = F.max(F.when(F.col("income_band") == S.INCOME_BAND_LABELS[0], F.col("mean_amount"))).over(
        Window.partitionBy(F.lit(1))
    )
    return g.withColumn(
        "ratio_to_lowest", F.try_divide(F.col("mean_amount"), F.when(lowest != 0, lowest))
    )


def interest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rate of incomes under 50k minus that of the rest, in points."""
    rate, income = nan_to_null("loan_int_rate"), nan_to_null("person_income")
    df = current(spark, tables_dir).filter(rate.isNotNull() & income.isNotNull())
    low = income < 50000
    out = df.agg(
        F.count_if(low).cast("bigint").alias("low_n"),
        F.avg(F.when(low, rate)).alias("low_mean"),
        F.count_if(~low).cast("bigint").alias("rest_n"),
        F.avg(F.when(~low, rate)).alias("rest_mean"),
    )
    return out.withColumn("gap_points", F.col("low_mean") - F.col("rest_mean"))


def adjusted_interest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RENT minus OWN mean rate within each grade having both, and the weight-averaged gap ('ALL')."""
    rate = nan_to_null("loan_int_rate")
    home = clean_text("person_home_ownership")
    grade = clean_text("loan_grade")
    df = current(spark, tables_dir).filter(rate.isNotNull() & grade.isNotNull())
    per_grade = (
        df.groupBy(grade.alias("grade"))
        .agg(
            F.count_if(home == "RENT").cast("bigint").alias("rent_n"),
            F.avg(F.when(home == "RENT", rate)).alias("rent_mean"),
            F.count_if(home == "OWN").cast("bigint").alias("own_n"),
            F.avg(F.when(home == "OWN", rate)).alias("own_mean"),
        )
        .filter((F.col("rent_n") > 0) & (F.col("own_n") > 0))
        .withColumn("gap", F.col("rent_mean") - F.col("own_mean"))
        .withColumn("weight", (F.col("rent_n") + F.col("own_n")).cast("bigint"))
    )
    overall = per_grade.agg(
        F.lit("ALL").alias("grade"),
        F.sum("rent_n").cast("bigint").alias("rent_n"),
        F.lit(None).cast("double").alias("rent_mean"),
        F.sum("own_n").cast("bigint").alias("own_n"),
        F.lit(None).cast("double").alias("own_mean"),
        F.try_divide(F.sum(F.col("weight") * F.col("gap")), F.sum("weight")).alias("gap"),
        F.sum("weight").cast("bigint").alias("weight"),
    )
    return per_grade.unionByName(overall)


def monthly_default_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per application month and its change from the previous calendar month.

    The monthly series has one row per month, so the window over it is small.
    """
    monthly = event_rate(current(spark, tables_dir), {"month": month_start("application_date")})
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("default_rate").alias("prev_rate")
    )
    out = monthly.join(prev, "month", "left")
    return out.select(
        "month",
        "total",
        "defaults",
        "default_rate",
        "prev_rate",
        (F.col("default_rate") - F.col("prev_rate")).alias("change_points"),
    ).orderBy("month")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application month: rows, rows landing more than 7 days late, the longest delay and the late share."""
    df = applications(spark, tables_dir)
    ts_type = df.schema["received_at"].dataType
    delay = F.datediff(utc_date("received_at", ts_type), F.col("application_date"))
    out = df.groupBy(month_start("application_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(delay > 7).cast("bigint").alias("n_late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return out.withColumn("p_late", F.col("n_late") * F.lit(100.0) / F.col("n_rows")).orderBy("month")
