"""Jobs joining applications with decisions, servicer reports and regional indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, clean_text, quarter_label
from creditlens.operators import decisions as dec
from creditlens.operators import matching, regional, servicing
from creditlens.operators.segments import event_rate
from creditlens.plans.common import applications, current
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import read_table, table_row_counts as _row_counts


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each source table, repeats included."""
    return _row_counts(spark, tables_dir)


def _decided(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications that have a final decision, with approved (0/1)."""
    summary = dec.decision_summary(read_table(spark, tables_dir, "credit_decisions"))
    cur = current(spark, tables_dir)
    j = cur.join(summary.filter(F.col("final_decision").isNotNull()), "application_id", "inner")
    return j.withColumn("approved", F.when(F.col("final_decision") == "APPROVED", 1).otherwise(0))


def approval_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan grade: applications, referrals, final approvals, declines and undecided ones."""
    summary = dec.decision_summary(read_table(spark, tables_dir, "credit_decisions"))
    out = dec.approval_funnel(current(spark, tables_dir), summary, clean_text("loan_grade"))
    return out.orderBy(F.col("grade").asc_nulls_last())


def matched_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each declined application, the nearly identical ones that were approved: the file review for fair lending."""
    with Scratch(spark, "matched") as scratch:
        decided = scratch.keep(_decided(spark, tables_dir).select("application_id", "final_decision", "application_date", "person_age", *matching.ALIKE, *matching.AMOUNTS), "decided")
        return scratch.result(matching.matched_decisions(decided))


def approval_rate_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate of applicants under 30 against those 45 and over, from final decisions."""
    d = _decided(spark, tables_dir).filter(F.col("person_age").isNotNull())
    age = F.col("person_age")
    groups = {"under_30": age < 30, "45_plus": age >= 45}
    counts = [
        F.count_if(cond).cast("bigint").alias(f"{name}_{what}")
        for name, g in groups.items() for what, cond in (("decided", g), ("approved", g & (F.col("approved") == 1)))
    ]
    rate = {name: F.try_divide(F.col(f"{name}_approved"), F.col(f"{name}_decided")) for name in groups}
    # one aggregation gives both rows, whether or not anyone is in a group
    rows = [
        F.struct(
            F.lit(name).alias("age_group"), F.col(f"{name}_decided").alias("decided"), F.col(f"{name}_approved").alias("approved"),
            rate[name].alias("approval_rate"), F.try_divide(rate[name], rate["45_plus"]).alias("ratio_to_45_plus"),
        )
        for name in groups
    ]
    return d.agg(*counts).select(F.inline(F.array(*rows)))


def fairness_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disparate impact and equal-opportunity difference of approvals by age group and housing type."""
    d = _decided(spark, tables_dir).withColumn("good", F.when(F.col("loan_status") == 0, 1).otherwise(0))
    age = F.col("person_age")
    groups = {
        "age": F.when(age < 25, F.lit("under_25")).when(age < 45, F.lit("25_to_44")).when(age >= 45, F.lit("45_plus")),
        "home": clean_text("person_home_ownership"),
    }
    return dec.approval_rates(d, groups, {"age": "25_to_44", "home": "MORTGAGE"})


def portfolio_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding balance per grade from each application's latest report, split by default."""
    updates = read_table(spark, tables_dir, "status_updates")
    out = servicing.exposure(current(spark, tables_dir), updates, clean_text("loan_grade"))
    return out.orderBy(F.col("grade").asc_nulls_last())


def vintage_default_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default share of each quarterly vintage by months on book."""
    updates = read_table(spark, tables_dir, "status_updates")
    return servicing.vintage_curve(current(spark, tables_dir), updates, quarter_label("application_date"))


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and servicer reports checked against the application ids."""
    apps = applications(spark, tables_dir)
    out = servicing.key_integrity(
        apps, read_table(spark, tables_dir, "credit_decisions"), "application_id", "credit_decisions.application_id"
    )
    return out.unionByName(
        servicing.key_integrity(
            apps, read_table(spark, tables_dir, "status_updates"), "application_id", "status_updates.application_id"
        )
    )


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional.enrich(
        current(spark, tables_dir),
        read_table(spark, tables_dir, "regional_indicators"),
        clean_text("branch_region"),
        key_source=applications(spark, tables_dir),
    )


def regional_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current application with the regional figures published by its application date."""
    return _enriched(spark, tables_dir).select(
        F.col("application_id").cast("bigint"), "region_code", "indicator_period", *regional.FIGURES
    )


def default_rate_by_unemployment_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate by the regional unemployment rate known at application time."""
    e = _enriched(spark, tables_dir)
    b = band("unemployment_rate", S.UNEMPLOYMENT_BAND_EDGES, S.UNEMPLOYMENT_BAND_LABELS)
    return event_rate(e, {"unemployment_band": b}).orderBy(F.col("unemployment_band").asc_nulls_last())


def approval_by_grade_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final approval rate per loan grade within age group, comparing ages at equal risk grade.

    Age groups are under_30 (< 30), 30_to_44 and 45_plus (>= 45); applications
    without a final decision or with NULL age are left out; grade is trimmed
    and upper-cased, NULL its own group.
    """
    d = _decided(spark, tables_dir).filter(F.col("person_age").isNotNull())
    age = F.col("person_age")
    group = F.when(age < 30, F.lit("under_30")).when(age < 45, F.lit("30_to_44")).otherwise(F.lit("45_plus"))
    out = d.groupBy(clean_text("loan_grade").alias("grade"), group.alias("age_group")).agg(
        F.count(F.lit(1)).cast("bigint").alias("decided"), F.sum("approved").cast("bigint").alias("approved")
    )
    return out.withColumn("approval_rate", F.col("approved") / F.col("decided")).orderBy(
        F.col("grade").asc_nulls_last(), "age_group"
    )
