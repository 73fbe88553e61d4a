"""Underwriting decisions: final decision per application, funnel, approval gaps, fairness.

Decision rows are few per application, so the per-application window is a
hash shuffle of the decision table on application_id with tiny sorts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import clean_text


def decision_summary(decisions: DataFrame) -> DataFrame:
    """Per application_id: referred (any REFERRED row) and final_decision.

    The final decision is the latest APPROVED or DECLINED row by decided_at;
    DECLINED wins a tie at the same instant. Decision text is trimmed and
    upper-cased first; NULL when the application has no final decision.

    One grouped aggregation: the maximum of (decided_at, is_declined, decision)
    over final rows picks the decision, so repeated rows of one application are
    combined inside each task before the shuffle.
    """
    d = clean_text("decision")
    is_final = d.isin("APPROVED", "DECLINED")
    ranked = F.struct(
        F.col("decided_at").alias("at"), (d == F.lit("DECLINED")).alias("declined"), d.alias("decision")
    )
    summary = decisions.groupBy("application_id").agg(
        F.max(F.coalesce(d == F.lit("REFERRED"), F.lit(False))).alias("referred"),
        F.max(F.when(is_final, ranked)).alias("_final"),
    )
    return summary.select("application_id", "referred", F.col("_final.decision").alias("final_decision"))


def approval_funnel(apps: DataFrame, summary: DataFrame, grade: Column) -> DataFrame:
    """Per grade: applications, referred, approved, declined and undecided (no final decision)."""
    j = apps.select("application_id", grade.alias("grade")).join(summary, "application_id", "left")
    fd = F.col("final_decision")
    return j.groupBy("grade").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.count_if(F.coalesce(F.col("referred"), F.lit(False))).cast("bigint").alias("referred"),
        F.count_if(fd == "APPROVED").cast("bigint").alias("approved"),
        F.count_if(fd == "DECLINED").cast("bigint").alias("declined"),
        F.count_if(fd.isNull()).cast("bigint").alias("undecided"),
    )


def approval_rates(
    decided: DataFrame, groups: Mapping[str, Column], references: Mapping[str, str], also: Mapping[str, Column] | None = None
) -> DataFrame:
    """Per (attribute, group): decided, approval_rate, disparate_impact, good_rate, equal_opportunity_diff.

    ``decided`` has one row per application with a final decision and columns
    ``approved`` (0/1) and ``good`` (1 when loan_status = 0). ``groups`` maps
    each attribute to a group-label expression (NULL leaves the row out of that
    attribute), and ``references`` names the reference group of each attribute.
    ``also`` adds further aggregates of each group.
    """
    pairs = [
        F.struct(F.lit(attr).alias("attribute"), label.cast("string").alias("group_value"))
        for attr, label in groups.items()
    ]
    long_df = decided.select("*", F.inline(F.array(*pairs)))
    g = long_df.filter(F.col("group_value").isNotNull()).groupBy("attribute", "group_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("decided"),
        F.avg("approved").alias("approval_rate"),
        F.avg(F.when(F.col("good") == 1, F.col("approved"))).alias("good_rate"),
        *[value.alias(name) for name, value in (also or {}).items()],
    )
    ref = F.create_map(*[x for k, v in references.items() for x in (F.lit(k), F.lit(v))])
    per_attr = Window.partitionBy("attribute")
    is_ref = F.col("group_value") == ref[F.col("attribute")]
    ref_rate = F.max(F.when(is_ref, F.col("approval_rate"))).over(per_attr)
    ref_good = F.max(F.when(is_ref, F.col("good_rate"))).over(per_attr)
    return g.select(
        "attribute",
        "group_value",
        "decided",
        "approval_rate",
        F.try_divide(F.col("approval_rate"), F.when(ref_rate != 0, ref_rate)).alias("disparate_impact"),
        "good_rate",
        (F.col("good_rate") - ref_good).alias("equal_opportunity_diff"),
        *(also or {}),
    )

