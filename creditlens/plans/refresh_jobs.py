"""Keeping tables up to date as applications and servicer reports keep landing.

Each job owns a store of tables for its input folder and works in only files
that it has not seen. Calling it again without new files changes nothing, and a
call that was interrupted publishes nothing, so it can simply be repeated. When
an earlier file was replaced or removed, the job starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators import incremental as inc
from creditlens.operators.current import current_applications
from creditlens.sources.inputs import Inputs
from creditlens.sources.scratch import Scratch

INITIAL_BEFORE = "2025-01-01"
ORDER = ["received_at"]
FACT_COLUMNS = ["application_id", "customer_id", "loan_id", "default_flag"]


def upsert_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-applications table after merging every row received since the last call.

    The first call loads what was received before 2025 and merges all later
    batches with one latest-wins upsert, which equals merging them day by day.
    Only the merged table is published, so readers never see a part of it.
    """
    inputs = Inputs(spark, "current_applications", tables_dir, ["loan_applications"])
    if inputs.any_unseen():
        new = inputs.unseen("loan_applications")
        with Scratch(spark, "upsert") as scratch:
            table = inputs.store.find("current_applications")
            if table is None:
                # Comparing the stored timestamp with a literal of its own type lets Parquet skip row groups.
                mark = F.lit(INITIAL_BEFORE).cast("date").cast(new.schema["received_at"].dataType)
                table = scratch.keep(current_applications(new.filter(F.col("received_at") < mark)), "initial")
                new = new.filter(F.col("received_at") >= mark)
            inputs.publish({"current_applications": inc.upsert_latest(table, new, "application_id", ORDER)})
    return inputs.store.read("current_applications")


def incremental_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star schema's fact after appending new profiles to its dimensions and upserting new applications.

    Rows received before 2025 are one batch, later ones a batch for each day;
    any number of batches is worked in at once. A profile keeps its key for
    ever, and later batches get greater ones.
    """
    inputs = Inputs(spark, "incremental_star", tables_dir, ["loan_applications"])
    if inputs.any_unseen():
        refresh_star(inputs, inputs.unseen("loan_applications"))
    return inputs.store.read("fact").select(*FACT_COLUMNS)


def refresh_star(inputs: Inputs, rows: DataFrame) -> None:
    """Works newly received rows into the dimensions and the fact, and publishes them together."""
    batch = inc.batch_label(F.col("received_at"), INITIAL_BEFORE)
    with Scratch(inputs.spark, "star") as scratch:
        dims = {}
        for name, attrs, key in (("dim_customer", S.CUSTOMER_ATTRS, "customer_id"), ("dim_loan", S.LOAN_ATTRS, "loan_id")):
            dim = inputs.store.find(name)
            fresh = scratch.keep(inc.new_profiles(dim, rows, attrs, key, batch), name)
            dims[name] = fresh if dim is None else dim.unionByName(fresh)
        fact = inc.refreshed_fact(inputs.store.find("fact"), rows, *dims.values(), S.CUSTOMER_ATTRS, S.LOAN_ATTRS)
        inputs.publish(dims | {"fact": fact})


def merge_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current application's loan status, refreshed from its latest usable servicer report.

    New applications and reports are merged into the table of the last call.
    Reports that name no known application are published as a quarantine; once
    the application lands, they count like any other.
    """
    inputs = Inputs(spark, "loan_status", tables_dir, ["loan_applications", "status_updates"])
    if inputs.any_unseen():
        updates = inputs.unseen("status_updates")
        with Scratch(spark, "loan-status") as scratch:
            merged = inc.merged_status(inputs.store.find("status"), inputs.unseen("loan_applications"), updates)
            merged = scratch.keep(merged, "merged")
            held = inputs.store.find("quarantined_reports")
            unplaced = updates if held is None else held.unionByName(updates)
            unplaced = unplaced.join(merged.where("own is not null").select("application_id"), "application_id", "left_anti")
            inputs.publish({"status": merged, "quarantined_reports": unplaced})
    reported = F.col("report").isNotNull()
    return inputs.store.read("status").where("own is not null").select(
        F.col("application_id").cast("bigint"),
        F.when(reported, F.col("report.loan_status")).otherwise(F.col("own.loan_status")).alias("loan_status"),
        F.when(reported, F.lit("servicer")).otherwise(F.lit("application")).alias("status_source"),
        F.col("report.period").alias("status_period"),
        F.col("report.update_id").alias("update_id"),
    )
