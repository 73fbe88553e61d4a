"""Incremental maintenance: latest-wins upserts and stable dimension keys under daily batches.

``upsert_latest`` merges new rows into a keyed table where the row with the
latest order value wins. That merge is associative, commutative and
idempotent, so merging daily batches one by one, merging the same batch twice,
or merging a whole backlog at once all give the same table. Only keys present
in the batch are re-ranked: the rest of the table passes through an anti-join
against the batch's keys (a small, per-batch set) without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import flag
from creditlens.operators.current import latest_per_key
from creditlens.operators.star import attach_key


def upsert_latest(table: DataFrame, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The table after merging ``batch``: per key, the row with the greatest ``order`` values."""
    batch = batch.select(*table.columns)
    keys = batch.select(key).distinct()
    untouched = table.join(keys, key, "left_anti")
    touched = table.join(keys, key, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_per_key(touched, key, list(order)))


def batch_label(received_at: Column, initial_before: str) -> Column:
    """Batch of a row: one initial batch for everything received before a date, then one per received date."""
    day = F.to_date(received_at)
    return F.when(day < F.lit(initial_before).cast("date"), F.lit("0000-00-00")).otherwise(
        F.date_format(day, "yyyy-MM-dd")
    )


def new_profiles(dim: DataFrame | None, rows: DataFrame, attrs: Sequence[str], key: str, batch: Column) -> DataFrame:
    """The profiles of ``rows`` that ``dim`` lacks, with keys above all of its keys.

    Keys follow the batch that first carries a profile: those of a later batch
    are greater. They are positions in a range partitioning, so write the
    result once and read it back. Profiles are equal when all attributes are,
    NULL and NaN included.
    """
    highest = -1
    if dim is not None:
        seen = dim.select(*[F.col(a).alias(f"_s_{a}") for a in attrs])
        rows = rows.join(seen, on=[F.col(a).eqNullSafe(F.col(f"_s_{a}")) for a in attrs], how="left_anti")
        highest = dim.agg(F.max(key)).first()[0]
        highest = -1 if highest is None else highest
    first = rows.groupBy(*attrs).agg(F.min(batch).alias("_batch"))
    # the hash deals out the profiles of one large batch
    placed = first.repartitionByRange("_batch", F.xxhash64(*attrs)).sortWithinPartitions("_batch")
    return placed.select((F.monotonically_increasing_id() + F.lit(highest + 1)).alias(key), *attrs)


def refreshed_fact(
    fact: DataFrame | None, rows: DataFrame, customer_dim: DataFrame, loan_dim: DataFrame, customer_attrs: Sequence[str], loan_attrs: Sequence[str]
) -> DataFrame:
    """The fact (application_id, customer_id, loan_id, default_flag, received_at) after an upsert of newly received rows.

    An older row than the fact's own never replaces it.
    """
    latest = latest_per_key(rows, "application_id", ["received_at"])
    keyed = attach_key(latest, customer_dim, customer_attrs, "customer_id")
    keyed = attach_key(keyed, loan_dim, loan_attrs, "loan_id")
    new = keyed.select(F.col("application_id").cast("bigint"), "customer_id", "loan_id", flag("loan_status", 1).alias("default_flag"), "received_at")
    return new if fact is None else upsert_latest(fact, new, "application_id", ["received_at"])


def merged_status(status: DataFrame | None, applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Per application_id, its latest own status and its latest usable report, after an upsert of new rows of both.

    ``own`` is (received_at, loan_status) and NULL for ids that only reports
    name; ``report`` is (period, reported_at, update_id, loan_status) and NULL
    without a report. Only ids with new rows are merged.
    """
    own = F.struct("received_at", F.col("loan_status").cast("int").alias("loan_status"))
    report = F.struct("period", "reported_at", F.col("update_id").cast("bigint").alias("update_id"), F.col("loan_status").cast("int").alias("loan_status"))
    new = applications.select("application_id", own.alias("own")).unionByName(
        updates.where("loan_status is not null").select("application_id", report.alias("report")), allowMissingColumns=True
    )
    best = [F.max("own").alias("own"), F.max("report").alias("report")]
    new = new.groupBy("application_id").agg(*best)
    if status is None:
        return new
    # a row without a match has NULL on one side, which is less than anything
    both = status.withColumnsRenamed({"own": "_own", "report": "_report"}).join(new, "application_id", "full")
    return both.select("application_id", _later("_own", "own").alias("own"), _later("_report", "report").alias("report"))


def _later(a: str, b: str) -> Column:
    return F.array_max(F.array(a, b))
