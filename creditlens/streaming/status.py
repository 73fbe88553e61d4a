"""Monthly default monitor over the servicer report stream.

State per (period, application_id) keeps the deciding report (greatest
reported_at, then update_id), so a late report replaces an earlier decision of
its own period. Each micro-batch adds the changed deciding reports to a log;
the monthly figures are a grouped aggregate over the latest deciding report of
each key in that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.current import latest_per_key
from creditlens.sources.tables import TableStore
from creditlens.streaming.common import run_until_caught_up

LOG = "status_deciding_log"
LOG_SCHEMA = "period date, application_id bigint, reported_at timestamp_ntz, update_id bigint, loan_status int"


def deciding_reports(updates: DataFrame) -> DataFrame:
    """Streaming aggregate: the deciding report of each (period, application_id)."""
    usable = updates.filter(F.col("loan_status").isNotNull())
    best = F.max(F.struct("reported_at", "update_id", "loan_status")).alias("_best")
    return usable.groupBy("period", "application_id").agg(best).select(
        "period", "application_id", "_best.reported_at", "_best.update_id", "_best.loan_status"
    )


def monthly_figures(log: DataFrame) -> DataFrame:
    """Per period: loans with a deciding report, how many defaulted, and the default rate."""
    latest = latest_per_key(log, ["period", "application_id"], ["reported_at", "update_id"])
    out = latest.groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.count_if(F.col("loan_status") == 1).cast("bigint").alias("defaulted"),
    )
    return out.withColumn("default_rate", F.col("defaulted") * F.lit(100.0) / F.col("loans"))


def run(updates: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.append_log(batch, LOG)

    run_until_caught_up(deciding_reports(updates), checkpoint, "update", handle, "status_monitor")
    return monthly_figures(store.read_log(LOG, LOG_SCHEMA))
