"""Daily underwriting decision counts from the decision stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import clean_text, utc_date
from creditlens.sources.tables import TableStore
from creditlens.streaming.common import run_until_caught_up

RESULT = "stream_approval_rates"


def daily_decision_counts(decisions: DataFrame) -> DataFrame:
    """Streaming aggregate per UTC day: distinct decisions and counts per decision value.

    Repeated decision ids are dropped by a stateful de-duplication first; the
    per-day state is small (one row per calendar day).
    """
    d = clean_text("decision")
    unique = decisions.dropDuplicates(["decision_id"])
    day = utc_date("decided_at", decisions.schema["decided_at"].dataType)
    return unique.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("decisions"),
        F.count_if(d == "APPROVED").cast("bigint").alias("approved"),
        F.count_if(d == "DECLINED").cast("bigint").alias("declined"),
        F.count_if(d == "REFERRED").cast("bigint").alias("referred"),
        F.count_if(~F.coalesce(d.isin("APPROVED", "DECLINED", "REFERRED"), F.lit(False))).cast("bigint").alias("other"),
    )


def with_share(counts: DataFrame) -> DataFrame:
    both = F.col("approved") + F.col("declined")
    return counts.withColumn("approval_share", F.try_divide(F.col("approved").cast("double"), F.when(both > 0, both)))


def run(decisions: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Run the stream to the end of its input; each trigger republishes the complete daily table."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.write(with_share(batch), RESULT, run_id=f"epoch-{epoch_id}")

    run_until_caught_up(daily_decision_counts(decisions), checkpoint, "complete", handle, "approval_rates")
    return store.read(RESULT)
