"""Select the current version of each keyed record.

Application records are re-delivered (exact copies) and corrected (a later
``received_at`` with changed values). The current application is the row with
the latest ``received_at`` per ``application_id``.

Plan: one hash shuffle on the key followed by a per-key sort inside each task.
The row without a predecessor is kept; asking for ``row_number() = 1`` instead
would make Spark sort the whole input before the shuffle too, to drop the few
repeats early. No key holds many rows (a key has at most a handful of
versions), so the window never gathers an unbounded group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the first row in descending ``order``.

    ``order`` items are column names (taken descending) or explicit sort
    columns. Rows tied on the key and the whole order are interchangeable.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sort_cols = [F.col(o).desc() if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*sort_cols)
    return df.withColumn("_newer", F.lag(F.lit(1)).over(w)).filter(F.col("_newer").isNull()).drop("_newer")


def current_applications(applications: DataFrame) -> DataFrame:
    """Per application_id, the row with the latest received_at."""
    return latest_per_key(applications, "application_id", ["received_at"])
