"""Exact ranks without a global sort: prefix sums over range buckets.

Exact quantiles and the exact area under the ROC curve both need, for every
distinct value, how many rows lie below it. A window ordered over the whole
input would run in a single task. Instead:

1. aggregate to one row per (part, distinct value) (map-side combined);
2. range-partition those rows into a bounded number of buckets;
3. prefix-sum inside each bucket (a window partitioned by bucket);
4. prefix-sum the per-bucket totals (at most ``buckets`` rows per part) and
   broadcast them back as offsets.

Every task handles one bucket of distinct values; the only broadcast is the
bucket-offset table, whose size is bounded by the bucket count times the
number of parts.

Range bounds are sampled, and a sample can differ between two executions of
the same shuffle, so the bucketed counts are written once and both the
within-bucket sums and the bucket totals read that single copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.tables import stage


def prefix_sums(
    counts: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the same part with a smaller ``order_col``.

    ``counts`` must hold at most one row per (part, order value). ``buckets``
    fixes the number of range buckets; by default the session's shuffle
    partition count is used, adjusted by adaptive execution.
    """
    part_cols = list(part_cols)
    order = [*[F.col(c) for c in part_cols], F.col(order_col)]
    # Without an explicit count, adaptive execution may merge neighbouring range
    # partitions; a merged partition is still one contiguous range, so the
    # partition index stays a valid, ordered bucket number.
    ranged = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    bucketed = stage(ranged.withColumn("_bucket", F.spark_partition_id()), "range_buckets")
    within = Window.partitionBy("_bucket", *part_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = bucketed.select(
        "*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_{c}_in") for c in sum_cols]
    )
    totals = bucketed.groupBy("_bucket", *part_cols).agg(*[F.sum(c).alias(f"_{c}_tot") for c in sum_cols])
    by_part = Window.partitionBy(*part_cols) if part_cols else Window.partitionBy(F.lit(1))
    earlier = by_part.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *part_cols,
        *[F.coalesce(F.sum(f"_{c}_tot").over(earlier), F.lit(0)).alias(f"_{c}_off") for c in sum_cols],
    )
    joined = ranged.join(F.broadcast(offsets), on=["_bucket", *part_cols], how="inner")
    return joined.select(
        *counts.columns,
        *[(F.col(f"_{c}_off") + F.col(f"_{c}_in")).alias(f"{c}_before") for c in sum_cols],
    )


def exact_quantiles(
    long_values: DataFrame,
    part_col: str,
    value_col: str,
    probabilities: Sequence[float],
    buckets: int | None = None,
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, per part.

    ``long_values`` holds (part, value) rows; NULL values are ignored. For n
    values in ascending order x_1..x_n, the q-quantile is
    ``x_lo + (h - lo) * (x_hi - x_lo)`` with ``h = 1 + q * (n - 1)``,
    ``lo = floor(h)``, ``hi = ceil(h)`` (so the median of 1, 2, 3, 10 is 2.5).
    Returns (part, q, n, value).
    """
    v = long_values.filter(F.col(value_col).isNotNull())
    counts = v.groupBy(part_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sums(counts, [part_col], value_col, ["cnt"], buckets)
    # Each distinct value covers ranks cnt_before + 1 .. cnt_before + cnt.
    sizes = ranked.groupBy(part_col).agg(F.sum("cnt").alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    targets = sizes.select(part_col, "n", F.explode(qs).alias("q")).select(
        part_col,
        "n",
        "q",
        (F.lit(1.0) + F.col("q") * (F.col("n") - 1)).alias("h"),
    ).select(
        part_col,
        "n",
        "q",
        "h",
        F.floor("h").cast("long").alias("lo"),
        F.ceil("h").cast("long").alias("hi"),
    )
    # One pass finds both order statistics of every target, and one task's finds are
    # combined before the shuffle. The targets are few: one row per (part, q).
    rank_is_here = lambda rank: (F.col(rank) > F.col("cnt_before")) & (F.col(rank) <= F.col("cnt_before") + F.col("cnt"))
    met = ranked.join(F.broadcast(targets), part_col).where(rank_is_here("lo") | rank_is_here("hi"))
    found = met.groupBy(part_col, "q", "n", "h", "lo").agg(
        F.max(F.when(rank_is_here("lo"), F.col(value_col))).alias("x_lo"), F.max(F.when(rank_is_here("hi"), F.col(value_col))).alias("x_hi")
    )
    return found.select(
        part_col,
        "q",
        F.col("n").cast("bigint").alias("n"),
        (F.col("x_lo") + (F.col("h") - F.col("lo")) * (F.col("x_hi") - F.col("x_lo"))).alias("value"),
    )


def exact_auc(
    df: DataFrame, score: str | Column, label: str | Column, buckets: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """(n_pos, n_neg, auc) of all rows, or of each group: P(score of a positive > score of a negative), ties one half.

    Exact (no binning). ``auc`` is NULL when either class is empty. The columns
    in ``by`` name the groups and are never NULL.
    """
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    per_score = df.select(*by, s.alias("_s"), y.alias("_y")).groupBy(*by, "_s").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    ranked = prefix_sums(per_score, by, "_s", ["neg"], buckets)
    wins = ranked.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))).alias("_wins"),
    )
    return wins.select(
        *by,
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
    )


def cut_points(long_values: DataFrame, part_col: str, value_col: str, parts: int = 10) -> DataFrame:
    """(part, cuts): the smallest values with at least 1/parts, 2/parts, ... of a part's values at or below them, each once.

    NULL values are ignored; a part without any value has no row.
    """
    counts = long_values.where(F.col(value_col).isNotNull()).groupBy(part_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sums(counts, [part_col], value_col, ["cnt"])
    sizes = F.broadcast(ranked.groupBy(part_col).agg(F.sum("cnt").alias("_n")))  # one row a part
    up_to = (F.col("cnt_before") + F.col("cnt")) * parts
    # the first shares that this value reaches and the value before it does not
    reached = F.least(F.floor(up_to / F.col("_n")), F.lit(parts - 1)) > F.floor(F.col("cnt_before") * parts / F.col("_n"))
    return ranked.join(sizes, part_col).where(reached).groupBy(part_col).agg(F.sort_array(F.collect_list(value_col)).alias("cuts"))
