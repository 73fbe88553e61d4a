"""Segment reports: event rates, shares, group statistics, lift and relative risk.

All are single ``groupBy`` aggregations: Spark computes partial aggregates in
each task and shuffles only one row per group and task, so the shuffle size
depends on the number of segments, not on the number of applications.
Totals used as denominators come from the same grouped result (a window over
the handful of grouped rows), never from a second pass over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _named(by: Mapping[str, Column] | Sequence[str] | str) -> list[Column]:
    if isinstance(by, str):
        return [F.col(by)]
    if isinstance(by, Mapping):
        return [c.alias(n) for n, c in by.items()]
    return [F.col(b) if isinstance(b, str) else b for b in by]


def event_rate(df: DataFrame, by, flag_col: str = "default_flag") -> DataFrame:
    """total rows, defaults = sum of a 0/1 flag, and default_rate = 100 * defaults / total per group."""
    return (
        df.groupBy(*_named(by))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total"),
            F.coalesce(F.sum(F.col(flag_col)), F.lit(0)).cast("bigint").alias("defaults"),
        )
        .withColumn("default_rate", F.col("defaults") * F.lit(100.0) / F.col("total"))
    )


def share(df: DataFrame, by) -> DataFrame:
    """Rows per group and their percentage of all rows; percentages sum to 100.

    The denominator is the sum of the grouped counts, a window over the grouped
    result only.
    """
    grouped = df.groupBy(*_named(by)).agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    all_rows = F.sum("total").over(Window.partitionBy(F.lit(1)))
    return grouped.withColumn("pct", F.col("total") * F.lit(100.0) / all_rows)


def group_stats(df: DataFrame, by, value: str, prefix: str = "rate") -> DataFrame:
    """total rows, n_<prefix> non-missing values, mean_<prefix> and sd_<prefix> (sample) per group.

    ``value`` must already have NaN turned into NULL.
    """
    v = F.col(value)
    return df.groupBy(*_named(by)).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count(v).cast("bigint").alias(f"n_{prefix}"),
        F.avg(v).alias(f"mean_{prefix}"),
        F.stddev_samp(v).alias(f"sd_{prefix}"),
    )


def lift(df: DataFrame, dimensions: Mapping[str, Column], flag_col: str = "default_flag") -> DataFrame:
    """Per (dimension, segment): total, segment_rate = mean flag, lift = segment_rate / overall rate.

    All dimensions are computed in one pass: each row is expanded into one
    (dimension, segment) pair per dimension before a single aggregation.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("segment")) for name, expr in dimensions.items()]
    )
    exploded = df.select(F.explode(pairs).alias("p"), F.col(flag_col).alias("_flag")).select("p.*", "_flag")
    grouped = exploded.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"), F.sum("_flag").cast("bigint").alias("_defaults")
    )
    # The overall rate is the same in every dimension; take it from one of them.
    per_dim = Window.partitionBy("dimension")
    overall = F.sum("_defaults").over(per_dim) / F.sum("total").over(per_dim)
    return grouped.select(
        "dimension",
        "segment",
        "total",
        (F.col("_defaults") / F.col("total")).alias("segment_rate"),
        F.try_divide(F.col("_defaults") / F.col("total"), F.when(overall != 0, overall)).alias("lift"),
    )


def multi_event_rate(df: DataFrame, dimensions: Mapping[str, Column], flag_col: str = "default_flag") -> DataFrame:
    """event_rate over several segmentations at once, as (dimension, segment) rows."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("segment")) for name, expr in dimensions.items()]
    )
    exploded = df.select(F.explode(pairs).alias("p"), F.col(flag_col).alias("_flag")).select("p.*", "_flag")
    return event_rate(exploded, ["dimension", "segment"], "_flag")


def compare_rates(
    df: DataFrame, comparisons: Mapping[str, tuple[Column, Column]], value_col: str = "default_flag"
) -> DataFrame:
    """Per named comparison: rows and mean value of a segment and of its baseline, and their ratio.

    ``comparisons`` maps a name to (segment condition, baseline condition);
    rows meeting neither are ignored. Everything is one aggregation.
    """
    v = F.col(value_col)
    aggs = []
    for name, (seg, base) in comparisons.items():
        aggs += [
            F.count_if(F.coalesce(seg, F.lit(False))).alias(f"{name}__sn"),
            F.avg(F.when(seg, v)).alias(f"{name}__sr"),
            F.count_if(F.coalesce(base, F.lit(False))).alias(f"{name}__bn"),
            F.avg(F.when(base, v)).alias(f"{name}__br"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("comparison"),
                F.col(f"{name}__sn").cast("bigint").alias("segment_rows"),
                F.col(f"{name}__sr").alias("segment_rate"),
                F.col(f"{name}__bn").cast("bigint").alias("baseline_rows"),
                F.col(f"{name}__br").alias("baseline_rate"),
            )
            for name in comparisons
        ]
    )
    out = wide.select(F.inline(rows))
    return out.withColumn(
        "risk_ratio",
        F.try_divide(F.col("segment_rate"), F.when(F.col("baseline_rate") != 0, F.col("baseline_rate"))),
    )
