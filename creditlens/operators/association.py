"""Correlation and density operators, computed as distributed aggregates.

Pearson's r of a pair is ``regr_sxy / sqrt(regr_sxx * regr_syy)``; the
``regr_*`` aggregates skip rows where either value is NULL, which gives
pairwise-complete correlations in one pass for all pairs at once, with no rows
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import nan_to_null


def _pearson(sxy, sxx, syy):
    return F.try_divide(sxy, F.when((sxx > 0) & (syy > 0), F.sqrt(sxx * syy)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs (col_a, col_b), diagonal included: n complete pairs and r.

    r is NULL when fewer than two complete pairs exist or either side is
    constant over them; the diagonal is exactly 1 otherwise.
    """
    xs = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    aggs, rows = [], []
    for i, a in enumerate(cols):
        aggs += [F.count(xs[a]).alias(f"n_{i}_{i}"), F.regr_sxx(xs[a], xs[a]).alias(f"ss_{i}")]
    for (i, a), (j, b) in combinations(enumerate(cols), 2):
        both = xs[a].isNotNull() & xs[b].isNotNull()
        aggs += [
            F.count_if(both).alias(f"n_{i}_{j}"),
            F.regr_sxy(xs[a], xs[b]).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(xs[a], xs[b]).alias(f"sxx_{i}_{j}"),
            F.regr_syy(xs[a], xs[b]).alias(f"syy_{i}_{j}"),
        ]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when(F.col(f"ss_{i}") > 0, F.lit(1.0))
                n = F.col(f"n_{i}_{i}")
            else:
                lo, hi = min(i, j), max(i, j)
                r = _pearson(F.col(f"sxy_{lo}_{hi}"), F.col(f"sxx_{lo}_{hi}"), F.col(f"syy_{lo}_{hi}"))
                n = F.col(f"n_{lo}_{hi}")
            rows.append(
                F.struct(
                    F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("bigint").alias("n"), r.alias("r")
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def correlation_with(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Per column: n rows with the column and target present, and Pearson r with the target."""
    y = F.col(target).cast("double")
    aggs, rows = [], []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                _pearson(F.col(f"sxy{i}"), F.col(f"sxx{i}"), F.col(f"syy{i}")).alias("r"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def density_grid(df: DataFrame, x: str, y: str, x_width: float, y_width: float, names=("x_cell", "y_cell")) -> DataFrame:
    """Counts per (floor(x / x_width), floor(y / y_width)) cell; rows with a missing value are left out."""
    xv, yv = nan_to_null(F.col(x)), nan_to_null(F.col(y))
    return (
        df.select(xv.alias("_x"), yv.alias("_y"))
        .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
        .groupBy(
            F.floor(F.col("_x") / F.lit(x_width)).cast("bigint").alias(names[0]),
            F.floor(F.col("_y") / F.lit(y_width)).cast("bigint").alias(names[1]),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
