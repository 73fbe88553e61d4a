"""Data-quality operators: z-score and IQR outliers, rule checks, capping, normalising, imputing.

Column statistics are computed by one global aggregation (a single small row
per column, so broadcasting it is bounded by the number of audited columns,
not by the data) and applied back to the rows in the same stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import nan_to_null
from creditlens.operators.profile import long_format
from creditlens.operators.ranking import exact_quantiles


def numeric_long(df: DataFrame, cols: Sequence[str], key: str = "application_id") -> DataFrame:
    """(key, column_name, value) rows with NaN turned into NULL, NULL rows kept."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols]
    )
    return df.select(key, F.inline(pairs))


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column_name: rows, n non-NULL values, mean and sample standard deviation (NaN as NULL).

    One aggregation over all columns, so an empty table has its rows too.
    """
    value = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    aggs = [f(v).alias(f"{name}{i}") for i, v in enumerate(value.values()) for name, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))]
    rows = [
        F.struct(F.lit(c).alias("column_name"), "n_rows", *[F.col(f"{name}{i}").alias(name) for name in ("n", "mean", "sd")])
        for i, c in enumerate(cols)
    ]
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs).select(F.inline(F.array(*rows)))


def zscores(df: DataFrame, cols: Sequence[str], key: str = "application_id") -> DataFrame:
    """(key, column_name, value, z) for every non-NULL value; z is NULL when sd is 0 or undefined."""
    long_df = numeric_long(df, cols, key)
    stats = column_moments(df, cols)
    z = F.try_divide(F.col("value") - F.col("mean"), F.when(F.col("sd") != 0, F.col("sd")))
    return (
        long_df.filter(F.col("value").isNotNull())
        .join(F.broadcast(stats), "column_name")
        .select(key, "column_name", "value", z.alias("z"))
    )


def zscore_outliers(df: DataFrame, cols: Sequence[str], threshold: float = 3.0, key: str = "application_id") -> DataFrame:
    """Values with abs(z) strictly above the threshold."""
    return zscores(df, cols, key).filter(F.abs("z") > F.lit(threshold))


def zscore_summary(
    df: DataFrame, cols: Sequence[str], threshold: float = 3.0, key: str = "application_id", with_rows: bool = False
) -> DataFrame:
    """Per column: mean, sd, mean -/+ threshold * sd, outlier count and percentage of all rows.

    ``with_rows`` adds n_rows, the number of rows the percentage is taken of.
    """
    long_df = numeric_long(df, cols, key)
    stats = column_moments(df, cols)
    scored = long_df.filter(F.col("value").isNotNull()).join(F.broadcast(stats), "column_name")
    z = F.try_divide(F.col("value") - F.col("mean"), F.when(F.col("sd") != 0, F.col("sd")))
    counts = scored.groupBy("column_name").agg(F.count_if(F.abs(z) > F.lit(threshold)).alias("n_outliers"))
    out = stats.join(counts, "column_name", "left")
    return out.select(
        *(["n_rows"] if with_rows else []),
        "column_name",
        "mean",
        "sd",
        (F.col("mean") - F.lit(threshold) * F.col("sd")).alias("lower"),
        (F.col("mean") + F.lit(threshold) * F.col("sd")).alias("upper"),
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
        F.try_divide(F.coalesce(F.col("n_outliers"), F.lit(0)) * F.lit(100.0), F.col("n_rows")).alias("pct"),
    )


def top_outliers(
    df: DataFrame, cols: Sequence[str], k: int = 5, threshold: float = 3.0, key: str = "application_id"
) -> DataFrame:
    """Per column the k outliers with the largest abs(z), ties by smaller key; rank 1..k.

    ``row_number() <= k`` lets Spark keep only the top k per column inside each
    task before the shuffle, so no task ever gathers all outliers of a column.
    """
    w = Window.partitionBy("column_name").orderBy(F.abs("z").desc(), F.col(key).asc())
    ranked = zscore_outliers(df, cols, threshold, key).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int"), key, "value", "z"
    )


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Per named rule: n_checked rows and violations (rows where the violation test is true)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.coalesce(test, F.lit(False))).alias(f"r{i}") for i, test in enumerate(rules.values())
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col("_rows").cast("bigint").alias("n_checked"),
                F.col(f"r{i}").cast("bigint").alias("violations"),
            )
            for i, name in enumerate(rules)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def domain_violations(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    allowed: Mapping[str, Sequence],
    columns: Sequence[str],
) -> DataFrame:
    """Per column: non-NULL values outside its inclusive range or allowed list (NaN violates), and NULLs."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        if c in ranges:
            lo, hi = ranges[c]
            bad = F.isnan(x) | (x < F.lit(lo)) | (x > F.lit(hi)) if _is_floating(df, c) else (x < F.lit(lo)) | (x > F.lit(hi))
        elif c in allowed:
            bad = ~x.isin(list(allowed[c]))
        else:
            bad = F.lit(False)
        aggs += [F.count_if(x.isNotNull() & bad).alias(f"v{i}"), F.count_if(x.isNull()).alias(f"z{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"v{i}").cast("bigint").alias("violations"),
                F.col(f"z{i}").cast("bigint").alias("n_null"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def _is_floating(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("double", "float")


def iqr_outliers(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, key: str = "application_id", buckets: int | None = None
) -> DataFrame:
    """Values strictly outside [q1 - k * IQR, q3 + k * IQR] of their column (exact interpolated quartiles)."""
    long_df = numeric_long(df, cols, key)
    q = exact_quantiles(long_df, "column_name", "value", [0.25, 0.75], buckets)
    fences = (
        q.groupBy("column_name")
        .agg(
            F.first(F.when(F.col("q") == 0.25, F.col("value")), ignorenulls=True).alias("q1"),
            F.first(F.when(F.col("q") == 0.75, F.col("value")), ignorenulls=True).alias("q3"),
        )
        .withColumn("lower", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
        .withColumn("upper", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    )
    return (
        long_df.filter(F.col("value").isNotNull())
        .join(F.broadcast(fences), "column_name")
        .filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .select(key, "column_name", "value", "q1", "q3", "lower", "upper")
    )


def cap(df: DataFrame, bounds: Mapping[str, tuple[float, float]], count_col: str = "n_capped") -> DataFrame:
    """Clamp each listed column into its inclusive bounds; NaN becomes NULL and NULL stays NULL.

    ``count_col`` counts the values of each row that were moved to a bound.
    """
    exprs, moved = [], []
    for c in df.columns:
        if c not in bounds:
            exprs.append(F.col(c))
            continue
        lo, hi = bounds[c]
        x = nan_to_null(F.col(c)) if _is_floating(df, c) else F.col(c)
        below, above = x < F.lit(lo), x > F.lit(hi)
        exprs.append(F.when(below, F.lit(lo)).when(above, F.lit(hi)).otherwise(x).cast(df.schema[c].dataType).alias(c))
        moved.append(F.when(below | above, F.lit(1)).otherwise(F.lit(0)))
    total = F.lit(0)
    for m in moved:
        total = total + m
    return df.select(*exprs, total.cast("int").alias(count_col))


def normalize_category(c: str | Column, allowed: Sequence[str]) -> Column:
    """Upper-case, drop white space, hyphens and underscores; keep only allowed values, else NULL."""
    x = F.col(c) if isinstance(c, str) else c
    squashed = F.regexp_replace(F.upper(x), r"[\s\-_]", "")
    return F.when(squashed.isin(list(allowed)), squashed)


def fill_with(df: DataFrame, fills: DataFrame, cols: Sequence[str], missing_nan: bool = True) -> DataFrame:
    """Replace missing values (NULL, and NaN for doubles when ``missing_nan``) by the one-row ``fills``.

    ``fills`` is a global aggregate (exactly one row), broadcast to every task.
    """
    one_row = fills.select(F.lit(0).alias("_fill_key"), *[F.col(c).alias(f"_fill_{c}") for c in cols])
    joined = df.withColumn("_fill_key", F.lit(0)).join(F.broadcast(one_row), "_fill_key").drop("_fill_key")
    out = []
    for c in df.columns:
        if c in cols:
            x = F.col(c)
            miss = x.isNull() | (F.isnan(x) if (missing_nan and _is_floating(df, c)) else F.lit(False))
            out.append(F.when(miss, F.col(f"_fill_{c}")).otherwise(x).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL and NaN with the mean of the column's other values."""
    means = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols])
    return fill_with(df, means, cols)


def impute_median(df: DataFrame, cols: Sequence[str], key: str = "application_id", buckets: int | None = None) -> DataFrame:
    """Fill NULL and NaN with the exact interpolated median of the column's values."""
    q = exact_quantiles(numeric_long(df, cols, key), "column_name", "value", [0.5], buckets)
    medians = q.groupBy().agg(
        *[F.first(F.when(F.col("column_name") == c, F.col("value")), ignorenulls=True).alias(c) for c in cols]
    )
    return fill_with(df, medians, cols)


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL with the most common non-NULL value; a tie goes to the smallest value.

    Value counts are one grouped aggregation; the pick per column is a
    ``max_by`` over those counts, ordered by (count, reversed value).
    """
    counts = long_format(df, cols).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("cnt").desc(), F.col("value").asc())
    best = counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    modes = best.groupBy().agg(
        *[F.first(F.when(F.col("column_name") == c, F.col("value")), ignorenulls=True).alias(c) for c in cols]
    )
    return fill_with(df, modes, cols, missing_nan=False)


def impute_constant(df: DataFrame, cols: Sequence[str], value: str = "UNKNOWN") -> DataFrame:
    """Fill NULL text with a constant label; empty text is kept."""
    return df.fillna({c: value for c in cols})
