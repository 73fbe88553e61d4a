"""Table profiles: descriptive statistics, missing values, distinct values, duplicates.

Each profile is one aggregation over the whole input (partial aggregates per
task, one small merge), reshaped from one wide row into one row per column
with ``inline`` over an array of structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions import is_missing, nan_to_null

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: n (non-missing), mean, sd (sample), min_num, max_num for numbers, min_text, max_text for text.

    NaN counts as missing. Text extremes use binary (code point) order.
    """
    types = _types(df)
    cols = list(cols or df.columns)
    aggs, rows = [], []
    for i, c in enumerate(cols):
        t = types[c]
        if isinstance(t, _NUMERIC):
            x = nan_to_null(F.col(c).cast("double"))
            aggs += [
                F.count(x).alias(f"n{i}"),
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"min{i}"),
                F.max(x).alias(f"max{i}"),
            ]
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"sd{i}").alias("sd"),
                    F.col(f"min{i}").alias("min_num"),
                    F.col(f"max{i}").alias("max_num"),
                    F.lit(None).cast("string").alias("min_text"),
                    F.lit(None).cast("string").alias("max_text"),
                )
            )
        else:
            x = F.col(c).cast("string")
            aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("n"),
                    F.lit(None).cast("double").alias("mean"),
                    F.lit(None).cast("double").alias("sd"),
                    F.lit(None).cast("double").alias("min_num"),
                    F.lit(None).cast("double").alias("max_num"),
                    F.col(f"min{i}").alias("min_text"),
                    F.col(f"max{i}").alias("max_text"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def missing(df: DataFrame, cols: Sequence[str] | None = None, nan: bool = True, with_rows: bool = False) -> DataFrame:
    """Per column: n_missing (NULL, or also NaN in floating columns when ``nan``) and pct of all rows.

    ``with_rows`` adds n_rows, the row count, from the same aggregation.
    """
    types = _types(df)
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        test = is_missing(c, types[c]) if nan else F.col(c).isNull()
        aggs.append(F.count_if(test).alias(f"m{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").cast("bigint").alias("n_missing"),
                F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("_rows")).alias("pct"),
                F.col("_rows").cast("bigint").alias("n_rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = df.agg(*aggs).select(F.inline(rows))
    return out if with_rows else out.drop("n_rows")


def long_format(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), value_type: str = "string") -> DataFrame:
    """Rows of (ids..., column_name, value) for each listed column, NULL values kept."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    )
    return df.select(*ids, F.inline(pairs))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every distinct raw (column_name, value), NULL included, with its row count."""
    return long_format(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def duplicates(df: DataFrame, key: str, time_col: str, compare_cols: Sequence[str]) -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, first and last time, changed columns.

    A column changed when its rows are not all equal (NULL equal to NULL, NaN
    equal to NaN): some but not all NULL, or differing minimum and maximum.
    Versions compare whole rows with the same equality.

    Repeated keys are found first from the key column alone (a shuffle of ids,
    combined map-side); only their rows take part in the whole-row comparison,
    and that aggregation reuses the join's partitioning on the key.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key)
    df = df.join(repeated, key, "left_semi")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("n_versions"),
        F.min(time_col).alias("first_received"),
        F.max(time_col).alias("last_received"),
    ]
    for i, c in enumerate(compare_cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    g = df.groupBy(key).agg(*aggs).filter(F.col("n_rows") > 1)
    changed = []
    position = {c: i for i, c in enumerate(compare_cols)}
    for c in sorted(compare_cols):
        j = position[c]
        some_null = (F.col(f"_n{j}") > 0) & (F.col(f"_n{j}") < F.col("n_rows"))
        differ = F.coalesce(F.col(f"_lo{j}") != F.col(f"_hi{j}"), F.lit(False))
        changed.append(F.when(some_null | differ, F.lit(c)))
    return g.select(
        key,
        F.col("n_rows").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        "first_received",
        "last_received",
        F.array_compact(F.array(*changed)).alias("changed_columns"),
    )


def approx_distinct(df: DataFrame, measures: dict[str, Sequence[str]], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of column combinations (NULL equal to NULL), one row per measure.

    Each combination is counted as a struct with a mark for every NULL field:
    the hash passes over NULLs, and without the marks (1, NULL) and (NULL, 1)
    would count as one.
    """
    aggs = [
        F.approx_count_distinct(F.struct(*[x for c in cols for x in (F.col(c), F.isnull(c))]) if len(cols) > 1 else F.col(cols[0]), rsd).alias(
            f"d{i}"
        )
        for i, cols in enumerate(measures.values())
    ]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"))
            for i, name in enumerate(measures)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna quantiles per column (NaN as NULL) with exact non-NULL counts.

    ``percentile_approx`` keeps a fixed-size sketch per task, so memory does not
    grow with the data. Columns without values give no rows.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, ps, accuracy).alias(f"q{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.arrays_zip(ps.alias("q"), F.col(f"q{i}").alias("value")).alias("qs"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = df.agg(*aggs).select(F.inline(rows)).filter(F.col("n") > 0)
    return out.select("column_name", F.inline("qs"), "n").select(
        "column_name", F.col("q").cast("double"), "n", F.col("value").cast("double")
    )
