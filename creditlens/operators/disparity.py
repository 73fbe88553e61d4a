"""One-way analysis of variance of several outcomes between groups, in one grouped pass."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _log_beta(a: float, b: float) -> float:
    """log B(a, b); for large a the difference of two log-gammas, which would lose its digits, is taken by their series."""
    if a < b:
        a, b = b, a
    if a < 1000:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.lgamma(b) - ((a + b - 0.5) * math.log1p(b / a) + b * math.log(a) - b + (1 / (a + b) - 1 / a) / 12)


def _fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function, evaluated from the front."""
    tiny = 1e-300
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or tiny)
    value = d
    for m in range(1, 1_000_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + term * d or tiny)
            c = 1 + term / c or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return value


def f_tail(f: float, df_between: float, df_within: float) -> float:
    """Probability of an F at least ``f`` under equal means."""
    if f <= 0:
        return 1.0
    df_within = min(df_within, 1e9)  # more rows change the probability by less than 1e-8 and cost digits
    a, b, ratio = df_within / 2, df_between / 2, df_between * f / df_within
    if math.isinf(ratio):
        return 0.0
    x = 1 / (1 + ratio)
    front = math.exp(-a * math.log1p(ratio) + b * (math.log(ratio) - math.log1p(ratio)) - _log_beta(a, b))
    if x < (a + 1) / (a + b + 2):
        return front * _fraction(a, b, x) / a
    return 1 - front * _fraction(b, a, ratio / (1 + ratio)) / b


def variance_between_groups(df: DataFrame, outcomes: Mapping[str, Column], attributes: Mapping[str, Column]) -> DataFrame:
    """Per (outcome, attribute): n, degrees of freedom, F, eta squared and the probability of such an F.

    Rows whose outcome or group is NULL are left out of a test. Each group is
    reduced to its size, mean and squares around the mean, so the only shuffle
    carries one row per group and task.
    """
    cases = [
        F.struct(F.lit(o).alias("outcome"), F.lit(a).alias("attribute"), group.cast("string").alias("segment"), value.cast("double").alias("value"))
        for o, value in outcomes.items() for a, group in attributes.items()
    ]
    long_df = df.select(F.inline(F.array(*cases))).where("value is not null and segment is not null")
    groups = long_df.groupBy("outcome", "attribute", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count(F.lit(1))).alias("within")
    )
    tests = df.sparkSession.createDataFrame([(o, a) for o in outcomes for a in attributes], "outcome string, attribute string")
    # the rest works on one row per test and group
    sums = groups.groupBy("outcome", "attribute").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("segments"), F.sum("within").alias("within"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand")
    )
    between = groups.drop("within").withColumnRenamed("n", "size").join(sums.select("outcome", "attribute", "grand"), ["outcome", "attribute"])
    between = between.groupBy("outcome", "attribute").agg(F.sum(F.col("size") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("between"))
    out = F.broadcast(tests).join(sums.join(between, ["outcome", "attribute"]), ["outcome", "attribute"], "left")
    out = out.select(
        "outcome", "attribute", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), (F.coalesce("segments", F.lit(0)) - 1).cast("bigint").alias("df_between"),
        (F.coalesce("n", F.lit(0)) - F.coalesce("segments", F.lit(0))).cast("bigint").alias("df_within"), "between", "within",
    )

    defined = (F.col("df_between") >= 1) & (F.col("df_within") >= 1) & (F.col("within") > 0)
    out = out.withColumn("f_value", F.when(defined, (F.col("between") / F.col("df_between")) / (F.col("within") / F.col("df_within"))))
    out = out.withColumn("eta_squared", F.when(defined, F.col("between") / (F.col("between") + F.col("within"))))
    rows = out.select("outcome", "attribute", "n", "df_between", "df_within", "f_value", "eta_squared").collect()  # one row per test
    rows = [(*r, None if r.f_value is None else f_tail(r.f_value, r.df_between, r.df_within)) for r in rows]
    return df.sparkSession.createDataFrame(
        rows, "outcome string, attribute string, n bigint, df_between bigint, df_within bigint, f_value double, eta_squared double, p_value double"
    )
