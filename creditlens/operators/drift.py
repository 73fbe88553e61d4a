"""How far later groups of rows have moved from a baseline, attribute by attribute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.ranking import cut_points

BASELINE = "baseline"
LEAST_SHARE = 0.0001


def distribution_shift(rows: DataFrame, numbers: Mapping[str, Column], texts: Mapping[str, Column]) -> DataFrame:
    """(period, attribute, n, drift) of every ``period`` but the baseline: sum of (q - b) * ln(q / b) over groups.

    Numbers are grouped by the baseline's tenths, texts by value; NULL is a
    group of its own. b and q are a group's shares of the baseline and of the
    period, 0.0001 at least. ``drift`` is NULL without a baseline. Apart from
    the grouped counts, the only thing gathered is nine cut points a number.
    """
    values = [F.struct(F.lit(a).alias("attribute"), value.cast("double").alias("value")) for a, value in numbers.items()]
    cuts = cut_points(rows.where(F.col("period") == BASELINE).select(F.inline(F.array(*values))), "attribute", "value")
    known = {r.attribute: r.cuts for r in cuts.collect()}

    def tenth(attribute: str, value: Column) -> Column:
        below = [F.when(value > F.lit(cut), 1).otherwise(0) for cut in known.get(attribute, [])]
        return F.when(value.isNotNull(), sum(below, F.lit(0)).cast("string"))

    groups = {a: tenth(a, value) for a, value in numbers.items()} | dict(texts)
    # a leading sign keeps missing values apart from every text
    cases = [F.struct(F.lit(a).alias("attribute"), F.coalesce(F.concat(F.lit("="), g), F.lit("")).alias("group")) for a, g in groups.items()]
    counts = rows.select("period", F.inline(F.array(*cases))).groupBy("period", "attribute", "group").agg(F.count(F.lit(1)).alias("rows"))
    # from here on there is one row for each group
    counts = counts.withColumn("n", F.sum("rows").over(Window.partitionBy("period", "attribute"))).withColumn("share", F.col("rows") / F.col("n"))
    base = counts.where(F.col("period") == BASELINE).select("attribute", "group", F.col("share").alias("b"), F.lit(None).cast("double").alias("q"))
    later = counts.where(F.col("period") != BASELINE)
    expected = later.select("period", "attribute", "n").distinct().join(base, "attribute").select("period", "attribute", "n", "group", "b", "q")
    found = later.select("period", "attribute", "n", "group", F.lit(None).cast("double").alias("b"), F.col("share").alias("q"))
    both = expected.unionByName(found).groupBy("period", "attribute", "n", "group").agg(F.max("b").alias("b"), F.max("q").alias("q"))
    b, q = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("b", "q"))
    out = both.groupBy("period", "attribute", "n").agg(F.sum((q - b) * F.log(q / b)).alias("drift"), F.count("b").alias("based"))
    return out.select("period", "attribute", F.col("n").cast("bigint"), F.when(F.col("based") > 0, F.col("drift")).alias("drift"))
