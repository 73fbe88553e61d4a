"""A points card: default risk as the sum of one number for each attribute.

Every attribute is cut into bins. A bin's weight of evidence, the logarithm of
its odds of default against those of all applications, replaces the raw value; a
logistic regression over these weights corrects for attributes that tell the same
story. Points rescale its terms, so that adding them up gives the score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import clean_text, nan_to_null
from creditlens.operators.model import fit_linear
from creditlens.operators.ranking import cut_points

#: 600 points stand for 50 good loans to one default; 20 more double these odds.
BASE_POINTS, BASE_ODDS, DOUBLING = 600, 50, 20
MOST_BINS = 10
CARD = "attribute string, bin int, lower double, upper double, category string, n bigint, defaults bigint, points int"


class Bins(NamedTuple):
    """Bin 0 takes missing and unlisted values; the others follow the bounds or the categories."""

    attribute: str
    bounds: list[float]
    categories: list[str]

    def __len__(self) -> int:
        return 1 + (len(self.categories) or len(self.bounds) + 1)

    def bin(self) -> Column:
        if self.categories:
            listed = F.array(*map(F.lit, self.categories))
            return F.coalesce(F.array_position(listed, clean_text(self.attribute)), F.lit(0)).cast("int")
        value = nan_to_null(F.col(self.attribute).cast("double"))
        passed = sum((F.when(value >= bound, 1).otherwise(0) for bound in self.bounds), F.lit(1))
        return F.when(value.isNull(), 0).otherwise(passed)

    def limits(self, i: int) -> tuple[float | None, float | None, str | None]:
        if i == 0:
            return None, None, None
        if self.categories:
            return None, None, self.categories[i - 1]
        edges = [None, *self.bounds, None]
        return edges[i - 1], edges[i], None


def attribute_bins(rows: DataFrame) -> list[Bins]:
    """Categories as documented; numbers cut where about a tenth of the rows lie between two bounds."""
    numeric = [a for a in S.ATTRIBUTE_FEATURES if a not in S.CATEGORY_DOMAINS]
    values = {a: nan_to_null(F.col(a).cast("double")) for a in numeric}
    long = rows.select(F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in values.items()])))
    cuts = {r.attribute: r.cuts for r in cut_points(long, "attribute", "value", MOST_BINS).collect()}  # at most nine for each attribute
    least = rows.agg(*[F.min(v).alias(a) for a, v in values.items()]).first()
    # a bound at the least value would leave the first bin empty
    return [Bins(a, [c for c in cuts.get(a, []) if c > least[a]], S.CATEGORY_DOMAINS.get(a, [])) for a in S.ATTRIBUTE_FEATURES]


def evidence(n: int, defaults: int, all_n: int, all_defaults: int) -> float:
    """Logarithm of a bin's odds of default over those of all rows, drawn towards 0 where the bin is small."""
    overall = (all_defaults + 0.5) / (all_n + 1)
    share = (defaults + 10 * overall) / (n + 10)
    return math.log(share / (1 - share)) - math.log(overall / (1 - overall))


def build(train: DataFrame) -> DataFrame:
    """The card, one row per attribute and bin, from rows with the raw attributes and a ``label`` of 0 or 1.

    Without rows of both classes there is nothing to tell apart, and all bins of an
    attribute give the same points.
    """
    spark = train.sparkSession
    bins = attribute_bins(train)
    binned = train.select(F.col("label").cast("double").alias("label"), *[b.bin().alias(b.attribute) for b in bins])
    long = binned.select("label", F.inline(F.array(*[F.struct(F.lit(b.attribute).alias("attribute"), F.col(b.attribute).alias("bin")) for b in bins])))
    counted = long.groupBy("attribute", "bin").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("defaults"))
    found = {(r.attribute, r.bin): (r.n, r.defaults) for r in counted.collect()}  # at most eleven bins for each attribute
    counts = {b.attribute: [found.get((b.attribute, i), (0, 0)) for i in range(len(b))] for b in bins}
    n, defaults = (sum(column) for column in zip(*counts[bins[0].attribute]))
    weights = {a: [evidence(*c, n, defaults) for c in rows] for a, rows in counts.items()}
    features = F.array(*[F.array(*map(F.lit, weights[b.attribute]))[F.col(b.attribute)] for b in bins])
    model = fit_linear(binned.select(features.alias("features"), "label"), len(bins))
    factor = DOUBLING / math.log(2)
    start = (BASE_POINTS - factor * (math.log(BASE_ODDS) + model.intercept)) / len(bins)
    card = [
        (b.attribute, i, *b.limits(i), *counts[b.attribute][i], round(start - factor * c * weights[b.attribute][i]))
        for b, c in zip(bins, model.coefficients) for i in range(len(b))
    ]
    return spark.createDataFrame(card, CARD)


def score(rows: DataFrame, card: DataFrame) -> DataFrame:
    """Adds ``points``, the application's score: the sum of its bins' points, more for less risk."""
    entries: dict[str, list] = {}
    for r in card.orderBy("attribute", "bin").collect():  # a card has some hundred rows
        entries.setdefault(r.attribute, []).append(r)
    total = F.lit(0)
    for attribute, listed in entries.items():
        bins = Bins(attribute, [r.lower for r in listed if r.lower is not None], [r.category for r in listed if r.category is not None])
        total = total + F.array(*[F.lit(r.points) for r in listed])[bins.bin()]
    return rows.withColumn("points", total)
