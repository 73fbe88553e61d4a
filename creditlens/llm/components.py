"""Connected components of links between 64-bit ids, as joins and grouped minima.

Every round joins each id to the smallest id next to it (larger neighbours
first, then smaller ones), until nothing changes. A round is two aggregations
with partial sums per task and a join that adaptive execution may split, so an
id with very many links is no single task's work. Rounds are written to the
shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``edges`` (a, b) -> (id, component): the smallest id reachable, for every id in an edge.

    Direction, repeats and links of an id to itself don't matter. Rows with a
    null end are no links.
    """

    def settled(df: DataFrame) -> bool:
        """Whether every id in ``a`` has one neighbour, which is in no row's ``a``."""
        ends = df.select(F.col("a").alias("id"), F.lit(1).alias("n")).unionAll(df.select(F.col("b").alias("id"), F.lit(0).alias("n")))
        ends = ends.groupBy("id").agg(F.sum("n").alias("above"), F.min("n").alias("below"))
        return ends.where("above > 1 or (above > 0 and below = 0)").isEmpty()

    # a > b throughout
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, step = scratch.keep(now, f"{name}-0"), 0
    while not settled(now):
        both = now.select("a", "b").unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        # the larger neighbours of each id, to the smallest of its surroundings
        large = now.join(least, now.b == least.k).select("a", F.col("m").alias("b"))
        # the smaller neighbours of each id, and itself, to the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        ends = F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))
        small = large.join(low, large.a == low.k).select(F.explode(ends).alias("e"))
        step += 1
        now = scratch.keep(small.select("e.a", "e.b").where("a <> b").distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    roots = now.groupBy("b").agg(F.min("b").alias("component")).select(F.col("b").alias("id"), "component")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
