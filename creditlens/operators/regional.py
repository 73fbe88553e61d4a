"""Regional enrichment: attach the economic figures known at each application date.

This is an as-of join. The candidates of an application depend only on its
(region, application date), so the lookup is solved once per distinct
(region, date) pair and then joined back by equality. The lookup holds only
regions that have published figures, so it has at most as many rows as there are
such regions times calendar days, however many applications there are; that bound
is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import clean_text, utc_date

FIGURES = ["unemployment_rate", "cost_of_living_index", "median_household_income"]


def as_of_indicators(keys: DataFrame, indicators: DataFrame) -> DataFrame:
    """For distinct (region_code, application_date) keys, the indicator row in force at the end of that day.

    Candidates: same region (trimmed, upper-cased), published before the next
    midnight. Chosen: greatest period, then published_at, then
    unemployment_rate (NULL lowest).
    """
    day = utc_date("published_at", indicators.schema["published_at"].dataType)
    figures = F.struct(F.col("period").alias("indicator_period"), "published_at", *FIGURES)
    published = indicators.select(clean_text("region_code").alias("region_code"), day.alias("application_date"), figures.alias("known"))
    published = published.groupBy("region_code", "application_date").agg(F.max("known").alias("known"))
    asked = keys.select("region_code", "application_date", F.lit(True).alias("asked"))
    # at most one row per region and day of either kind; the best one so far is carried forward
    days = published.join(asked, ["region_code", "application_date"], "full")
    so_far = Window.partitionBy("region_code").orderBy("application_date").rowsBetween(Window.unboundedPreceding, 0)
    best = days.withColumn("known", F.max("known").over(so_far)).where("asked and known is not null")
    return best.select("region_code", "application_date", "known.indicator_period", *[f"known.{c}" for c in FIGURES])


def enrich(apps: DataFrame, indicators: DataFrame, region: Column, key_source: DataFrame | None = None) -> DataFrame:
    """Apps with region_code (normalised) and indicator_period plus the three figures; none dropped.

    ``key_source`` may supply the (region, date) pairs from a cheaper superset
    of ``apps`` (such as the delivered table before picking current rows);
    extra pairs only add unused lookup rows.
    """
    a = apps.withColumn("region_code", region)
    src = a if key_source is None else key_source.withColumn("region_code", region)
    keys = src.select("region_code", "application_date").filter(F.col("region_code").isNotNull()).distinct()
    lookup = as_of_indicators(keys, indicators)
    return a.join(F.broadcast(lookup), ["region_code", "application_date"], "left")
