"""Labelled documents to learn from, and the rows held out to measure by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """One document in five, by the CRC-32 of its id as text; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, label) of at most ``most`` labelled documents that are not held out.

    Ids are taken in the order of their hash, so the sample is the same
    whatever the files look like. Null labels don't count; an id whose label
    rows disagree is left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(id_column)).groupBy(id_column)
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = known.select(F.col(id_column).alias("id"), "label").orderBy(F.xxhash64("id"), "id").limit(most)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", F.col("label").cast("int").alias("label"))
