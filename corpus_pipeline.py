"""Turns raw documents into packed training windows.

Poor texts go, one document of each group of near-copies stays, benchmark
passages are cut out, personal data is masked, and the rest is packed. Each
stage takes (spark, docs, tables_dir) and works on what the one before it kept;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import remove_passages
from creditlens.llm.jobs import QUALITY_FROM, tokenizer_file
from creditlens.llm.near_copies import near_copies
from creditlens.llm.personal_data import fit_personal_data, masked_text
from creditlens.llm.quality import fit_quality, quality_score
from creditlens.llm.windows import pack_documents
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import read_table


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, the character count brought up to date."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, "text") >= QUALITY_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 0.8 or more of its 5-word shingles.

    Of rows with the same id and text one stays too. A row without words or an id has no copies.
    """
    with Scratch(spark, "one-copy") as scratch:
        found = near_copies(docs, scratch, percent=80).where("not kept")
        copies = scratch.result(found.groupBy(F.col("doc_id").alias("copy_id")).agg(F.collect_set("text_hash").alias("hashes")))
    # dealt out by id alone, the texts move once for both steps
    same = (docs["doc_id"] == copies["copy_id"]) & F.array_contains("hashes", F.xxhash64(docs["text"]))
    return docs.join(copies.hint("merge"), same, "left_anti").dropDuplicates(["doc_id", "text"])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; documents that mostly consist of them go."""
    with Scratch(spark, "benchmark") as scratch:
        cut = remove_passages(docs, read_table(spark, tables_dir, "benchmark"), scratch)
        return scratch.result(_measured(cut, docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _measured(docs.withColumn("text", masked_text(fit_personal_data(docs), "text")), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in windows of 2,048, a row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good_text),
    ("near-copies", keep_one_copy),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("windows", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    with Scratch(spark, "corpus") as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        return scratch.result(STAGES[-1][1](spark, docs, tables_dir))
