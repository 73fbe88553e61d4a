"""The operators applied to a folder of tables; each job takes ``(spark, tables_dir)``.

Tables are Parquet datasets: ``documents`` (doc_id, text), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding). Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import find_passages
from creditlens.llm.fingerprints import compared_prints, near_prints, print_text
from creditlens.llm.labelled import held_out
from creditlens.llm.merkle import folded, merkle_proofs, row_digest, siblings_digest
from creditlens.llm.near_copies import near_copies
from creditlens.llm.personal_data import KINDS, fit_personal_data, personal_spans
from creditlens.llm.pseudo_likelihood import fit_language_model, score_documents
from creditlens.llm.quality import fit_quality, quality_score
from creditlens.llm.range_join import range_join
from creditlens.llm.token_files import read_token_files, write_token_files
from creditlens.llm.toxicity import fit_toxicity, toxicity_score
from creditlens.llm.url_rules import judge_urls
from creditlens.llm.whitening import whiten
from creditlens.llm.windows import pack_documents
from creditlens.sources.scratch import Scratch
from creditlens.sources.tables import read_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

QUALITY_FROM, TOXIC_FROM = 0.3, 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, and the one of each group to keep."""
    with Scratch(spark, "near-copies") as scratch:
        return scratch.result(near_copies(read_table(spark, tables_dir, "documents"), scratch))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are, given their surroundings, in this corpus."""
    documents = read_table(spark, tables_dir, "documents")
    with Scratch(spark, "likelihood") as scratch:
        return score_documents(documents, fit_language_model(documents, scratch))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as bit-packed token files and lists what the files hold."""
    with Scratch(spark, "token-files") as scratch:
        folder = scratch.path("files")
        documents = read_table(spark, tables_dir, "documents")
        files = scratch.keep(write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json")), "list")
        return scratch.result(read_token_files(files, folder))


def _scored(documents: DataFrame, score: Column, least: float) -> DataFrame:
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from its statistics."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_quality(documents, read_table(spark, tables_dir, "labels"))
    return _scored(documents, quality_score(model, "text"), QUALITY_FROM)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document from compression lengths."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels"))
    return _scored(documents, toxicity_score(model, "text"), TOXIC_FROM)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", personal_spans(fit_personal_data(documents), "text").alias("found"))
    base = F.filter("found", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    with Scratch(spark, "benchmark-overlap") as scratch:
        found = find_passages(documents, read_table(spark, tables_dir, "benchmark"), scratch, keep_text=False)
        hit = F.coalesce(F.aggregate("hits", F.lit(0).cast("long"), lambda a, h: a + h["end"] - h["start"]), F.lit(0).cast("long"))
        items = F.coalesce("items", F.array().cast("array<long>"))
        return scratch.result(found.select(
            "document.doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        ))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into training windows of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of cosine 0.9 or more, and the groups they form."""
    with Scratch(spark, "embeddings") as scratch:
        return scratch.result(range_join(read_table(spark, tables_dir, "embeddings"), scratch))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four main components of all, scaled to unit variance."""
    with Scratch(spark, "whitening") as scratch:
        return scratch.result(whiten(read_table(spark, tables_dir, "embeddings"), scratch))


LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it exposes a changed text.

    Every second document is checked as if its line breaks had been lost.
    """
    documents = read_table(spark, tables_dir, "documents").select(*LEAF_COLUMNS)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    documents = documents.withColumn("one_line", F.replace("text", F.lit("\n"), F.lit("")))
    documents = documents.withColumn("changed", F.when(chosen, row_digest([*LEAF_COLUMNS[:-1], "one_line"])))
    with Scratch(spark, "manifest") as scratch:
        proofs = merkle_proofs(documents, scratch, LEAF_COLUMNS, "source", "doc_id", keep=["changed"])
        proofs = proofs.withColumn("folded_root", folded(F.coalesce("kept.changed", "leaf"), F.col("path")))
        return scratch.result(proofs.select(
            F.col("id").cast("long").alias("doc_id"), "leaf", folded(F.col("leaf"), F.slice("path", F.lit(1), F.col("height"))).alias("subroot"), "root",
            siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
        ))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, how it answers to an edit, and for every 50th id how many documents have a near one."""
    with Scratch(spark, "fingerprints") as scratch:
        found = scratch.keep(compared_prints(read_table(spark, tables_dir, "documents"), scratch), "found")
        near = near_prints(found.where("id % 50 = 0"), found)
        counts = found.where("id % 50 = 0").select("id", "print").distinct().join(near, "print", "left").select("id", "print", F.coalesce("n_near", F.lit(0)).alias("n_near"))
        return scratch.result(found.join(counts, ["id", "print"], "left").select(
            F.col("id").alias("doc_id"), "n_chars", "edited_sha256", print_text(F.col("print")).alias("fingerprint"), print_text(F.col("edited_print")).alias("edited_fingerprint"),
            "near_edited", "near_next", F.col("n_near").cast("long").alias("n_near"),
        ))
