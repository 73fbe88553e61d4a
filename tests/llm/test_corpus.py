"""The whole way from documents to packed windows on a small corpus, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "the harbour town keeps its old boats under a long wooden roof while people walk home along the river and talk about bread".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up documents: ordinary ones, junk, a near copy, a benchmark passage, a repeated address, and odd rows."""
    draw, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    text = lambda n=120: " ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + "."
    junk = lambda: "".join(draw.choice("$#%&*0123456789 |") for _ in range(400))
    item = " ".join(draw.sample(WORDS, 15))
    rows = [(i, text() if i % 4 else junk()) for i in range(400)]
    rows += [(1000, long := text()), (1001, long + " again"), (1002, f"{text()} {item} {text()}"), (1003, text() + " Write to joe@example.org."), (1004, None), (1005, ""), (None, text()), (1006, text(30_000))]
    spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables, tmp_path):
    docs = before = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs
        if name != "windows":
            assert docs.columns == before.columns
    ids = {name: {r.doc_id for r in d.select("doc_id").collect()} for name, d in seen.items()}
    ordinary = {i for i in range(400) if i % 4}
    assert len(ordinary - ids["quality"]) < 5 and not {i for i in range(0, 400, 4)} & ids["quality"]
    assert 1000 in ids["near-copies"] and 1001 not in ids["near-copies"] and ids["quality"] - ids["near-copies"] == {1001}
    texts = {r.doc_id: r for r in seen["personal data"].collect()}
    assert texts[1003].text.endswith("Write to <email>.") and texts[1003].n_chars == len(texts[1003].text)
    assert len(texts[1002].text.split()) == 240 and ids["windows"] == set(texts)
    assert {r["sum(length)"] for r in seen["windows"].groupBy("sequence_id").sum("length").collect()} and seen["windows"].where("offset + length > 2048").count() == 0


def test_no_documents(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
