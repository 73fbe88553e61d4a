"""Quality and toxicity scores on made-up texts that were not learnt from."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creditlens.llm.labelled import held_out
from creditlens.llm.quality import fit_quality, quality_score
from creditlens.llm.toxicity import fit_toxicity, toxicity_score
from tests.llm.test_tokens import TEXTS

# invented words stand for ordinary and for abusive language
ORDINARY = [a + b + c for a in ("ba", "lo", "mi", "ter", "san") for b in ("ne", "ro", "vi", "dul") for c in ("", "n", "s", "ta", "mor")]
ABUSE = ["grakzog", "vrukkt", "snarghul", "kzadrim", "drogguth", "zhurkan"]


def documents(spark):
    """Good texts are sentences, poor ones symbols and repeats; toxic ones hold some abuse."""
    draw, rows = random.Random(8), []
    for i in range(1500):
        good, toxic = i % 3 > 0, i % 4 == 0
        words = [draw.choice(ORDINARY) for _ in range(draw.randrange(20, 120))]
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(ABUSE)
        if not good:
            words = [w for w in words for _ in range(3)] + ["||", "###"] * 10
        rows.append((i, " ".join(words), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    odd = spark.createDataFrame([(1, None, None), (2, 1, 1), (2, 0, 0), (None, 1, 1), (99999, 1, 1)], "doc_id long, quality int, toxic int")
    return table.select("doc_id", "text", F.lit("x").alias("label"), F.lit(1).alias("id")), table.select("doc_id", "quality", "toxic").unionAll(odd)


@pytest.mark.parametrize("label, fit, score, least", [("quality", fit_quality, quality_score, 0.97), ("toxic", fit_toxicity, toxicity_score, 0.95)])
def test_held_out_accuracy(spark, label, fit, score, least):
    texts, labels = documents(spark)
    model = fit(texts, labels)
    found = texts.withColumn("score", score(model, "text")).where(held_out("doc_id")).join(labels.where("doc_id > 2"), "doc_id").collect()
    assert len(found) > 200 and sum((r.score >= 0.5) == r[label] for r in found) / len(found) >= least
    odd = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(score(model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


@pytest.mark.parametrize("fit, score", [(fit_quality, quality_score), (fit_toxicity, toxicity_score)])
def test_without_labels(spark, fit, score):
    """Without anything to learn from every text gets the same score."""
    texts = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit(texts, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert len({r.s for r in texts.select(score(model, "text").alias("s")).collect()}) == 1
