"""Benchmark passages: hits and items equal a search for every window; cutting leaves the rest as it was."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from creditlens.llm.decontamination import find_passages, remove_passages
from creditlens.sources.scratch import Scratch
from tests.llm import plain


def texts():
    """Made-up texts over few words, so that windows repeat, overlap and end within each other."""
    draw = random.Random(3)
    words = lambda n: " ".join(draw.choice(["red", "Blue", "grün", "x1", "to", "go"]) for _ in range(n))
    items = [(i, words(draw.choice([1, 3, 8, 10, 14, 30]) + 2)) for i in range(12)] + [(90, None), (91, " .. "), (None, "left without id"), (92, items_twice := words(12)), (93, items_twice)]
    rows = [(i, ", ".join([words(draw.randrange(30)), draw.choice(items)[1] or "", words(draw.randrange(9))])) for i in range(60)]
    return rows + [(100, None), (100, ""), (None, items_twice), (101, "left without id"), (102, items_twice.upper() + "!")], items


@pytest.mark.parametrize("item_words", [200_000, 30])
def test_equals_every_window(spark, item_words):
    rows, items = texts()
    documents = spark.createDataFrame([(*r, "a", 5) for r in rows], "doc_id long, text string, hits string, n_words int")
    with Scratch(spark, "test") as scratch:
        found = find_passages(documents, spark.createDataFrame(items, "item_id long, text string"), scratch, item_words=item_words).collect()
    got = Counter((r.document.doc_id, r.n_words, sum(h.end - h.start for h in r.hits or []), ",".join(sorted(map(str, r["items"] or [])))) for r in found)
    assert got == Counter((a, b, c, ",".join(d)) for a, b, c, d in plain.benchmark_overlap(rows, items))


def test_cuts_the_passage_and_keeps_the_rest(spark):
    item = "which of these seven rivers ends in the northern sea today"
    around = "ein Satz über Flüsse. {} Und noch ein längerer Satz danach, der bleibt wie er war und ist."
    rows = [(1, around.format(item)), (2, around.format("")), (3, item), (4, None), (5, "")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string")
    with Scratch(spark, "test") as scratch:
        cut = remove_passages(documents, spark.createDataFrame([(7, item)], "item_id long, text string"), scratch)
        kept = {r.doc_id: r.text for r in cut.collect()}
    assert kept == {1: around.format(""), 2: around.format(""), 4: None, 5: ""}
    assert cut.columns == ["doc_id", "items", "text"]


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    with Scratch(spark, "test") as scratch:
        one = find_passages(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none, scratch).collect()
        assert [(r.n_words, r.hits) for r in one] == [(2, None)]
        assert find_passages(spark.createDataFrame([], "doc_id long, text string"), none, scratch).collect() == []
