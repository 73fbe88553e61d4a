"""Groups of near-copies equal those found by comparing every pair."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from creditlens.llm.near_copies import near_copies
from creditlens.sources.scratch import Scratch
from tests.llm import plain


def edited_texts() -> list[tuple[int, str]]:
    """Copies of three made-up texts with a few words changed, and two chains that drift away step by step."""
    draw, rows = random.Random(5), []
    for group in range(5):
        base = [f"w{draw.randrange(5000)}" for _ in range(120)]
        for _ in range(40):
            words = base if group % 2 else list(base)
            for _ in range(1 if group % 2 else draw.randrange(4)):
                words[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
            rows.append((len(rows) * 7 % 1009, "  ".join(words)))
    return rows


ODD = [(None, "a b c"), (None, None), (2000, None), (2001, ""), (2002, "one Two"), (2003, "ONE\ttwo"), (2003, "ONE\ttwo"), (2004, "é É"), (2005, "É É"), (2006, "one " * 50_000)]


@pytest.mark.parametrize("block", [4, 256])
def test_equals_all_pairs(spark, block):
    """Small blocks spread a group over many meetings and leave parts to join up."""
    rows = edited_texts() + ODD
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, cluster long, id long")
    with Scratch(spark, "test") as scratch:
        got = [tuple(r)[:4] for r in near_copies(documents, scratch, block=block).collect()]
    assert Counter(got) == Counter(plain.near_copies(rows))


def test_no_rows(spark):
    with Scratch(spark, "test") as scratch:
        assert near_copies(spark.createDataFrame([], "doc_id long, text string"), scratch).collect() == []
