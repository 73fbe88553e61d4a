"""Fingerprints follow the texts' likeness, neighbours are right across tasks, and the search equals all pairs."""

from __future__ import annotations

import hashlib
import random

import pytest

from creditlens.llm.fingerprints import compared_prints, near_prints
from creditlens.sources.scratch import Scratch

MASK = 2**64 - 1


def number(words: list[int]) -> int:
    return sum((w & MASK) << (64 * i) for i, w in enumerate(words))


def compared(spark, rows, parts: int = 1):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part long, print string").repartition(parts)
    with Scratch(spark, "test") as scratch:
        return compared_prints(table, scratch).collect()


def made_up_texts() -> list[tuple]:
    draw = random.Random(4)
    text = lambda: " ".join(f"w{draw.randrange(3000)}" for _ in range(draw.randrange(150, 400)))
    rows = [(3 * i, text()) for i in range(300)]
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (1003, "é"), (1004, "one two"), (1005, rows[0][1]), (1006, "long " * 300_000)]


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_neighbours(spark, partitions):
    """One task holds all documents, or most hold a few."""
    rows = made_up_texts()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r for r in compared(spark, rows)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (name, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[name].n_chars, got[name].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    plain = [got[i] for i, _ in rows[1:290]]
    assert min(r.near_edited for r in plain) > 0.1 and sum(r.near_edited for r in plain) / len(plain) > 0.4
    assert sum(r.near_next for r in plain) / len(plain) < 0.1
    assert got[0].print == got[1005].print and got[1000].print == got[1001].print == got[1002].print == [0] * 4


@pytest.mark.parametrize("rows", [[], [(1, "a b c")], [(None, None)], [(None, "a"), (None, "a"), (5, "b"), (5, "c")]])
def test_few_rows(spark, rows):
    got = compared(spark, rows)
    assert sorted((r.id or -1, r.n_chars) for r in got) == sorted((i or -1, len(t or "")) for i, t in rows)


@pytest.mark.parametrize("radius, blocks", [(7, 8), (6, 8), (3, 4), (0, 8)])
def test_search_equals_all_pairs(spark, radius, blocks):
    """Made-up fingerprints in chains that drift by a few bits, and repeated ones."""
    draw, prints = random.Random(radius), [0]
    for _ in range(30):
        one = draw.getrandbits(256)
        for _ in range(20):
            prints.append(one)
            for _ in range(draw.randrange(5)):
                one ^= 1 << draw.randrange(256)
    signed = lambda w: w - 2**64 if w >> 63 else w
    table = spark.createDataFrame([([signed(p >> 64 * i & MASK) for i in range(4)],) for p in prints], "print array<long>")
    got = {number(r.print): r.n_near for r in near_prints(table, table, radius, blocks).collect()}
    assert got == {p: sum(q != 0 and (p ^ q).bit_count() <= radius for q in prints) for p in prints if p}
