"""Merkle proofs equal those of a tree built node by node, and expose any change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.llm.merkle import folded, merkle_proofs, row_digest, siblings_digest
from creditlens.sources.scratch import Scratch
from tests.llm import plain

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree long, digest string, up string"


def plain_leaf(row) -> str:
    return plain.digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def made_up_rows() -> list[tuple]:
    """One large source, sources of 1 to 12 rows and odd rows; the last three columns have names that the operator uses itself."""
    rows = [(i, "large", f"text {i}") for i in range(1000)]
    rows += [(2000 + 20 * size + i, f"size {size}", "é" * i) for size in range(1, 13) for i in range(size)]
    rows += [(None, None, None), (3000, None, ""), (None, "large", "no id"), (7, "large", "repeats an id"), (7, "large", "repeats an id"), (3001, "", None), (3002, "ü", "long " * 200_000)]
    return [(*row, 5, "x", None) for row in rows]


def proofs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    with Scratch(spark, "test") as scratch:
        found = merkle_proofs(table, scratch, COLUMNS, "source", "doc_id", keep=["up"])
        group = folded(F.col("leaf"), F.slice("path", F.lit(1), F.col("height")))
        return found.select("id", "leaf", group.alias("group"), "root", folded(F.col("leaf"), F.col("path")).alias("folded"), siblings_digest(F.col("path")).alias("siblings"), "kept.up").collect()


@pytest.mark.parametrize("rows", [made_up_rows(), made_up_rows()[:1], made_up_rows()[:4], made_up_rows()[1000:1003]])
def test_equals_a_tree_built_node_by_node(spark, rows):
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), plain_leaf(row), row[0]))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain.merkle_tree([leaf for _, leaf, _ in sorted(groups[s], key=lambda x: x[:2])]) for s in ordered]
    root, above = plain.merkle_tree([t[0] for t in trees])
    want = []
    for source, (group_root, paths), up in zip(ordered, trees, above):
        for (_, leaf, name), path in zip(sorted(groups[source], key=lambda x: x[:2]), paths):
            want.append((name, leaf, group_root, root, root, plain.digest(*[a + b for a, b in path + up]), None))
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in proofs(spark, rows)), key=key) == sorted(want, key=key)


def test_no_rows(spark):
    assert proofs(spark, []) == []


def test_null_differs_from_the_text_that_marks_it(spark):
    table = spark.createDataFrame([(None,), ("-",), ("",), ("1:-",)], "text string")
    assert len({r[0] for r in table.select(row_digest(["text"])).collect()}) == 4
