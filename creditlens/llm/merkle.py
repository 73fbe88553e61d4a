"""Merkle manifest of a dataset, with a proof for every row found by pointer jumping.

Every row is a leaf. The leaves of a group, in the order of their ids, form a
tree in which up to three neighbours share a parent; the roots of all groups, in
the order of the groups, form one more tree, whose root stands for the dataset.
Digests are SHA-256; a parent's is that of its children's hexadecimal digests.

Trees are built several levels at once, from blocks of neighbours of a fixed
size. For the proofs, every node starts with its own siblings and a pointer to
its parent. Joining the nodes with themselves on that pointer appends what the
ancestor holds and doubles the distance, so a tree of any height takes a
handful of joins. A join's ancestors are either few, and then broadcast by
Spark, or so many that each has few descendants: no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.scratch import Scratch

#: Children of a node, and levels built at once (a block holds WIDTH**DEPTH nodes).
WIDTH, DEPTH = 3, 5

#: The tree of the groups' roots; the others are numbered from 0.
TOP = -1

NONE = "array<struct<left:binary,right:binary>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: of each column ``-`` if null, else the length of its text in UTF-8 bytes, a colon and the text."""
    text = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, path: Column) -> Column:
    """The digest that a leaf's leads to when joined with its siblings level by level."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(_hex(s["left"]), below, _hex(s["right"])), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings' digests, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)


def numbered(rows: DataFrame, order: Sequence[str], scratch: Scratch, name: str) -> DataFrame:
    """Adds ``place``: 0, 1, 2, ... in the given order, nulls first, without a sort in one task."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = scratch.keep(placed, name).withColumn("part", F.shiftright("place", 33))
    # one row for each task that wrote a part of the order
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.col("place").bitwiseAND(F.lit(2**33 - 1))
    return placed.join(F.broadcast(starts), "part").withColumn("place", F.col("before") + within).drop("part", "before")


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.size(F.filter(F.array(*[F.lit(WIDTH**k).cast("long") for k in range(40)]), lambda power: power < size))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit("").cast("binary"), lambda a, b: F.concat(a, b))


def _parents(digests: Column) -> Column:
    first = F.sequence(F.lit(1), F.size(digests), F.lit(WIDTH))
    return F.transform(first, lambda i: F.unhex(F.sha2(_hex(_joined(F.slice(digests, i, F.lit(WIDTH)))), 256)))


def _siblings(digests: Column, i: Column) -> Column:
    """What lies left and right of node ``i`` among the children of its parent."""
    own = i % WIDTH
    return F.struct(_joined(F.slice(digests, i - own + 1, own)).alias("left"), _joined(F.slice(digests, i + 2, WIDTH - 1 - own)).alias("right"))


def _grown(leaves: DataFrame, height: int, first_level: int, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """Trees over (tree, height, index, digest): their nodes from ``first_level`` up, and (tree, digest) of each root.

    A node has tree, level, index, its siblings (none for a root) and, on level 1, its children's digests.
    """
    nodes = roots = None
    for base in range(0, height + 1, DEPTH):
        levels = [f"level_{k}" for k in range(DEPTH + 1)]
        block = F.floor(F.col("index") / WIDTH**DEPTH).alias("block")
        grown = leaves.groupBy("tree", "height", block).agg(F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"].alias(levels[0]))
        for k in range(DEPTH):
            grown = grown.withColumn(levels[k + 1], F.when(F.col("height") > base + k, _parents(F.col(levels[k]))))
        grown = scratch.keep(grown, f"{name}-{base}")

        def on_level(k: int) -> Column:
            own, below = F.col(levels[k]), F.col(levels[max(k - 1, 0)])
            node = lambda digest, i: F.struct(
                F.lit(base + k).alias("level"), (F.col("block") * WIDTH ** (DEPTH - k) + i).alias("index"),
                F.when(F.col("height") > base + k, _siblings(own, i)).alias("siblings"),
                F.when(F.lit(base + k == 1), F.slice(below, i * WIDTH + 1, F.lit(WIDTH))).alias("children"),
            )
            return F.transform(own, node)

        some = F.filter(F.array(*[on_level(k) for k in range(DEPTH) if base + k >= first_level]), lambda level: level.isNotNull())
        found = grown.select("tree", "height", F.explode(F.flatten(some)).alias("node")).select("tree", "height", "node.*")
        tops = grown.where(F.col("height").between(base, base + DEPTH - 1)).select(
            "tree", F.coalesce(*[F.when(F.col("height") == base + k, F.get(F.col(levels[k]), F.lit(0))) for k in range(DEPTH)]).alias("digest")
        )
        nodes, roots = (found, tops) if nodes is None else (nodes.unionAll(found), roots.unionAll(tops))
        leaves = grown.where(F.col("height") >= base + DEPTH).select("tree", "height", F.col("block").alias("index"), F.get(F.col(levels[DEPTH]), F.lit(0)).alias("digest"))
    return nodes, roots


def _key(tree: Column, level: Column, index: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), index.cast("long").alias("index"))


def merkle_proofs(
    rows: DataFrame, scratch: Scratch, columns: Sequence[str], group_column: str, id_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Per row: id, leaf, path, height, root and the columns in ``keep``.

    ``leaf`` is the digest of ``columns``, ``path`` its siblings up to the
    dataset's root, the first ``height`` of them within its group. Rows without
    an id or a group come first in their order. Rows that repeat an id are
    leaves of their own, in the order of their digests, so the root does not
    depend on how the files are laid out. Other columns may have any name. No
    rows have no root.
    """
    leaves = rows.select(
        F.col(f"`{group_column}`").alias("group"), F.col(f"`{id_column}`").alias("id"), F.unhex(row_digest(columns)).alias("digest"),
        F.struct(F.lit(0).alias("kept"), *[F.col(f"`{c}`") for c in keep]).alias("kept"),
    )
    # hashed once: the order is then found on narrow rows
    placed = numbered(scratch.keep(leaves, "leaves"), ["group", "id", "digest"], scratch, "placed")
    groups = scratch.keep(placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), "groups")
    groups = scratch.keep(numbered(groups, ["first"], scratch, "groups-placed").select("group", "first", F.col("place").alias("tree"), _height(F.col("size")).alias("height")), "trees")
    n_groups, tallest = groups.agg(F.count(F.lit(1)), F.max("height")).first()
    same = placed["group"].eqNullSafe(groups["group"])
    leaves = placed.join(groups, same).select("id", "kept", "digest", "tree", "height", (F.col("place") - F.col("first")).alias("index"))
    leaves = scratch.keep(leaves, "in-trees")

    nodes, roots = _grown(leaves, tallest or 0, 1, scratch, "trees-grown")
    summit = _height(F.lit(n_groups).cast("long"))
    nodes_above, top = _grown(roots.select(F.lit(TOP).cast("long").alias("tree"), summit.alias("height"), F.col("tree").alias("index"), "digest"), len(_powers_below(n_groups)), 0, scratch, "summit")
    root = top.first()

    # levels count on from the tallest group's, so a pointer always leads to a higher one
    above = (tallest or 0) + 1
    to_top = _key(F.lit(TOP), F.lit(above), F.col("tree"))
    parent = lambda level: _key(F.col("tree"), F.col("level") + 1 + level, F.floor(F.col("index") / WIDTH))
    segment = F.when(F.col("siblings").isNotNull(), F.array("siblings")).otherwise(F.array().cast(NONE))
    ancestors = nodes.select(
        _key(F.col("tree"), F.col("level"), F.col("index")).alias("key"), "children", segment.alias("path"),
        F.when(F.col("level") < F.col("height"), parent(0)).otherwise(to_top).alias("up"),
    ).unionAll(nodes_above.select(
        _key(F.col("tree"), F.col("level") + above, F.col("index")).alias("key"), F.lit(None).cast("array<binary>"), segment.alias("path"),
        F.when(F.col("level") < F.col("height"), parent(above)).alias("up"),
    ))
    ancestors = scratch.keep(ancestors, "ancestors-1")

    def jumped(nodes: DataFrame, *first: Column) -> DataFrame:
        """Every node's path with its ancestor's appended, pointing where that points."""
        there = ancestors.select(F.col("key").alias("at"), F.col("path").alias("onward"), F.col("up").alias("next"), "children")
        path = F.concat(*first, "path", F.coalesce("onward", F.array().cast(NONE)))
        return nodes.join(there, F.col("up") == F.col("at"), "left").withColumn("path", path).withColumn("up", F.col("next")).drop("at", "onward", "next")

    start = F.when(F.col("height") > 0, _key(F.col("tree"), F.lit(1), F.floor(F.col("index") / WIDTH))).otherwise(to_top)
    own = F.when(F.col("height") > 0, F.array(_siblings(F.col("children"), (F.col("index") % WIDTH).cast("int")))).otherwise(F.array().cast(NONE))
    leaves = leaves.withColumn("path", F.array().cast(NONE)).withColumn("up", start)
    leaves, reach = scratch.keep(jumped(leaves, own).drop("children"), "leaves-1"), 1
    while 2 * reach <= above + len(_powers_below(n_groups)):
        # nobody points below this distance any more
        ancestors = scratch.keep(jumped(ancestors.where(F.col("key.level") > reach).drop("children")), f"ancestors-{2 * reach}")
        leaves = scratch.keep(jumped(leaves).drop("children"), f"leaves-{2 * reach}")
        scratch.drop(f"ancestors-{reach}", f"leaves-{reach}")
        reach *= 2
    return leaves.select("id", "kept", _hex(F.col("digest")).alias("leaf"), "path", "height", F.lit(root and root.digest.hex()).cast("string").alias("root"))


def _powers_below(size: int) -> list[int]:
    return [k for k in range(40) if WIDTH**k < size]
