"""Near-copies of documents: MinHash with tensored banding, links confirmed on full shingle sets.

Classic banding needs one MinHash per hash of every table. Here two small
collections of partial keys are made, and every pair of one key from each is a
table's key: ``groups`` x ``groups`` tables from 2 x ``groups`` partial keys.
Two documents share a table exactly when they share a partial key on both
sides, so partial keys that only one document has are dropped before any pair
is formed. With 10 groups of 3 hashes a pair at similarity 0.8 is missed with
probability 0.0015, one at 0.85 with 0.00015.

Steps, each linear in the rows apart from the last:
1. one pass over the texts gives each document's set digest and partial keys;
2. documents with equal sets form one class, represented by its smallest id;
3. classes that share table keys, directly or through others, form a cluster;
4. the classes' full shingle sets meet in blocks of a bounded size, together
   with the set that most others of the cluster share keys with, and each task
   returns at most one link per set, enough to keep them connected;
5. where a cluster is still in parts, the sets outside its largest part meet
   all others of the cluster, so that no link between parts is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bytetext import LOWER, SPACE, mix, span_hashes, spans, text_blocks
from creditlens.llm.components import connected_components
from creditlens.sources.scratch import Scratch

SHINGLE = 5
GROUPS = 10
GROUP_HASHES = 3
#: Sets, and shingles, that a task compares with as many others, on average at most.
BLOCK, BLOCK_SHINGLES = 256, 1 << 17

#: Rows of four numbers that are broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

HALVES = [f"left_{i}" for i in range(GROUPS)] + [f"right_{i}" for i in range(GROUPS)]


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of ``size`` words, and the offset of each text's runs.

    A text of fewer words has one run, the whole; one without words has none.
    """
    starts, ends, first = spans(~SPACE[data], offsets)
    words = span_hashes(LOWER[data], starts, ends)
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + padded[i : i + len(words)]
    out = rolled[np.repeat(first[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])]
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        whole = int(counts[d])
        for w in words[first[d] : first[d + 1]].tolist():
            whole = (whole * 0x2545F4914F6CDD1D + w) % 2**64
        out[bounds[d]] = whole
    return mix(out), bounds


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles sorted and without repeats."""
    out = np.empty_like(hashes)
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b] = np.sort(hashes[a:b])
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][bounds[:-1] < len(out)]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _partial_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Partial keys of every text with shingles, a row for each of the two collections' groups."""
    factors = np.random.default_rng(20240229).integers(1, 2**63, (2 * GROUPS, GROUP_HASHES), np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((2 * GROUPS, len(bounds) - 1), np.uint64)
    for g in range(2 * GROUPS):
        for factor in factors[g]:
            keys[g] = mix(keys[g] * np.uint64(31) + np.minimum.reduceat(hashes * factor, bounds[:-1]) + np.uint64(g))
    return keys


def _sketches(batches):
    """(id, text, hash) -> id, hash, n_shingles, two digests of the set, partial keys (0 without words)."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            hashes, bounds = _distinct(*_shingles(data, offsets, SHINGLE))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            sums = np.concatenate([[0], np.cumsum(hashes, dtype=np.uint64)]).astype(np.uint64)
            others = np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)]).astype(np.uint64)
            keys = np.zeros((2 * GROUPS, end - first), np.uint64)
            if len(some):
                keys[:, some] = _partial_keys(hashes, np.append(bounds[some], len(hashes)))
            digest = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in (sums, others)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), batch.column(2).slice(first, end - first), pa.array(sizes), *map(pa.array, digest), *(pa.array(k.view(np.int64)) for k in keys)],
                names=["id", "text_hash", "n_shingles", "set_a", "set_b", *HALVES],
            )


def _sets(batches):
    """(id, cluster, left, right, text) -> the same with the text's distinct shingles in its place."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(4)):
            hashes, bounds = _distinct(*_shingles(data, offsets, SHINGLE))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            places = [batch.column(i).slice(first, end - first) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*places, lists], names=["id", "cluster", "left", "right", "shingles"])


def _spanning_links(percent: int):
    def link(table: pa.Table) -> pa.Table:
        """Links within one meeting that keep connected whatever its similar sets connect."""
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        bounds = lists.offsets.to_numpy().astype(np.int64)
        shingles = lists.values.to_numpy()[bounds[0] : bounds[-1]]
        sizes, n = np.diff(bounds), len(ids)
        owner = np.repeat(np.arange(n), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        column = np.cumsum(new) - 1
        shared = np.bincount(column)[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((n, n))
        width = 8192
        for low in range(0, int(column.max(initial=-1)) + 1, width):
            a, b = np.searchsorted(column, [low, low + width])
            present = np.zeros((n, width), np.float32)
            present[owner[a:b], column[a:b] - low] = 1
            common += present @ present.T
        union = sizes[:, None] + sizes[None, :] - common
        root = list(range(n))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        links = []
        for i, j in np.argwhere(np.triu(100 * common >= percent * union, 1)).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, j))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return link


def _clusters(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, cluster, crowd) of classes that share a table key with another, directly or through others.

    ``crowd`` counts the classes with the same partial keys; the one in the middle of a cluster has most.
    """
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(h).alias("key")) for i, h in enumerate(HALVES)]))
    partial = classes.select("id", each.alias("h")).select("id", "h.side", "h.key")
    repeated = partial.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n"))
    partial = partial.join(repeated.where("low < high").select("key", "n"), "key")
    sides = partial.groupBy("id").agg(
        F.collect_list(F.when(F.col("side") < GROUPS, F.col("key"))).alias("lefts"),
        F.collect_list(F.when(F.col("side") >= GROUPS, F.col("key"))).alias("rights"),
        F.sum("n").alias("crowd"),
    )
    sides = scratch.keep(sides.where("size(lefts) > 0 and size(rights) > 0"), "sides")
    tables = sides.select("id", "rights", F.explode("lefts").alias("l")).select("id", "l", F.explode("rights").alias("r"))
    tables = scratch.keep(tables.select("id", F.xxhash64("l", "r").alias("key")), "tables")
    heads = tables.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("high")).where("b < high").select("key", "b")
    edges = tables.join(heads, "key").select(F.col("id").alias("a"), "b")
    found = connected_components(edges, scratch, "clusters")
    return found.join(sides.select("id", "crowd"), "id").select("id", F.col("component").alias("cluster"), "crowd")


def _blocks(sets: str, shingles: str, block: int) -> Column:
    """How many blocks so many sets with so many shingles fill."""
    return F.greatest(F.ceil(F.expr(sets) / block), F.ceil(F.expr(shingles) / BLOCK_SHINGLES)).cast("int")


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _dealt(members: DataFrame, block: int) -> DataFrame:
    """``members`` with their cluster's number of blocks, its central class, and the block of each."""
    sizes = members.groupBy("cluster").agg(
        _blocks("count(1)", "sum(n_shingles)", block).alias("blocks"), F.max(F.struct("crowd", "id"))["id"].alias("centre")
    )
    return members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _parts_apart(dealt: DataFrame, found: DataFrame, block: int) -> DataFrame:
    """(id, cluster, left, right): meetings of what lies outside a cluster's largest part with all of the cluster."""
    parts = dealt.where("blocks > 1").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = parts.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("w"))
    sizes = sizes.groupBy("cluster").agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"), F.max(F.struct("n", "w", "component")).alias("main"))
    sizes = sizes.where("main.n < all_n").select(
        "cluster", F.col("main.component").alias("main"), _blocks("all_n - main.n", "all_w - main.w", block).alias("others")
    )
    parts = parts.join(sizes, "cluster")
    apart = parts.where("component <> main").select("id", "cluster", F.pmod(F.xxhash64("id", "cluster"), F.col("others")).cast("int").alias("left"), F.explode(_numbers("blocks")).alias("right"))
    return apart.unionAll(parts.select("id", "cluster", F.explode(_numbers("others")).alias("left"), F.col("own").alias("right")))


def near_copies(
    documents: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, block: int = BLOCK
) -> DataFrame:
    """Per document: id, n_shingles, component_id (smallest id linked to it, itself included), kept, text_hash.

    Documents link when 100 * shared >= percent * all of their distinct
    5-word shingles, words being runs of non-space characters with A-Z
    lower-cased. Null and empty texts have no shingles and link with nothing.
    A row without an id links with nothing, has no component and is kept.
    Rows that repeat an id are returned each and follow their own text;
    ``text_hash`` (xxhash64) tells them apart.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, text_hash long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{h} long" for h in HALVES)
    sketches = scratch.keep(texts.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(_sketches, schema), "sketches")
    classes = sketches.where("id is not null and n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
    classes = scratch.keep(classes.agg(F.min("id").alias("id"), *[F.first(h).alias(h) for h in HALVES]), "classes")

    members = _clusters(classes, scratch).join(classes.select("id", "n_shingles"), "id")
    dealt = scratch.keep(_dealt(members, block), "members")
    scratch.drop("tables", "sides")

    def links(meetings: DataFrame) -> DataFrame:
        # where few documents have candidates, the others' texts need not be shuffled to find those
        few = meetings.count() <= BROADCAST_ROWS
        met = texts.join(F.broadcast(meetings) if few else meetings, "id").select("id", "cluster", "left", "right", "text")
        sets = met.mapInArrow(_sets, "id long, cluster long, left int, right int, shingles array<long>")
        return sets.groupBy("cluster", "left", "right").applyInArrow(_spanning_links(percent), "a long, b long")

    # the central class visits every block
    blocks = F.explode(F.when(F.col("id") == F.col("centre"), _numbers("blocks")).otherwise(F.array("own")))
    found = connected_components(links(dealt.select("id", "cluster", blocks.alias("left"), F.lit(0).alias("right"))), scratch, "links")
    apart = scratch.keep(_parts_apart(dealt, found, block), "apart")
    more = links(apart).unionAll(found.select(F.col("id").alias("a"), F.col("component").alias("b")))
    found = connected_components(more, scratch, "all-links")

    roots = classes.join(found, "id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("component_id")
    )
    out = sketches.select("id", "text_hash", "n_shingles", "set_a", "set_b").join(roots, ["n_shingles", "set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        "text_hash",
    )
