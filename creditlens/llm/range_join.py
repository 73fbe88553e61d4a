"""Near-copies among embeddings by an exact metric range join.

The angle between vectors is a metric. Every vector belongs to the cell of its
nearest pivot. A vector also visits other cells that may hold a neighbour of it:
by the triangle inequality, only cells whose pivot is no farther than the cell's
radius plus the range, and no farther than its own pivot plus twice the range.
Of two cells, only the vectors of the higher-numbered one visit the other. Each
cell is then joined by itself, and a link with a visitor counts for both ends,
so no link is lost and none is counted twice. Members and visitors of large
cells are dealt into blocks, and a task compares two blocks of a bounded number
of vectors.

The cost follows the data: tight groups stay in their cells, while vectors far
from everything visit many. Where most are far apart, as in many dimensions, the
triangle inequality spares little, and the work nears that of all pairs. Equal vectors are joined once, with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.sources.scratch import Scratch

#: Pivots at most, members for each pivot, vectors in a block, members compared at once.
PIVOTS, CELL, BLOCK, STRIP = 256, 2048, 4096, 256


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _join_block(cosine: float):
    def join(table: pa.Table) -> pa.Table:
        """Links of a block's members with the other vectors there: how many, and enough to stay connected.

        Two members of a cell meet twice, once from each side; a visitor is met once, so its links count here too.
        """
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x, own = _matrix(table.column("vector")), table.column("own").to_numpy(zero_copy_only=False)
        members, guests = np.flatnonzero(own), np.flatnonzero(~own | table.column("both").to_numpy(zero_copy_only=False))
        visiting = table.column("visits").to_numpy(zero_copy_only=False)[guests]
        # single precision settles all pairs but those within its error of the limit
        short, error = x.astype(np.float32), x.shape[1] * 2.0**-22
        counts, part, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for low in range(0, len(members), STRIP):
            rows = members[low : low + STRIP]
            near = short[rows] @ short[guests].T
            linked = near >= cosine
            a, b = np.nonzero(np.abs(near - cosine) <= error)
            for k in range(0, len(a), 1 << 14):
                i, j = a[k : k + (1 << 14)], b[k : k + (1 << 14)]
                linked[i, j] = np.einsum("ij,ij->i", x[rows[i]], x[guests[j]]) >= cosine
            linked &= rows[:, None] != guests[None, :]
            counts[rows] = linked @ copies[guests]
            met = np.flatnonzero(visiting & linked.any(0))
            counts[guests[met]] += copies[rows] @ linked[:, met]
            for i in np.flatnonzero(linked.any(1)):
                row, others = rows[i], guests[linked[i]]
                parts, first = np.unique(part[others], return_index=True)
                for p, other in zip(parts, others[first]):
                    if p != part[row]:
                        links.append((ids[row], ids[other]))
                        part[part == p] = part[row]
        some = np.flatnonzero(counts)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.concatenate([ids[some], ends[:, 0]]),
            "b": np.concatenate([np.zeros(len(some), np.int64), ends[:, 1]]),
            "n": np.concatenate([counts[some], np.zeros(len(ends), np.int64)]),
        })

    return join


def range_join(
    vectors: DataFrame, scratch: Scratch, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", cell: int = CELL, block: int = BLOCK
) -> DataFrame:
    """Per row: id, n_links (other rows linked directly), component_id (smallest id reachable), kept.

    Null vectors, zero vectors and vectors with a null or non-finite number
    link with nothing, and so do rows without an id, whose component is null
    and which are kept. Only vectors of the same length are compared. Rows that
    repeat an id count as rows of their own.
    """
    value = F.col(vector_column)
    sound = value.isNotNull() & F.col(id_column).isNotNull() & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(sound, value).alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = scratch.keep(classes.select("id", "copies", F.size("vector").alias("dims"), "vector"), "classes")
    links = None
    # a corpus has one length of vectors, or a few
    for dims, count in sorted(classes.groupBy("dims").count().collect()):
        found = _links_of(classes.where(F.col("dims") == dims), count, scratch, cosine, cell, block, f"links-{dims}")
        links = found if links is None else links.unionAll(found)
    if links is None:
        links = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    counts = links.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    components = connected_components(links.where("n = 0").select("a", "b"), scratch, "components")
    placed = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(placed, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def _links_of(classes: DataFrame, count: int, scratch: Scratch, cosine: float, cell: int, block: int, name: str) -> DataFrame:
    """(a, b, n) of distinct vectors of one length: n > 0 counts a's links, n = 0 is one link."""
    reach = math.acos(cosine) + 1e-9
    # pivots are drawn by hash; a row of each is all that the driver holds
    drawn = classes.orderBy(F.xxhash64("id")).limit(min(PIVOTS, max(1, count // cell))).select("vector").toArrow()
    pivots = _matrix(drawn.column("vector"))

    def angles(batch: pa.RecordBatch) -> np.ndarray:
        return np.arccos(np.clip(_matrix(batch.column("vector")) @ pivots.T, -1, 1))

    def radii(batches):
        most = np.full(len(pivots), -1.0)
        for batch in batches:
            far = angles(batch)
            np.maximum.at(most, far.argmin(1), far.min(1))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(pivots)), "radius": most})

    measured = classes.select("vector").mapInArrow(radii, "cell long, radius double").groupBy("cell").agg(F.max("radius")).collect()
    radius = np.array([r for _, r in sorted(measured)])

    def visits(batches):
        """A row for each cell that a vector belongs to or visits."""
        for batch in batches:
            far = angles(batch)
            nearest, least = far.argmin(1), far.min(1)
            near = (far <= radius + reach) & (far <= least[:, None] + 2 * reach) & (radius >= 0)
            near &= np.arange(len(pivots)) < nearest[:, None]
            near[np.arange(len(far)), nearest] = True
            row, cells = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array(cells), pa.array(cells == nearest[row])], names=["id", "cell", "own"])

    placed = scratch.keep(classes.select("id", "vector").mapInArrow(visits, "id long, cell long, own boolean"), name)
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.sum(F.col("own").cast("int")) / block).cast("long").alias("members"), F.ceil(F.count(F.lit(1)) / block).cast("long").alias("all")
    )
    placed = placed.join(sizes, "cell").select("*", F.pmod(F.xxhash64("id"), F.col("members")).alias("i"), F.pmod(F.xxhash64("id", "cell"), F.col("all")).alias("j"))
    # members of block i meet everyone of block j in the cell
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    as_member = placed.where("own").select("id", "cell", "i", numbers("all").alias("to"), F.lit(True).alias("own"), F.lit(False).alias("visits"), F.col("j").alias("home"))
    as_member = as_member.select("id", "cell", "i", F.col("to").alias("j"), "own", "visits", (F.col("to") == F.col("home")).alias("both"))
    as_guest = placed.select("id", "cell", numbers("members").alias("to"), "j", "own", F.col("i").alias("home")).where("not own or home <> to")
    as_guest = as_guest.select("id", "cell", F.col("to").alias("i"), "j", F.lit(False).alias("own"), (~F.col("own")).alias("visits"), F.lit(False).alias("both"))
    dealt = as_member.unionAll(as_guest).join(classes.select("id", "copies", "vector"), "id")
    return scratch.keep(dealt.groupBy("cell", "i", "j").applyInArrow(_join_block(cosine), "a long, b long, n long"), f"{name}-found")
