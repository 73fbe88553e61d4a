"""Whitening of embeddings by an incremental eigendecomposition.

Entries are counted in steps of 1/256, so the sums over all vectors are exact. A
task keeps the spectrum of what it has seen, the eigenvalues and eigenvectors of
the summed squares around the mean, and updates it with each vector: one
centred rank-one update, whose eigenvalues are the roots of a secular equation.
Equal eigenvalues and directions that the update doesn't touch are deflated.
Two spectra are combined by adding one's eigenvectors to the other, again as
rank-one updates, a few at a time until one is left.

The tasks' roundings add up in that basis, but it is close to the true one. A
last pass over all vectors projects them on it, centred before multiplying, and
the small matrix of their covariances gives the final components
(Rayleigh-Ritz), exact to double precision.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.scratch import Scratch

EPS = np.finfo(float).eps

#: Spectra that one task combines.
MERGED = 8

SPECTRUM = "n long, sums array<long>, values array<double>, vectors array<double>, part long"


def rank_one_update(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``vectors diag(values) vectors' + weight direction direction'``."""
    z = vectors.T @ direction
    size = weight * (z @ z)
    least = 8 * EPS * max(np.abs(values).max(initial=0), size)
    if size <= least:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # among equal eigenvalues, turn the eigenvectors so that one of them takes all of the update
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > least) + 1):
        length = np.linalg.norm(z[group])
        if len(group) > 1 and length:
            mirror = z[group].copy()
            mirror[-1] += math.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
            z[group[:-1]], z[group[-1]] = 0, -math.copysign(length, z[group[-1]])
    live = np.flatnonzero(weight * np.abs(z) * math.sqrt(z @ z) > least)
    poles, y = values[live], z[live]
    # one root lies between each pole and the next, the last one within the update's size
    shift = poles[None, :] - poles[:, None]
    low, high = np.zeros(len(live)), np.append(np.diff(poles), weight * (y @ y))
    for _ in range(40):
        middle = (low + high) / 2
        below = 1 + weight * (y**2 / (shift - middle[:, None])).sum(1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    middle = (low + high) / 2
    apart = shift - middle[:, None]
    # the update that has exactly these roots keeps the eigenvectors at right angles
    np.fill_diagonal(shift, 1)
    y = np.copysign(np.exp((np.log(np.abs(apart)).sum(0) - np.log(np.abs(shift)).sum(0)) / 2), y)
    turn = y / apart
    turn /= np.sqrt((turn**2).sum(1, keepdims=True))
    values[live], vectors[:, live] = poles + middle, vectors[:, live] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums and spectrum of the vectors seen so far."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, dims: int) -> "Spectrum":
        return cls(0, np.zeros(dims, np.int64), np.zeros(dims), np.eye(dims))

    def add(self, other_n: int, other_sums: np.ndarray, values: np.ndarray = (), vectors: np.ndarray = ()) -> None:
        """Adds ``other_n`` vectors with the given sums and spectrum; a single vector has no spectrum of its own."""
        for value, vector in zip(values, np.transpose(vectors)):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, value)
        if self.n and other_n:
            between = other_sums / other_n - self.sums / self.n
            self.values, self.vectors = rank_one_update(self.values, self.vectors, between, self.n * other_n / (self.n + other_n))
        self.n, self.sums = self.n + other_n, self.sums + other_sums

    def row(self, part: int) -> pa.RecordBatch:
        columns = {"n": [self.n], "sums": [self.sums], "values": [self.values], "vectors": [self.vectors.reshape(-1)], "part": [part]}
        return pa.RecordBatch.from_pydict(columns)


class Whitening(NamedTuple):
    """Number and sums of the fitted vectors; eigenvalues, falling, and components (a row each); the trace of their covariance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.values)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_steps(vectors: DataFrame, steps: int, id_column: str, vector_column: str) -> DataFrame:
    """(id, x): entries as whole numbers of steps, without rows whose vector is null, empty or holds a null or non-finite entry."""
    value = F.col(f"`{vector_column}`")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & (F.size(value) > 0)
    rows = vectors.where(value.isNotNull() & sound)
    return rows.select(F.col(f"`{id_column}`").alias("id"), F.transform(value, lambda v: F.floor(v.cast("double") * steps).cast("long")).alias("x"))


def fit_whitening(distinct: DataFrame, dims: int, scratch: Scratch, most: int) -> Whitening:
    """The ``most`` largest components of the vectors in column ``x``, all of length ``dims``.

    Components that the vectors don't vary along are left out.
    """

    def spectra(batches):
        seen = Spectrum.empty(dims)
        for batch in batches:
            for x in _matrix(batch.column("x")):
                seen.add(1, x)
        if seen.n:
            yield seen.row(0)

    def combined(table: pa.Table) -> pa.Table:
        whole = Spectrum.empty(dims)
        for row in table.sort_by("n").to_pylist()[::-1]:
            if whole.n:
                whole.add(row["n"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(dims, dims))
            else:
                whole = Spectrum(row["n"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(dims, dims))
        return pa.Table.from_batches([whole.row(table.column("part")[0].as_py())])

    parts = scratch.keep(distinct.mapInArrow(spectra, SPECTRUM).withColumn("part", F.spark_partition_id().cast("long")), "spectra")
    left, step = parts.count(), 0
    while left > 1:
        # deal the spectra out evenly: a row for each task of the pass above
        places = {p: i // MERGED for i, (p,) in enumerate(parts.select("part").sort("part").collect())}
        place = F.create_map(*[F.lit(v) for pair in places.items() for v in pair])
        dealt = parts.withColumn("part", place[F.col("part")].cast("long"))
        step += 1
        parts = scratch.keep(dealt.groupBy("part").applyInArrow(combined, SPECTRUM), f"spectra-{step}")
        left = len(set(places.values()))
    (whole,) = parts.collect()
    n, sums, basis = whole.n, np.array(whole.sums), np.linalg.qr(np.array(whole.vectors).reshape(dims, dims))[0]

    def projected(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            seen = (_matrix(batch.column("x")) - sums / n) @ basis
            total += seen.T @ seen
        yield pa.RecordBatch.from_pydict({"i": np.arange(dims), "row": list(total)})

    rows = distinct.mapInArrow(projected, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    small = np.zeros((dims, dims))
    for i, j, value in rows.groupBy("i", "j").agg(F.sum("value")).collect():
        small[i, j] = value / n
    values, turn = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(-values)[:most]
    order = order[values[order] > dims * EPS * np.trace(small)]
    return Whitening(n, sums, values[order], (basis @ turn[:, order]).T, float(np.trace(small)))


def whiten(vectors: DataFrame, scratch: Scratch, most: int = 4, steps: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per row and component: id, component (from 1), n, deviation, whitened, explained, identity_error.

    The components are those of all distinct vectors, ``n`` of them. ``deviation``
    is the exact squared distance from the mean, times n squared and steps
    squared; null where it exceeds 64 bits. ``explained`` is the component's
    share of the variance, ``identity_error`` how far the covariance of the
    whitened distinct vectors is from the identity. Null vectors and those with
    a null or non-finite entry are left out, and so are vectors of another
    length than most have. Rows that repeat an id, or have none, are returned
    like any other. Vectors that are all alike have no components.
    """
    schema = f"`{id_column}` long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = scratch.keep(in_steps(vectors, steps, id_column, vector_column), "rows")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == lengths.dims)
    distinct = scratch.keep(rows.select("x").distinct(), "distinct")
    model = fit_whitening(distinct, lengths.dims, scratch, most)
    count = len(model.values)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)

    def fitted(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(list(model.whitened(_matrix(batch.column("x"))).T), names=[f"w{i}" for i in range(count)])

    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    white = distinct.mapInArrow(fitted, ", ".join(f"w{i} double" for i in range(count)))
    found = white.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))

    def results(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            apart = model.n * x - model.sums
            deviation = pa.array((apart**2).sum(1), mask=(apart.astype(float) ** 2).sum(1) >= 2.0**63 * (1 - 1e-9))
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), model.n)),
                deviation.take(pa.array(each)), pa.array(model.whitened(x).reshape(-1)), pa.array(np.tile(model.values / model.trace, len(x))), pa.array(np.full(len(each), error)),
            ], names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("id").cast("long"), "x").mapInArrow(results, schema)
