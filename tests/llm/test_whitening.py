"""Whitened embeddings equal those of the covariance matrix computed at once."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.llm.whitening import Spectrum, rank_one_update, whiten
from creditlens.sources.scratch import Scratch
from tests.llm import plain


def whitened(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, n long, x string")
    with Scratch(spark, "test") as scratch:
        return whiten(table, scratch, **options).collect()


@pytest.mark.parametrize("steps", [256, 7])
def test_equals_the_whole_matrix(spark, steps):
    """Spread out unevenly, with repeated vectors, and with odd ones that are left out."""
    draw = np.random.default_rng(3)
    sound = [[float(np.float32(v)) for v in row] for row in draw.normal(size=(700, 9)) * np.arange(1, 10) + 100]
    sound += sound[:50] * 3
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0]]
    rows = [(i // 2, v) for i, v in enumerate(sound + odd)] + [(None, sound[0])]
    x = np.floor(np.array(sound + [sound[0]]) * steps).astype(int)
    values, components = plain.whitening(x, 4)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    got = whitened(spark, rows, steps=steps)
    assert len(got) == 4 * len(x) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-12
    assert sorted({(r.component, round(r.explained, 12)) for r in got}) == [(i + 1, round(v / np.trace(np.cov(distinct.T, bias=True)), 12)) for i, v in enumerate(values)]
    want = (x - sums / n) @ components / np.sqrt(values)
    for i in range(4):
        have = np.array(sorted((r.deviation, r.whitened) for r in got if r.component == i + 1))
        expected = np.array(sorted(zip(((n * x - sums) ** 2).sum(1).tolist(), want[:, i])))
        assert (have[:, 0] == expected[:, 0]).all()
        assert np.allclose(have[:, 1], expected[:, 1], atol=1e-9) or np.allclose(np.sort(-have[:, 1]), np.sort(expected[:, 1]), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3])
def test_nothing_varies(spark, rows):
    assert whitened(spark, rows) == []


def test_fewer_directions_than_asked_for(spark):
    got = whitened(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)])
    assert {r.component for r in got} == {1} and all(abs(r.explained - 1) < 1e-12 for r in got)


def test_deviation_beyond_64_bits_is_null(spark):
    got = whitened(spark, [(1, [3e15, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 1.0])])
    assert {r.vec_id: r.deviation is None for r in got}[1]


@pytest.mark.parametrize("values", [[0, 0, 0, 0], [1, 1, 2, 2], [0, 1e-9, 1, 1e6], [1, 2, 3, 4]])
def test_rank_one_update(values):
    draw = np.random.default_rng(1)
    for direction in (draw.normal(size=4), np.array([0, 0, 1.0, 0]), np.zeros(4)):
        basis = np.linalg.qr(draw.normal(size=(4, 4)))[0]
        matrix = basis @ np.diag(np.array(values, float)) @ basis.T + 2.5 * np.outer(direction, direction)
        found, vectors = rank_one_update(np.array(values, float), basis, direction, 2.5)
        assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-9)
        assert np.allclose(vectors @ np.diag(found) @ vectors.T, matrix, atol=1e-8 * max(1, max(values)))


def test_spectra_combine():
    x = np.random.default_rng(2).integers(-50, 50, (60, 5))
    parts = [Spectrum.empty(5) for _ in range(2)]
    for i, row in enumerate(x):
        parts[i % 7 == 0].add(1, row)
    parts[0].add(parts[1].n, parts[1].sums, parts[1].values, parts[1].vectors)
    assert parts[0].n == 60 and (parts[0].sums == x.sum(0)).all()
    assert np.allclose(parts[0].vectors @ np.diag(parts[0].values) @ parts[0].vectors.T, np.cov(x.T, bias=True) * 60)
