"""Exact AUC and quantiles against brute force on small hand-built inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators.ranking import exact_auc, exact_quantiles


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_a_tie(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    row = exact_auc(df, "s", "y").collect()[0]
    assert (row.n_pos, row.n_neg) == (2, 2)
    assert row.auc == pytest.approx(0.875)


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_auc_matches_brute_force(spark, buckets):
    rng = random.Random(7)
    pairs = [(float(rng.randint(0, 30)), rng.randint(0, 1)) for _ in range(400)]
    pairs += [(None, 1), (5.0, None)]  # rows without a score or label take no part
    df = spark.createDataFrame(pairs, "s double, y int")
    got = exact_auc(df.filter(F.col("s").isNotNull() & F.col("y").isNotNull()), "s", "y", buckets).collect()[0]
    clean = [(s, y) for s, y in pairs if s is not None and y is not None]
    assert got.auc == pytest.approx(brute_auc(clean))


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    row = exact_auc(df, "s", "y").collect()[0]
    assert row.auc is None and row.n_neg == 0


def test_median_of_even_count(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None)], "c string, v double")
    rows = {r.q: r.value for r in exact_quantiles(df, "c", "v", [0.25, 0.5, 0.75]).collect()}
    assert rows == pytest.approx({0.25: 1.75, 0.5: 2.5, 0.75: 4.75})


@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_quantiles_match_numpy(spark, buckets):
    rng = random.Random(3)
    data = [("x", float(rng.randint(-20, 20))) for _ in range(301)] + [("y", rng.random()) for _ in range(50)]
    data += [("z", 4.0)]
    df = spark.createDataFrame(data, "c string, v double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.c, r.q): (r.n, r.value) for r in exact_quantiles(df, "c", "v", qs, buckets).collect()}
    for part in ("x", "y", "z"):
        vals = np.array([v for c, v in data if c == part])
        for q in qs:
            n, value = got[(part, q)]
            assert n == len(vals)
            assert value == pytest.approx(float(np.quantile(vals, q)))


def test_cut_points_are_the_smallest_values_that_reach_each_tenth(spark):
    from creditlens.operators.ranking import cut_points

    draw, parts = random.Random(8), {"few": [5.0], "same": [2.0] * 50, "many": [], "ten": [float(i) for i in range(10)]}
    parts["many"] = [float(draw.randrange(40)) for _ in range(997)]
    rows = [(name, v) for name, values in parts.items() for v in [*values, None]]
    got = {r.part: r.cuts for r in cut_points(spark.createDataFrame(rows, "part string, v double"), "part", "v").collect()}
    for name, values in parts.items():
        reached = {min(v for v in values if sum(x <= v for x in values) * 10 >= k * len(values)) for k in range(1, 10)}
        assert got[name] == sorted(reached)
