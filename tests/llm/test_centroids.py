"""Centroid clustering on made-up vectors, against a direct computation in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from repopulse.llm import centroids


def direct(rows: list[tuple[int, list[float]]], clusters: int, rounds: int):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centers = [vectors[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        members = [[] for _ in centers]
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centers)]
    return {i: nearest(v) for i, v in vectors.items()}, centers


@pytest.mark.parametrize("scale", [1.0, 3e8, 1e25])
def test_equals_a_direct_computation(spark, monkeypatch, scale):
    """Several groups and uneven blocks; sums beyond doubles and beyond longs."""
    monkeypatch.setattr(centroids, "GROUP_VECTORS", 20)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1, 0, 1]) * scale + rng.random() for _ in range(7)]) for i in range(150)]
    left_out = [(900, None), (901, [1.0] * 6), (902, [1.0] * 6 + [None]), (903, [1.0] * 6 + [math.inf]), (904, [math.nan] * 7)]
    table = spark.createDataFrame(rows + left_out, "vec_id long, embedding array<double>").repartition(3)
    found, centers = centroids.cluster_vectors(table.selectExpr("*", "1 AS cluster"), 7, clusters=6, rounds=3, block_columns=3)
    expected, expected_centers = direct(rows, 6, 3)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found.collect()} == {
        i: (d if d < 1 << 63 else None, k) for i, (d, k) in expected.items()
    }
    assert [r["centroid"] for r in centers.orderBy("cluster").collect()] == [",".join(map(str, c)) for c in expected_centers]


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5])] * 3, "vec_id long, embedding array<double>")
    found, centers = centroids.cluster_vectors(table, 2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] * 3 and centers.count() == 3
    found, centers = centroids.cluster_vectors(table.limit(0), 2)
    assert found.count() == centers.count() == 0
