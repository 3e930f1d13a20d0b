"""Nearest others against brute force, ties, equal points and a missing key among them."""

from __future__ import annotations

import numpy as np
import pytest

from grocerlens.operators import neighbours
from grocerlens.operators.neighbours import nearest_others


def brute_force(keys, points, k):
    order = [key if key is not None else 10**12 for key in keys]
    for i, key in enumerate(keys):
        squares = ((points - points[i]) ** 2).sum(axis=1)
        others = sorted((square, order[j], keys[j]) for j, square in enumerate(squares) if j != i)
        yield from ((key, nth, other, -square) for nth, (square, _, other) in enumerate(others[:k], 1))


@pytest.mark.parametrize("cell_vectors", [512, 20])
def test_nearest_others_equal_brute_force(spark, monkeypatch, cell_vectors):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", cell_vectors)
    random = np.random.default_rng(4)
    points = random.integers(0, 12, (700, 3)).astype(float)
    points[:200] = 5  # a large group of equal points
    keys = [None, *range(1, 700)]
    data = spark.createDataFrame([(key, *map(float, point)) for key, point in zip(keys, points, strict=True)], "id bigint, a double, b double, c double")
    found = sorted(map(tuple, nearest_others(data, "id", ["a", "b", "c"], 7).collect()), key=str)
    assert found == sorted(brute_force(keys, points, 7), key=str)
    few = nearest_others(data.where("id > 696"), "id", ["a", "b", "c"], 7)
    assert few.count() == 6 and nearest_others(data.limit(0), "id", ["a", "b", "c"], 7).count() == 0


def test_far_fewer_than_all_pairs_are_compared(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)
    nearest = neighbours._nearest

    def counting(points, others, k):
        compared.add(len(points) * len(others))
        return nearest(points, others, k)

    monkeypatch.setattr(neighbours, "_nearest", counting)
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 100)
    points = np.random.default_rng(5).normal(size=(20_000, 2))
    data = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)], "id bigint, a double, b double")
    assert nearest_others(data, "id", ["a", "b"], 5).count() == 100_000
    assert 0 < compared.value < 20_000**2 / 20


def test_a_visit_brings_back_only_what_is_within_the_radius():
    points, others = np.array([[0.0], [10.0]]), np.array([[1.0], [2.0], [9.0], [30.0]])
    guest, host, squares = neighbours._within(points, np.array([4.0, 0.5]), others, 3)
    assert (guest.tolist(), host.tolist(), squares.tolist()) == ([0, 0], [0, 1], [1.0, 4.0])
