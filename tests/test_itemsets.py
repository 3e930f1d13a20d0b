"""Item sets counted by bitmaps in blocks of baskets, against plain counting."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from grocerlens.operators import itemsets


def _baskets(n: int) -> list[list[str]]:
    random = np.random.default_rng(7)
    return [[f"item {i}" for i in np.flatnonzero(random.random(9) < 0.5)] for _ in range(n)]


@pytest.mark.parametrize("at_once", [200_000, 5])
def test_sets_equal_plain_counts_in_one_pass_or_several(spark, monkeypatch, at_once):
    monkeypatch.setattr(itemsets, "PASS_CANDIDATES", at_once)
    baskets = _baskets(300)
    pairs = spark.createDataFrame([(key, item) for key, basket in enumerate(baskets) for item in basket], "key int, item string")
    n = sum(map(bool, baskets))
    expected = Counter(own for basket in baskets for size in (1, 2, 3) for own in combinations(basket, size))
    found = itemsets.frequent_itemsets(pairs, 0.13, 3, key="key").collect()
    assert {tuple(row["items"]): row["count"] for row in found} == {own: c for own, c in expected.items() if c * 100 >= 13 * n}


def test_a_level_shuffles_one_count_for_each_task_and_set(spark):
    items = pa.array([f"item {i}" for i in range(9)])
    baskets = spark.createDataFrame([(basket,) for basket in _baskets(5000)], "items array<string>").coalesce(2)
    counts = itemsets.count_sets(itemsets.item_bitmaps(baskets, items), np.array([[0, 1], [0, 2], [3, 8]]), 9)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert len(counts.collect()) == 3
