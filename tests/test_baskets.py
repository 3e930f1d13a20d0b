"""Baskets, frequent item sets and rules: SQL cross-checks, a worked example and FP-growth."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from grocerlens.plans import baskets, sales
from grocerlens.workspace import read_table
from tests.compare import assert_same


def _pairs(spark, tables):
    prepared = sales.prepare_transactions(read_table(spark, tables, "pos_lines"))
    return baskets.owner_item_pairs(prepared, sales.top_items(prepared))


@pytest.fixture(scope="module")
def sf001_rules(spark, sf001):
    pairs = _pairs(spark, sf001)
    return pairs, baskets.basket_rules(pairs).cache()


def test_pairs_baskets_matrix_match_sql(spark, sf001):
    pairs = _pairs(spark, sf001)
    assert_same(pairs, baskets.OWNER_ITEM_PAIRS_SQL, sf001)
    assert_same(baskets.owner_baskets(pairs), baskets.OWNER_BASKETS_SQL, sf001)
    assert_same(baskets.owner_item_matrix(pairs), baskets.OWNER_ITEM_MATRIX_SQL, sf001)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_itemsets_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(baskets.basket_itemsets(_pairs(spark, tables)), baskets.BASKET_ITEMSETS_SQL, tables)


def test_rules_match_sql(spark, sf001, sf001_rules):
    pairs, rules = sf001_rules
    assert_same(rules, baskets.BASKET_RULES_SQL, sf001)
    assert_same(baskets.rule_count(rules), baskets.RULE_COUNT_SQL, sf001)
    assert_same(baskets.top_rules(rules, "confidence"), baskets.RULES_BY_CONFIDENCE_SQL, sf001)
    assert_same(baskets.top_rules(rules, "lift"), baskets.RULES_BY_LIFT_SQL, sf001)


def test_itemsets_agree_with_fpgrowth(spark, sf001):
    pairs = _pairs(spark, sf001)
    basket_table = baskets.owner_baskets(pairs)
    n = basket_table.count()
    # FP-growth compares support as a double, so give it a threshold just below
    # the exact one and filter its counts exactly.
    model = FPGrowth(itemsCol="items", minSupport=0.2 - 1e-9, minConfidence=0.5).fit(basket_table)
    theirs = {
        tuple(sorted(r["items"])): r["freq"]
        for r in model.freqItemsets.where(F.size("items") <= 4).collect()
        if Fraction(r["freq"], n) >= Fraction(1, 5)
    }
    ours = {tuple(r["items"]): r["count"] for r in baskets.basket_itemsets(pairs).collect()}
    assert ours == theirs


def test_worked_example(spark):
    rows = [(i + 1, ch) for i, b in enumerate("abcd abcd abc ab ab ac bc d a e".split()) for ch in b]
    pairs = spark.createDataFrame(rows, "card_no bigint, description string")
    sets = {tuple(r["items"]): r["count"] for r in baskets.basket_itemsets(pairs).collect()}
    assert {k[0]: v for k, v in sets.items() if len(k) == 1} == {"a": 7, "b": 6, "c": 5, "d": 3}
    assert len(sets) == 15 and sets[("a", "b", "c", "d")] == 2
    for s in sets:
        for i in range(len(s)):
            if len(s) > 1:
                assert s[:i] + s[i + 1 :] in sets
    rules = baskets.basket_rules(pairs)
    counts = baskets.rule_count(rules).collect()[0]
    assert (counts["n_rules"], counts["n_3"], counts["n_4"]) == (15, 11, 4)
    kept = {(tuple(r["lhs"]), r["rhs"]) for r in rules.collect()}
    assert (("a", "c"), "d") in kept and (("a", "b"), "d") not in kept
    best = baskets.top_rules(rules, "lift", n=1).collect()[0]
    assert (best["lhs"], best["rhs"]) == ("a,b,c", "d")
    assert best["lift"] == pytest.approx(20 / 9) and best["confidence"] == pytest.approx(2 / 3)


def test_repartitioning_changes_nothing(spark, sf001):
    pairs = _pairs(spark, sf001)
    a = {tuple(r["items"]): r["count"] for r in baskets.basket_itemsets(pairs).collect()}
    b = {tuple(r["items"]): r["count"] for r in baskets.basket_itemsets(pairs.repartition(3)).collect()}
    assert a == b


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_popular_items_from_pairs_equal_the_basket_count(spark, request, which):
    tables = request.getfixturevalue(which)
    pairs = _pairs(spark, tables)
    from_baskets = baskets.popular_items(baskets.owner_baskets(pairs), n=1000)
    from_pairs = baskets.popular_items_from_pairs(pairs, n=1000)
    assert from_baskets.count() > 0
    assert from_baskets.exceptAll(from_pairs).isEmpty() and from_pairs.exceptAll(from_baskets).isEmpty()
