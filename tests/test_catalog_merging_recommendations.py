"""The product table, merging of exported lines, and recommendations from basket rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from grocerlens import jobs
from grocerlens.plans import catalog, merging, recommendations
from grocerlens.workspace import read_table
from tests.compare import assert_same

LINES = (
    "datetime string, register_no int, trans_no bigint, trans_type string, upc string, "
    "description string, department bigint, total decimal(12,2), card_no bigint"
)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_product_catalog_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    result = catalog.product_catalog(read_table(spark, tables, "pos_lines"))
    assert assert_same(result, catalog.PRODUCT_CATALOG_SQL, tables) > 0


def test_product_catalog_worked_example(spark):
    lines = spark.createDataFrame(
        [
            ("I", "1", "Gruyère", 5),
            ("I", "1", "GRUYÈRE ", 5),
            ("I", "1", "swiss  cheese", 4),
            ("I", "2", "b", 9),
            ("I", "2", " A\t", 8),
            ("I", "3", "  ", None),
            ("I", "3", None, None),
            ("i", "4", "lower-case type", 1),
        ],
        "trans_type string, upc string, description string, department bigint",
    )
    rows = {row.upc: tuple(row)[1:] for row in catalog.product_catalog(lines).collect()}
    assert rows == {"1": ("gruyère", 5, 3), "2": ("a", 8, 2), "3": (None, None, 1)}


def test_merging_adds_only_what_is_lacking(spark):
    def line(description, total="1.00", card=1):
        return ("2016-05-11 08:00:00", 1, 7, "I", "1", description, 2, total, card)

    def frame(rows):
        return spark.createDataFrame(rows, LINES.replace("total decimal(12,2)", "total string")).withColumn(
            "total", F.col("total").cast("decimal(12,2)")
        )

    lines = frame([line("milk"), line("milk"), line("", card=None), line("eggs")])
    exported = frame([line("milk")] * 3 + [line(None, card=None), line("Eggs"), line("eggs", total=None)])
    merged = merging.merge_exported_lines(lines, exported)
    added = Counter((row.description, row.total is None) for row in merged.collect())
    added.subtract((row.description, row.total is None) for row in lines.collect())
    assert +added == {("milk", False): 1, ("Eggs", False): 1, ("eggs", True): 1}
    assert not -added
    assert merging.merge_exported_lines(merged, exported).count() == merged.count()
    assert merging.merge_exported_lines(lines, exported.limit(0)).exceptAll(lines).isEmpty()


def test_merged_tables_keep_every_line(spark, odd_dir):
    lines = read_table(spark, odd_dir, "pos_lines")
    merged = jobs.merge_till_exports(spark, odd_dir)
    exported = jobs.ingest_till_exports(spark, odd_dir).drop("file_name", "line_no")
    assert lines.exceptAll(merged).isEmpty()
    assert merged.count() > lines.count()
    assert merging.merge_exported_lines(merged, exported).count() == merged.count()


def test_recommendations_match_sql(spark, sf001):
    result = jobs.owner_recommendations(spark, sf001)
    assert assert_same(result, recommendations.OWNER_RECOMMENDATIONS_SQL, sf001) > 0


def test_recommendations_worked_example(spark):
    baskets = spark.createDataFrame(
        [(1, ["eggs", "milk"]), (2, ["eggs", "flour", "milk"]), (3, ["milk"])], "card_no bigint, items array<string>"
    )
    rules = spark.createDataFrame(
        [(["eggs", "milk"], "flour", 0.6), (["eggs"], "flour", 0.7), (["flour", "milk"], "eggs", 0.9), (["eggs", "flour"], "salt", 0.5)],
        "lhs array<string>, rhs string, confidence double",
    )
    rows = sorted(tuple(row) for row in recommendations.recommend_items(baskets, rules).collect())
    assert rows == [(1, "flour", 0.7, 2), (2, "salt", 0.5, 1)]
