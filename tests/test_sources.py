"""The transaction table as a source, and properties that tie reports together."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import functions as F

from grocerlens.functions import is_item_sale
from grocerlens.plans import baskets, sales
from grocerlens.sources.transactions import TRANSACTION_COLUMNS, scan_transactions, sql_query
from grocerlens.workspace import read_table
from tests.compare import assert_same, spark_rows


def _path(tables: str) -> str:
    return f"{tables}/pos_lines.parquet"


def test_scan_prunes_columns_and_pushes_the_condition(spark, sf001):
    scan = scan_transactions(spark, _path(sf001), columns=["card_no", "total"], where="department = 5")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(department), EqualTo(department,5)]" in plan
    assert "ReadSchema: struct<department:bigint,total:decimal(12,2),card_no:bigint>" in plan
    assert_same(scan, "SELECT card_no, total FROM pos_lines WHERE department = 5", sf001)


def test_condition_does_not_leak_into_a_later_scan(spark, odd_dir):
    path = _path(odd_dir)
    filtered = scan_transactions(spark, path, where=is_item_sale())
    whole = scan_transactions(spark, path)
    assert filtered.count() < whole.count()
    assert whole.columns == list(TRANSACTION_COLUMNS)
    assert_same(whole, f"SELECT {', '.join(TRANSACTION_COLUMNS)} FROM pos_lines", odd_dir)


def test_table_written_in_several_files_reads_back_whole(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="grocerlens-source-")
    original = read_table(spark, odd_dir, "pos_lines")
    original.repartition(5).write.parquet(f"{folder}/pos_lines.parquet")
    scan = scan_transactions(spark, f"{folder}/pos_lines.parquet")
    assert scan.rdd.getNumPartitions() >= 2
    assert spark_rows(scan)[1] == spark_rows(original.select(*TRANSACTION_COLUMNS))[1]


def test_sql_over_the_transaction_view(spark, odd_dir):
    text = "SELECT trans_type, COUNT(*) AS n, SUM(total) AS total FROM transactions GROUP BY trans_type"
    result = sql_query(spark, _path(odd_dir), text)
    assert_same(result, text.replace("transactions", "pos_lines"), odd_dir)


def test_monthly_sales_equal_the_roll_up_of_daily_sales(spark, odd_dir):
    prepared = sales.prepare_transactions(read_table(spark, odd_dir, "pos_lines"))
    direct = sales.owner_monthly_sales(prepared).select("card_no", "y", "m", F.col("sales").cast("decimal(22,2)"))
    rolled = sales.monthly_from_daily(sales.owner_daily_sales(prepared))
    assert direct.exceptAll(rolled).isEmpty()
    assert rolled.exceptAll(direct).isEmpty()


def test_every_subset_of_a_frequent_set_is_frequent(spark, sf001):
    prepared = sales.prepare_transactions(read_table(spark, sf001, "pos_lines"))
    pairs = baskets.owner_item_pairs(prepared, sales.top_items(prepared))
    sets = {tuple(r["items"]): r["count"] for r in baskets.basket_itemsets(pairs).collect()}
    assert any(len(s) >= 3 for s in sets)
    for items, count in sets.items():
        assert list(items) == sorted(items)
        for smaller in itertools.combinations(items, len(items) - 1):
            if smaller:
                assert smaller in sets
                assert sets[smaller] >= count
