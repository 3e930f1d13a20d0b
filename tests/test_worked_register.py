"""Every first look and small report on a dozen made-up register lines, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from grocerlens import jobs
from grocerlens.plans import explore

# (receipt, card, time, kind, amount, department, description), made up for these tests
LINES = [
    (1, 1, "2016-05-01 09:00:00", "I", "10.00", 5, "Cheddar"),
    (2, 1, "2016-05-01 18:30:00", "I", "20.00", 2, "AVOCADO"),
    (3, 1, "2016-06-01 00:00:00", "I", "99.99", 5, "cheddar"),
    (4, 1, "2016-06-02 10:00:00", "I", "100.00", 1, "Gift Box"),
    (5, 2, "2016-05-31 23:59:59", "I", "20.00", 2, "Avocado"),
    (6, 2, "2016-05-31 23:59:59", "T", "20.00", 0, "Cash"),
    (7, 2, "2016-03-13 02:30:00", "I", "-4.50", 1, "Smoked Bacon"),
    (8, 3, "2016-05-10 12:00:00", "I", "0.00", 1, "BACON bits"),
    (9, 3, "not a date", "I", "5.00", 1, None),
    (10, 3, "2016/05/11 08:00:00", "I", "7.00", 5, "Brie"),
    (11, 4, "2016-05-12 08:00:00", "I", None, 2, "avocado"),
    (12, None, "2016-05-13 08:00:00", "I", "3.00", None, "Brie"),
]
SCHEMA = (
    "datetime string, register_no int, trans_no bigint, trans_type string, upc string, "
    "description string, department bigint, total decimal(12,2), card_no bigint"
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A folder with the lines as the transaction table and as one tab-separated export file."""
    folder = str(tmp_path_factory.mktemp("store"))
    rows = [
        (time, 1, receipt, kind, "0", name, department, amount and Decimal(amount), card)
        for receipt, card, time, kind, amount, department, name in LINES
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/pos_lines.parquet")
    header = [column.split()[0] for column in SCHEMA.split(", ")]
    text = ["\t".join("NULL" if value is None else str(value) for value in row) for row in [header, *rows]]
    export = [("till_1.txt", number, line) for number, line in enumerate(text, 1)]
    spark.createDataFrame(export, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/pos_export.parquet")
    return folder


def receipts(table) -> list[int]:
    return [row.trans_no for row in table.collect()]


def amounts(table, *columns) -> list[tuple]:
    """Rows of some columns, with amounts as text of two decimals."""
    return [
        tuple(f"{value:.2f}" if isinstance(value, Decimal) else value for value in row)
        for row in table.select(*columns).collect()
    ]


def test_times_and_sales_are_recognised(spark, store):
    found = {row.trans_no: row for row in jobs.prepare_transactions(spark, store).collect()}
    assert {number for number, row in found.items() if row.item_sale} == {1, 2, 3, 5, 9, 10, 12}
    assert found[11].item_sale is None
    assert [number for number, row in found.items() if row.trans_date is None] == [9]
    assert found[7].trans_date == datetime(2016, 3, 13, 2, 30)


def test_counts_of_owners(spark, store):
    assert jobs.owner_count(spark, store).first().n_owners == 5  # a missing card is one more
    assert jobs.db_owner_count(spark, store).first().n_owners == 4


def test_samples_and_searches(spark, store):
    drawn = receipts(jobs.sample_transactions(spark, store))
    assert len(drawn) == len(set(drawn)) == 10
    assert sorted(receipts(jobs.search_products(spark, store))) == [2, 5, 7, 8, 11]
    owners = amounts(jobs.owner_sales_sample(spark, store), "card_no", "sales")
    assert set(owners) == {(1, "129.99"), (2, "20.00"), (3, "12.00"), (None, "3.00")}


def test_first_lines(spark, store):
    prepared = jobs.prepare_transactions(spark, store)
    assert receipts(explore.owner_lookup(prepared, card=3)) == [8, 10, 9]
    assert jobs.owner_lookup(spark, store).isEmpty()
    assert receipts(jobs.earliest_transactions(spark, store)) == [7, 1, 2, 8, 10, 11]
    assert [row.card_no for row in jobs.transaction_timeline(spark, store).collect()] == [2, 1, 1, 3, 3, 4]
    assert receipts(jobs.large_item_sales(spark, store)) == [3]


def test_sales_reports(spark, store):
    largest = amounts(jobs.db_top_item_sales(spark, store), "total")
    assert largest == [("99.99",), ("20.00",), ("20.00",), ("10.00",), ("7.00",), ("5.00",)]
    assert amounts(jobs.db_department_top_owners(spark, store), "card_no", "sales") == [(1, "109.99"), (3, "7.00")]
    assert amounts(jobs.department_month_owners(spark, store), "card_no", "sales") == [(1, "10.00"), (3, "7.00")]
    features = amounts(jobs.owner_features(spark, store), "card_no", "total_spend", "num_visits", "produce_spend")
    assert set(features) == {(1, "129.99", 2, "20.00"), (2, "20.00", 1, "20.00"), (3, "12.00", 2, "0.00"), (None, "3.00", 1, "0.00")}


def test_top_items_and_pairs_from_both_sources(spark, store):
    items = [("cheddar", "109.99"), ("avocado", "40.00"), ("brie", "10.00"), (None, "5.00")]
    pairs = [(1, "avocado"), (1, "cheddar"), (2, "avocado"), (3, "brie"), (4, "avocado")]
    for top in (jobs.top_items, jobs.export_top_items):
        assert amounts(top(spark, store), "description", "sales") == items
    for held in (jobs.owner_item_pairs, jobs.export_vocabulary_pairs):
        assert sorted(amounts(held(spark, store), "card_no", "description")) == pairs


def test_equal_sales_share_a_rank(spark, store):
    found = {row.card_no: row.asDict() for row in jobs.department_rank_profile(spark, store).collect()}
    ranks = {card: {name: rank for name, rank in row.items() if name != "card_no" and rank} for card, row in found.items()}
    assert {card: rank for card, rank in ranks.items() if rank} == {1: {"dept_2": 1.5}, 2: {"dept_2": 1.5}, 3: {"dept_1": 1.0}}
