"""Samples of repeated rows, rules over very many baskets, retention, segments and stored folders."""

from __future__ import annotations


from pyspark.sql import functions as F

from grocerlens import jobs
from grocerlens.operators.sampling import SOURCE_ROW, sample_rows, with_source_row
from grocerlens.plans.explore import owner_count
from grocerlens.plans.trends import owner_retention


def test_equal_rows_are_drawn_apart(spark, scratch):
    rows = spark.range(2000).select((F.col("id") % 1000).alias("a"))
    rows.write.parquet(f"{scratch}/twins")
    table = with_source_row(spark.read.parquet(f"{scratch}/twins"))
    drawn = [row.a for row in sample_rows(table, 200, 1, [SOURCE_ROW]).collect()]
    assert len(drawn) == 200 and len(set(drawn)) > 150
    assert sorted(drawn) == sorted(row.a for row in sample_rows(table, 200, 1, [SOURCE_ROW]).collect())


def test_owner_count_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "card_no bigint")
    assert owner_count(empty).first().n_owners == 0


def test_retention_counts_every_month(spark):
    rows = [(1, 2020, 11), (1, 2021, 1), (2, 2020, 11), (None, 2020, 12), (3, None, None)]
    found = owner_retention(spark.createDataFrame(rows, "card_no bigint, y int, m int"))
    assert sorted(tuple(row) for row in found.collect()) == [
        (2020, 11, 0, 2, 2, 1.0),
        (2020, 11, 1, 2, 0, 0.0),
        (2020, 11, 2, 2, 1, 0.5),
        (2020, 12, 0, 1, 1, 1.0),
        (2020, 12, 1, 1, 0, 0.0),
    ]


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/pos_lines.parquet").limit(3000)
    lines.repartition(3).write.parquet(f"{scratch}/pos_lines.parquet")
    batch = sorted(map(str, jobs.owner_monthly_sales(spark, scratch).collect()))
    assert sorted(map(str, jobs.streaming_owner_monthly_sales(spark, scratch).collect())) == batch
