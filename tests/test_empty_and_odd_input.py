"""Empty tables, lines full of quotes, and samples from copied tables."""

from __future__ import annotations

import shutil

from grocerlens.operators.profile import describe_columns
from grocerlens.operators.sampling import SOURCE_ROW, sample_rows, with_source_row
from grocerlens.plans.exports import ingest_till_exports
from grocerlens.sources.transactions import TRANSACTION_COLUMNS

RAW = "file_name string, line_no bigint, line string"


def test_no_export_lines_give_empty_tables(spark, scratch):
    result = ingest_till_exports(spark.createDataFrame([], RAW), f"{scratch}/no-lines")
    assert (result.typed.count(), result.quarantine.count(), result.counts.count()) == (0, 0, 0)
    assert result.typed.columns == ["file_name", "line_no", *TRANSACTION_COLUMNS]


def test_profile_of_an_empty_table_names_its_columns(spark):
    rows = describe_columns(spark.createDataFrame([], "a double, b int"), ["a", "b"]).orderBy("column").collect()
    assert [(row.column, row.n, row.missing, row.distinct, row["mean"], row.p50) for row in rows] == [
        ("a", 0, 0, 0, None, None),
        ("b", 0, 0, 0, None, None),
    ]


def test_a_copied_table_gives_the_same_sample(spark, scratch):
    spark.range(1000).selectExpr("id % 10 as value").write.parquet(f"{scratch}/one")
    shutil.copytree(f"{scratch}/one", f"{scratch}/copy")
    tables = [with_source_row(spark.read.parquet(f"{scratch}/{folder}")) for folder in ("one", "copy")]
    samples = [[row.value for row in sample_rows(table, 20, 1, [SOURCE_ROW]).collect()] for table in tables]
    assert samples[0] == samples[1] and len(set(samples[0])) > 1
