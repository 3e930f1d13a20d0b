"""The flat-file path: raw till export lines to typed tables and reports.

``ingest_till_exports`` parses once and writes one table partitioned by line
status, so the typed rows (``status=read``), the quarantine
(``status=quarantined``) and the line counts all come from a single pass over
the raw lines.  Reports then read the stored typed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.plans import baskets, sales
from grocerlens.sources.till_export import (
    STATUS_READ,
    line_counts,
    parse_export_lines,
    quarantined_lines,
    typed_lines,
)
from grocerlens.sources.transactions import TRANSACTION_COLUMNS


@dataclass
class IngestResult:
    typed: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    path: str


def ingest_till_exports(raw: DataFrame, out_dir: str) -> IngestResult:
    """Parse raw export lines and write them under ``out_dir``; return the stored tables."""
    spark = raw.sparkSession
    parsed = parse_export_lines(raw).withColumn(
        "line", F.when(F.col("status") != STATUS_READ, F.col("line"))
    )
    lines_path = f"{out_dir}/lines"
    parsed.write.mode("overwrite").partitionBy("status").parquet(lines_path)
    stored = spark.read.schema(parsed.schema).parquet(lines_path)  # without lines there is no file to take it from
    counts = line_counts(stored)
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    return IngestResult(
        typed=typed_lines(stored),
        quarantine=quarantined_lines(stored),
        counts=spark.read.parquet(f"{out_dir}/counts"),
        path=out_dir,
    )


def export_transactions(typed: DataFrame) -> DataFrame:
    """Typed export rows as plain transaction lines (the nine columns)."""
    return typed.select(*TRANSACTION_COLUMNS)


def export_owner_monthly_sales(typed: DataFrame, out_dir: str) -> DataFrame:
    """Owner-month item sales from typed export rows, written under ``out_dir``."""
    spark = typed.sparkSession
    monthly = sales.owner_monthly_sales(sales.prepare_transactions(export_transactions(typed)))
    path = f"{out_dir}/owner_monthly_sales"
    monthly.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_top_items(typed: DataFrame, n: int = 200) -> DataFrame:
    """The top items by sales, from typed export rows."""
    return sales.top_items(sales.prepare_transactions(export_transactions(typed)), n)


def export_vocabulary_pairs(typed: DataFrame, lines: DataFrame, n: int = 200) -> DataFrame:
    """Owner-item pairs from the transaction table, for the export files' top items."""
    return baskets.owner_item_pairs(lines, export_top_items(typed, n))
