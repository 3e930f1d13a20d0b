"""The store's transaction table as a Spark source.

The table is scanned in parallel by Spark's Parquet reader: one task per file
split, with the requested columns and the row condition pushed into the scan
(``PushedFilters`` / ``ReadSchema`` in the plan), so a two-column projection
reads two columns and row groups whose statistics exclude the condition are
skipped.  Each call builds a new, independent DataFrame, so a condition given
to one scan can never leak into another scan of the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

TRANSACTION_COLUMNS = (
    "datetime",
    "register_no",
    "trans_no",
    "trans_type",
    "upc",
    "description",
    "department",
    "total",
    "card_no",
)

TRANSACTION_SCHEMA = (
    "datetime STRING, register_no INT, trans_no BIGINT, trans_type STRING, upc STRING, "
    "description STRING, department BIGINT, total DECIMAL(12,2), card_no BIGINT"
)

TRANSACTIONS_VIEW = "transactions"


def scan_transactions(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Rows of the transaction table at ``path`` where ``where`` holds, projected to ``columns``.

    ``where`` is a SQL condition string or a ``Column``; rows where it is false
    or null are dropped.  ``columns`` defaults to all nine, in table order.
    """
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*(columns or TRANSACTION_COLUMNS))


def sql_query(spark: SparkSession, path: str, text: str, view: str = TRANSACTIONS_VIEW) -> DataFrame:
    """Run SQL text over the transaction table, visible to it as ``view``."""
    scan_transactions(spark, path).createOrReplaceTempView(view)
    return spark.sql(text)
