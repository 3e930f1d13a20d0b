"""First looks at the register lines: counts, ranges, samples, searches, first rows.

Every "first n" here is an explicit ordering followed by ``limit``, which Spark
runs as a distributed top-n (each task keeps n rows); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import matches_pattern
from grocerlens.operators.sampling import SOURCE_ROW, sample_rows
from grocerlens.plans.sales import PREPARED_LINES_SQL

LINE_COLUMNS = (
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


def transaction_count(lines: DataFrame) -> DataFrame:
    """One row: ``n_lines``, every line counted, repeats and nulls included."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def owner_count(lines: DataFrame) -> DataFrame:
    """Distinct cards, a missing card counting as one more value when present."""
    return lines.agg(
        (
            F.count_distinct("card_no")
            + F.coalesce(F.max(F.col("card_no").isNull().cast("long")), F.lit(0))
        ).alias("n_owners")
    )


def records_per_owner(lines: DataFrame) -> DataFrame:
    """``(card_no, recs)``: lines per card, busiest first."""
    return (
        lines.groupBy("card_no")
        .agg(F.count(F.lit(1)).alias("recs"))
        .orderBy(F.col("recs").desc())
    )


def time_range(prepared: DataFrame) -> DataFrame:
    """First and last parsed time over all lines; unparsable times are ignored."""
    return prepared.agg(
        F.min("trans_date").alias("first_date"), F.max("trans_date").alias("last_date")
    )


def sample_transactions(lines: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` raw lines drawn uniformly at random, repeatable for a seed."""
    return sample_rows(lines, n, seed, [SOURCE_ROW]).select(*LINE_COLUMNS)


def search_products(
    lines: DataFrame, pattern: str = "bacon|avocado", n: int = 10, seed: int = 42
) -> DataFrame:
    """``n`` random lines whose lower-cased description matches ``pattern`` anywhere."""
    hits = lines.where(matches_pattern("description", pattern))
    return sample_rows(hits, n, seed, [SOURCE_ROW]).select(*LINE_COLUMNS)


def owner_lookup(prepared: DataFrame, card: int = 18171, n: int = 6) -> DataFrame:
    """The first ``n`` lines of one card by time, unparsable times last."""
    return (
        prepared.where(F.col("card_no") == card)
        .select(*LINE_COLUMNS, "trans_date")
        .orderBy(F.col("trans_date").asc_nulls_last())
        .limit(n)
    )


def earliest_transactions(prepared: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` earliest lines by parsed time, unparsable times last."""
    return (
        prepared.select(*LINE_COLUMNS, "trans_date")
        .orderBy(F.col("trans_date").asc_nulls_last())
        .limit(n)
    )


def large_item_sales(prepared: DataFrame, low: float = 20, high: float = 100, n: int = 6) -> DataFrame:
    """The ``n`` largest item lines with ``low < total < high``."""
    return (
        prepared.where(
            (F.col("trans_type") == "I") & (F.col("total") > low) & (F.col("total") < high)
        )
        .orderBy(F.col("total").desc())
        .limit(n)
    )


def transaction_timeline(prepared: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` lines by time and then card, as ``(trans_date, total, card_no)``."""
    return (
        prepared.select("trans_date", "total", "card_no")
        .orderBy(F.col("trans_date").asc_nulls_last(), F.col("card_no").asc_nulls_last())
        .limit(n)
    )


# --- DuckDB SQL stating what the fixed-result looks above return -----------

TRANSACTION_COUNT_SQL = "SELECT count(*) AS n_lines FROM pos_lines"

OWNER_COUNT_SQL = "SELECT count(DISTINCT card_no) + max(CASE WHEN card_no IS NULL THEN 1 ELSE 0 END) AS n_owners FROM pos_lines"

RECORDS_PER_OWNER_SQL = "SELECT card_no, count(*) AS recs FROM pos_lines GROUP BY ALL"

ROW_COUNT_SQL = "SELECT count(*) AS n FROM pos_lines"

DISTINCT_CARD_COUNT_SQL = "SELECT count(DISTINCT card_no) AS n_owners FROM pos_lines"

WHOLE_TABLE_SQL = f"SELECT {', '.join(LINE_COLUMNS)} FROM pos_lines"

TIME_RANGE_SQL = f"SELECT min(trans_date) AS first_date, max(trans_date) AS last_date FROM ({PREPARED_LINES_SQL})"
