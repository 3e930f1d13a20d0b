"""Sales reports over prepared register lines.

"Sales" everywhere means the sum of ``total`` over item sales (``item_sale``
true).  Every report here is a single hash aggregate: Spark sums each task's
rows before the shuffle (partial aggregation), so a very busy key such as the
shared walk-in card sends one partial row per task, not all its lines.
Money stays DECIMAL, so sums are exact and do not depend on partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import calendar_date, dollar_label, is_item_sale, item_key, parse_trans_date
from grocerlens.operators.sampling import sample_rows

# The eight departments of the rank profile, as the store's analysts chose them.
MAIN_DEPARTMENTS = (1, 2, 3, 4, 8, 10, 11, 13)
PRODUCE_DEPARTMENT = 2
CHEESE_DEPARTMENT = 5


def prepare_transactions(lines: DataFrame) -> DataFrame:
    """Every line with ``trans_date`` (parsed time) and ``item_sale`` (the sale rule)."""
    return lines.withColumns(
        {"trans_date": parse_trans_date("datetime"), "item_sale": is_item_sale()}
    )


def item_sales(prepared: DataFrame) -> DataFrame:
    """Only the lines that count as item sales."""
    return prepared.where(F.col("item_sale"))


def owner_monthly_sales(prepared: DataFrame) -> DataFrame:
    """``(card_no, y, m, sales)`` per owner and calendar month with any item sale."""
    return (
        item_sales(prepared)
        .groupBy(
            "card_no",
            F.year("trans_date").alias("y"),
            F.month("trans_date").alias("m"),
        )
        .agg(F.sum("total").alias("sales"))
    )


def owner_sales(prepared: DataFrame) -> DataFrame:
    """``(card_no, sales)``: each owner's total item sales; a missing card is one owner."""
    return item_sales(prepared).groupBy("card_no").agg(F.sum("total").alias("sales"))


def top_owners(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` owners with the largest item sales, largest first."""
    return owner_sales(prepared).orderBy(F.col("sales").desc()).limit(n)


def owner_sales_sample(prepared: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Total sales of ``n`` owners chosen at random (repeatable for a seed)."""
    return sample_rows(owner_sales(prepared), n, seed, key_columns=["card_no"])


def owner_sales_chart(prepared: DataFrame) -> DataFrame:
    """Owner sales with their base-10 logarithm and a dollar label, for a log-scale chart."""
    return owner_sales(prepared).withColumns(
        {"log_sales": F.log10(F.col("sales").cast("double")), "label": dollar_label("sales")}
    )


def department_sales(prepared: DataFrame) -> DataFrame:
    """``(department, sales)``, largest first."""
    return (
        item_sales(prepared)
        .groupBy("department")
        .agg(F.sum("total").alias("sales"))
        .orderBy(F.col("sales").desc())
    )


def department_sales_named(prepared: DataFrame, departments: DataFrame) -> DataFrame:
    """Department sales with the department name; unknown codes get a null name.

    The code table is a fixed list of departments, and the sales side has one
    row per department, so both sides are tiny and the join is cheap whichever
    strategy the optimizer picks.
    """
    totals = item_sales(prepared).groupBy("department").agg(F.sum("total").alias("sales"))
    names = departments.select("department", "dept_name")
    return (
        totals.join(names, "department", "left")
        .select("department", "dept_name", "sales")
        .orderBy(F.col("sales").desc())
    )


def department_month_owners(
    prepared: DataFrame, department: int = CHEESE_DEPARTMENT, year: int = 2016, month: int = 5
) -> DataFrame:
    """Owners' item sales in one department and calendar month, largest first."""
    return (
        item_sales(prepared)
        .where(
            (F.col("department") == department)
            & (F.year("trans_date") == year)
            & (F.month("trans_date") == month)
        )
        .groupBy("card_no")
        .agg(F.sum("total").alias("sales"))
        .orderBy(F.col("sales").desc())
    )


def top_items(prepared: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` lower-cased descriptions with the most item sales (a null description is one item)."""
    return (
        item_sales(prepared)
        .groupBy(item_key("description").alias("description"))
        .agg(F.sum("total").alias("sales"))
        .orderBy(F.col("sales").desc(), F.col("description").asc_nulls_last())
        .limit(n)
    )


def department_owner_sales(
    prepared: DataFrame, departments: Sequence[int] = MAIN_DEPARTMENTS
) -> DataFrame:
    """``(card_no, department, sales)`` for item sales in the listed departments."""
    return (
        item_sales(prepared)
        .where(F.col("department").isin(list(departments)))
        .groupBy("card_no", "department")
        .agg(F.sum("total").alias("sales"))
    )


def owner_features(prepared: DataFrame, produce_department: int = PRODUCE_DEPARTMENT) -> DataFrame:
    """Segmentation features per owner: total spend, shopping days and produce spend.

    Two chained aggregates instead of a distinct count beside sums: first per
    owner and day, then per owner, where the number of day groups is the number
    of visits (an unparsable time is its own group, so it counts as one day).
    Both stages aggregate partially before their shuffle.
    """
    produce = F.when(F.col("department") == produce_department, F.col("total"))
    per_day = (
        item_sales(prepared)
        .groupBy("card_no", calendar_date("trans_date").alias("day"))
        .agg(F.sum("total").alias("spend"), F.sum(produce).alias("produce"))
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return per_day.groupBy("card_no").agg(
        F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
        F.count(F.lit(1)).alias("num_visits"),
        F.coalesce(F.sum("produce"), zero).cast("decimal(22,2)").alias("produce_spend"),
    )


def owner_daily_sales(prepared: DataFrame) -> DataFrame:
    """``(card_no, day, sales)``: item sales per owner and calendar day."""
    return (
        item_sales(prepared)
        .groupBy("card_no", calendar_date("trans_date").alias("day"))
        .agg(F.sum("total").alias("sales"))
    )


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll owner-day totals up to owner-month totals."""
    return (
        daily.groupBy("card_no", F.year("day").alias("y"), F.month("day").alias("m"))
        .agg(F.sum("sales").cast("decimal(22,2)").alias("sales"))
    )


# --- DuckDB SQL stating what the reports above return ----------------------
# Each runs over views named after the store's tables (pos_lines, departments)
# and is compared with the Spark result in the tests.

_SIX_FIELDS_SQL = r"'^\D*(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D*$'"

PREPARED_LINES_SQL = rf"""
SELECT * EXCLUDE (f1, f2, f3, f4, f5, f6),
  CASE WHEN f4 <= 23 AND f5 <= 59 AND f6 <= 59 THEN
    try_strptime(format('{{:04d}}-{{:02d}}-{{:02d}} {{:02d}}:{{:02d}}:{{:02d}}', f1, f2, f3, f4, f5, f6),
                 '%Y-%m-%d %H:%M:%S')
  END AS trans_date,
  (trans_type = 'I' AND total > 0 AND total < 100) AS item_sale
FROM (
  SELECT *,
    try_cast(regexp_extract(datetime, {_SIX_FIELDS_SQL}, 1) AS INTEGER) AS f1,
    try_cast(regexp_extract(datetime, {_SIX_FIELDS_SQL}, 2) AS INTEGER) AS f2,
    try_cast(regexp_extract(datetime, {_SIX_FIELDS_SQL}, 3) AS INTEGER) AS f3,
    try_cast(regexp_extract(datetime, {_SIX_FIELDS_SQL}, 4) AS INTEGER) AS f4,
    try_cast(regexp_extract(datetime, {_SIX_FIELDS_SQL}, 5) AS INTEGER) AS f5,
    try_cast(regexp_extract(datetime, {_SIX_FIELDS_SQL}, 6) AS INTEGER) AS f6
  FROM pos_lines
)
"""

OWNER_MONTHLY_SALES_SQL = f"""
SELECT card_no, year(trans_date) AS y, month(trans_date) AS m, sum(total) AS sales
FROM ({PREPARED_LINES_SQL}) WHERE item_sale GROUP BY ALL
"""

OWNER_SALES_SQL = f"""
SELECT card_no, sum(total) AS sales FROM ({PREPARED_LINES_SQL}) WHERE item_sale GROUP BY ALL
"""

OWNER_SALES_CHART_SQL = f"""
SELECT card_no, sales, log10(sales) AS log_sales, '$' || format('{{:,.2f}}', sales) AS label
FROM ({OWNER_SALES_SQL})
"""

DEPARTMENT_MONTH_OWNERS_SQL = f"""
SELECT card_no, sum(total) AS sales FROM ({PREPARED_LINES_SQL})
WHERE item_sale AND department = 5 AND year(trans_date) = 2016 AND month(trans_date) = 5
GROUP BY ALL
"""

DEPARTMENT_SALES_SQL = f"""
SELECT department, sum(total) AS sales FROM ({PREPARED_LINES_SQL}) WHERE item_sale GROUP BY ALL
"""

DEPARTMENT_SALES_NAMED_SQL = f"""
SELECT s.department, d.dept_name, s.sales
FROM ({DEPARTMENT_SALES_SQL}) s LEFT JOIN departments d ON s.department = d.department
"""

DEPARTMENT_OWNER_SALES_SQL = f"""
SELECT card_no, department, sum(total) AS sales FROM ({PREPARED_LINES_SQL})
WHERE item_sale AND department IN (1, 2, 3, 4, 8, 10, 11, 13) GROUP BY ALL
"""

OWNER_FEATURES_SQL = f"""
SELECT card_no,
  sum(total) AS total_spend,
  count(DISTINCT CAST(trans_date AS DATE)) + max(CASE WHEN trans_date IS NULL THEN 1 ELSE 0 END) AS num_visits,
  coalesce(sum(CASE WHEN department = 2 THEN total END), 0) AS produce_spend
FROM ({PREPARED_LINES_SQL}) WHERE item_sale GROUP BY ALL
"""

OWNER_DAILY_SALES_SQL = f"""
SELECT card_no, CAST(trans_date AS DATE) AS day, sum(total) AS sales
FROM ({PREPARED_LINES_SQL}) WHERE item_sale GROUP BY ALL
"""

MONTHLY_FROM_DAILY_SQL = f"""
SELECT card_no, year(day) AS y, month(day) AS m, sum(sales) AS sales
FROM ({OWNER_DAILY_SALES_SQL}) GROUP BY ALL
"""
