"""Sales over time: each department's share of a month, each owner's change from month to month.

Both reports start from an aggregate whose size is bounded by the calendar, not
by the number of lines: a month holds one row per department, and an owner
holds one row per month with sales.  The windows below therefore partition
rows that are already small groups, so even the shared walk-in card, which
carries a large share of all lines, gives a window partition of a few dozen
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.plans.sales import PREPARED_LINES_SQL, item_sales, owner_monthly_sales
from grocerlens.workspace import materialize


def department_share_by_month(prepared: DataFrame) -> DataFrame:
    """``(y, m, department, sales, month_sales, share)``: a department's part of a month's item sales.

    ``share`` is ``sales / month_sales``; the shares of one month add up to 1.
    Lines whose time could not be read form their own month, with null ``y``
    and ``m``, as in the owner-month report.  Sorted by month, then largest
    share first.
    """
    totals = (
        item_sales(prepared)
        .groupBy(
            F.year("trans_date").alias("y"),
            F.month("trans_date").alias("m"),
            "department",
        )
        .agg(F.sum("total").alias("sales"))
    )
    month = Window.partitionBy("y", "m")
    return (
        totals.withColumn("month_sales", F.sum("sales").over(month))
        .withColumn("share", F.col("sales").cast("double") / F.col("month_sales").cast("double"))
        .orderBy(
            F.col("y").asc_nulls_last(),
            F.col("m").asc_nulls_last(),
            F.col("share").desc(),
            F.col("department").asc_nulls_last(),
        )
    )


def owner_monthly_trend(monthly: DataFrame) -> DataFrame:
    """Each owner-month with sales, beside the owner's previous month with sales.

    ``monthly`` is the owner-month table ``(card_no, y, m, sales)``.  Adds
    ``prev_y``, ``prev_m``, ``prev_sales`` (null for the owner's first month),
    ``gap_months`` (calendar months since that month; 1 means back to back,
    more means the owner skipped months), ``change`` (``sales - prev_sales``)
    and ``change_ratio`` (``change / prev_sales``).  Months whose time could
    not be read have no place in the calendar and are left out.
    """
    dated = monthly.where(F.col("y").isNotNull() & F.col("m").isNotNull())
    history = Window.partitionBy("card_no").orderBy("y", "m")
    with_prev = dated.select(
        "card_no",
        "y",
        "m",
        "sales",
        F.lag("y").over(history).alias("prev_y"),
        F.lag("m").over(history).alias("prev_m"),
        F.lag("sales").over(history).alias("prev_sales"),
    )
    change = F.col("sales") - F.col("prev_sales")
    return with_prev.select(
        "card_no",
        "y",
        "m",
        "sales",
        "prev_y",
        "prev_m",
        "prev_sales",
        ((F.col("y") - F.col("prev_y")) * 12 + F.col("m") - F.col("prev_m")).cast("int").alias("gap_months"),
        change.alias("change"),
        (change.cast("double") / F.col("prev_sales").cast("double")).alias("change_ratio"),
    )


def owner_monthly_trend_from_prepared(prepared: DataFrame) -> DataFrame:
    """The owner trend straight from prepared register lines."""
    return owner_monthly_trend(owner_monthly_sales(prepared))


LAPSE_MONTHS = 3


def owner_lapse(monthly: DataFrame, lapse_months: int = LAPSE_MONTHS) -> DataFrame:
    """Owners whose last month with sales is at least ``lapse_months`` before the data's last month.

    ``monthly`` is the owner-month table ``(card_no, y, m, sales)``; months
    whose time could not be read are left out.  One row per lapsed owner:
    ``last_y``, ``last_m``, ``months_since`` (calendar months from the owner's
    last month to the last month of the data), ``active_months`` (months with
    sales), ``total_sales`` and ``mean_monthly_sales`` over those months.
    Largest usual spend first, for a win-back list.
    """
    dated = monthly.where(F.col("y").isNotNull() & F.col("m").isNotNull()).withColumn(
        "_month", F.col("y") * 12 + F.col("m") - 1
    )
    # One row per owner, stored once; the data's last month is the latest of
    # the owners' last months, so the source is aggregated only once.
    per_owner = materialize(
        dated.groupBy("card_no").agg(
            F.max("_month").alias("_last"),
            F.count(F.lit(1)).alias("active_months"),
            F.sum("sales").alias("total_sales"),
        ),
        name="owner-last-months",
    )
    # With no dated month there are no owners either, and any end gives no rows.
    end = per_owner.agg(F.max("_last")).collect()[0][0] or 0
    return (
        per_owner.where(F.lit(end) - F.col("_last") >= lapse_months)
        .select(
            "card_no",
            F.floor(F.col("_last") / 12).cast("int").alias("last_y"),
            (F.col("_last") % 12 + 1).cast("int").alias("last_m"),
            (F.lit(end) - F.col("_last")).cast("int").alias("months_since"),
            "active_months",
            "total_sales",
            (F.col("total_sales").cast("double") / F.col("active_months").cast("double")).alias(
                "mean_monthly_sales"
            ),
        )
        .orderBy(F.col("mean_monthly_sales").desc(), F.col("card_no").asc_nulls_last())
    )


def owner_lapse_from_prepared(prepared: DataFrame, lapse_months: int = LAPSE_MONTHS) -> DataFrame:
    """Lapsed owners straight from prepared register lines."""
    return owner_lapse(owner_monthly_sales(prepared), lapse_months)


# --- DuckDB SQL stating what the reports above return ----------------------

DEPARTMENT_SHARE_BY_MONTH_SQL = f"""
SELECT y, m, department, sales, sum(sales) OVER (PARTITION BY y, m) AS month_sales,
  sales / sum(sales) OVER (PARTITION BY y, m) AS share
FROM (
  SELECT year(trans_date) AS y, month(trans_date) AS m, department, sum(total) AS sales
  FROM ({PREPARED_LINES_SQL}) WHERE item_sale GROUP BY ALL
)
"""

OWNER_MONTHLY_TREND_SQL = f"""
SELECT card_no, y, m, sales, prev_y, prev_m, prev_sales,
  (y - prev_y) * 12 + m - prev_m AS gap_months,
  sales - prev_sales AS change,
  (sales - prev_sales) / prev_sales AS change_ratio
FROM (
  SELECT card_no, y, m, sales,
    lag(y) OVER w AS prev_y, lag(m) OVER w AS prev_m, lag(sales) OVER w AS prev_sales
  FROM (
    SELECT card_no, year(trans_date) AS y, month(trans_date) AS m, sum(total) AS sales
    FROM ({PREPARED_LINES_SQL}) WHERE item_sale AND trans_date IS NOT NULL GROUP BY ALL
  )
  WINDOW w AS (PARTITION BY card_no ORDER BY y, m)
)
"""

OWNER_LAPSE_SQL = f"""
WITH monthly AS (
  SELECT card_no, year(trans_date) * 12 + month(trans_date) - 1 AS month, sum(total) AS sales
  FROM ({PREPARED_LINES_SQL}) WHERE item_sale AND trans_date IS NOT NULL GROUP BY ALL
),
owners AS (
  SELECT card_no, max(month) AS last, count(*) AS active_months, sum(sales) AS total_sales
  FROM monthly GROUP BY card_no
)
SELECT card_no, CAST(last // 12 AS INTEGER) AS last_y, CAST(last % 12 + 1 AS INTEGER) AS last_m,
  CAST((SELECT max(month) FROM monthly) - last AS INTEGER) AS months_since,
  active_months, total_sales, CAST(total_sales AS DOUBLE) / active_months AS mean_monthly_sales
FROM owners WHERE (SELECT max(month) FROM monthly) - last >= {LAPSE_MONTHS}
"""


def owner_retention(monthly: DataFrame) -> DataFrame:
    """Owners by the month in which they first bought, and how many buy in each month since.

    ``monthly`` has a row for each owner (a missing card is one owner), year and month
    with item sales.  A cohort has a row for every month up to the last one in the data.
    """
    month = (F.col("y") * 12 + F.col("m") - 1).cast("int")
    active = monthly.where("y is not null and m is not null").select("card_no", month.alias("month"))
    firsts = active.groupBy("card_no").agg(F.min("month").alias("cohort")).withColumnRenamed("card_no", "owner")
    since = (  # one row for each cohort and month: bounded by the calendar
        active.join(firsts, F.col("card_no").eqNullSafe(F.col("owner")))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active"))
    )
    last = since.agg(F.max(F.col("cohort") + F.col("months_since")).alias("last"))
    cohorts = since.where("months_since = 0").select("cohort", F.col("active").alias("owners"))
    every_month = cohorts.join(F.broadcast(last)).select(
        "cohort", "owners", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("months_since")
    )
    bought = F.coalesce("active", F.lit(0))
    return every_month.join(since, ["cohort", "months_since"], "left").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_y"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_m"),
        "months_since",
        "owners",
        bought.alias("active"),
        (bought / F.col("owners")).alias("share"),
    )
