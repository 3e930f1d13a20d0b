"""Profiles of the owner-month and owner sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grocerlens.operators.profile import column_extremes, column_frequencies, describe_columns
from grocerlens.plans.sales import OWNER_MONTHLY_SALES_SQL, OWNER_SALES_SQL

OWNER_MONTH_COLUMNS = ("card_no", "y", "m", "sales")
OWNER_SALES_COLUMNS = ("card_no", "sales")


def owner_monthly_profile(owner_months: DataFrame) -> DataFrame:
    """n, missing, distinct, mean, Gini mean difference, info and quantiles per column."""
    return describe_columns(owner_months, OWNER_MONTH_COLUMNS)


def owner_monthly_extremes(owner_months: DataFrame) -> DataFrame:
    """Five lowest and five highest distinct values per column."""
    return column_extremes(owner_months, OWNER_MONTH_COLUMNS)


def owner_monthly_frequencies(owner_months: DataFrame) -> DataFrame:
    """Value counts and shares for the columns with at most 20 distinct values."""
    return column_frequencies(owner_months, OWNER_MONTH_COLUMNS)


def owner_sales_profile(owner_sales: DataFrame) -> DataFrame:
    return describe_columns(owner_sales, OWNER_SALES_COLUMNS)


def owner_sales_extremes(owner_sales: DataFrame) -> DataFrame:
    return column_extremes(owner_sales, OWNER_SALES_COLUMNS)


# --- DuckDB SQL stating the profiles ------------------------------------------


def _profile_sql(source_sql: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"""
SELECT '{c}' AS "column", count(v) AS n, count(*) - count(v) AS missing, count(DISTINCT v) AS "distinct",
  avg(v) AS mean,
  CASE WHEN count(v) > 1 THEN 2 * sum(v * (2 * rn - nn - 1)) / (count(v) * (count(v) - 1.0)) END AS gmd,
  CASE WHEN count(v) > 1 THEN (1 - (SELECT sum(pow(f / nt, 3)) FROM (
      SELECT count(*) AS f, sum(count(*)) OVER () AS nt FROM src_{c} WHERE v IS NOT NULL GROUP BY v)))
    / (1 - 1 / (count(v) * count(v) * 1.0)) END AS info,
  quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.10) AS p10, quantile_cont(v, 0.25) AS p25,
  quantile_cont(v, 0.50) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.90) AS p90,
  quantile_cont(v, 0.95) AS p95
FROM (SELECT v, CASE WHEN v IS NOT NULL THEN row_number() OVER (ORDER BY v) END AS rn,
             count(v) OVER () AS nn FROM src_{c})""")
    ctes = ", ".join(f"src_{c} AS (SELECT CAST({c} AS DOUBLE) AS v FROM ({source_sql}))" for c in columns)
    return f"WITH {ctes} " + " UNION ALL ".join(parts)


def _extremes_sql(source_sql: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"""
SELECT '{c}' AS "column", side, CAST(rk AS INTEGER) AS rank, v AS value FROM (
  SELECT 'lowest' AS side, v, row_number() OVER (ORDER BY v) AS rk FROM (SELECT DISTINCT CAST({c} AS DOUBLE) AS v FROM ({source_sql}) WHERE {c} IS NOT NULL)
  UNION ALL
  SELECT 'highest' AS side, v, row_number() OVER (ORDER BY v DESC) AS rk FROM (SELECT DISTINCT CAST({c} AS DOUBLE) AS v FROM ({source_sql}) WHERE {c} IS NOT NULL)
) WHERE rk <= 5""")
    return " UNION ALL ".join(parts)


def _frequencies_sql(source_sql: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"""
SELECT '{c}' AS "column", v AS value, f AS count, f / sum(f) OVER () AS share FROM (
  SELECT CAST({c} AS DOUBLE) AS v, count(*) AS f FROM ({source_sql}) WHERE {c} IS NOT NULL GROUP BY 1)
QUALIFY count(*) OVER () <= 20""")
    return " UNION ALL ".join(parts)


OWNER_MONTHLY_PROFILE_SQL = _profile_sql(OWNER_MONTHLY_SALES_SQL, OWNER_MONTH_COLUMNS)
OWNER_MONTHLY_EXTREMES_SQL = _extremes_sql(OWNER_MONTHLY_SALES_SQL, OWNER_MONTH_COLUMNS)
OWNER_MONTHLY_FREQUENCIES_SQL = _frequencies_sql(OWNER_MONTHLY_SALES_SQL, OWNER_MONTH_COLUMNS)
OWNER_SALES_PROFILE_SQL = _profile_sql(OWNER_SALES_SQL, OWNER_SALES_COLUMNS)
OWNER_SALES_EXTREMES_SQL = _extremes_sql(OWNER_SALES_SQL, OWNER_SALES_COLUMNS)
