"""One clean name and department for each product code.

Tills and hands spell the same product in many ways.  A product's name is the
spelling on most of its lines once letter case, white space and the encoding of
accents no longer matter.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_name(description: str | Column) -> Column:
    """Lower case, accents composed, single inner blanks and none at the ends; null when nothing is left.

    Spark has no function that composes accents, so this runs in Python on Arrow
    batches; apply it to distinct descriptions rather than to lines.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str | None:
            composed = unicodedata.normalize("NFC", text.lower())
            return re.sub("[ \t\r\n]+", " ", composed).strip(" ") or None

        return texts.map(one, na_action="ignore")

    return clean(description)


def product_catalog(lines: DataFrame) -> DataFrame:
    """Name, department and number of spellings of each ``upc`` on item lines.

    Refunds and zero-priced lines count as well.  Equally common names give the
    first by code point, equally common departments the lowest.
    """
    written = (
        lines.where(F.col("trans_type") == "I")
        .groupBy("upc", "description", "department")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("name", clean_name("description"))
    )
    values = ["name", "department", "description"]
    counted = written.groupingSets([("upc", value) for value in values], "upc", *values).agg(
        F.sum("lines").alias("lines"), *(F.grouping(value).alias(f"without_{value}") for value in values)
    )

    def known(value: str) -> Column:
        return (F.col(f"without_{value}") == 0) & F.col(value).isNotNull()

    def most_common(value: str) -> Column:
        best = F.min(F.when(known(value), F.struct((-F.col("lines")).alias("order"), F.col(value).alias("value"))))
        return best["value"].alias(value)

    return counted.groupBy("upc").agg(
        most_common("name"), most_common("department"), F.count(F.when(known("description"), 1)).alias("spellings")
    )


PRODUCT_CATALOG_SQL = r"""
WITH items AS (
  SELECT upc, description, department,
    nullif(trim(regexp_replace(nfc_normalize(lower(description)), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
  FROM pos_lines WHERE trans_type = 'I'),
names AS (
  SELECT upc, name, row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, name) AS place
  FROM items WHERE name IS NOT NULL GROUP BY upc, name),
departments_found AS (
  SELECT upc, department, row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, department) AS place
  FROM items WHERE department IS NOT NULL GROUP BY upc, department),
codes AS (SELECT upc, count(DISTINCT description) AS spellings FROM items GROUP BY upc)
SELECT c.upc, n.name, d.department, c.spellings
FROM codes c
LEFT JOIN names n ON n.upc IS NOT DISTINCT FROM c.upc AND n.place = 1
LEFT JOIN departments_found d ON d.upc IS NOT DISTINCT FROM c.upc AND d.place = 1
"""
