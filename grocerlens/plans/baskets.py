"""Owner baskets and association rules.

A basket is an owner's whole purchase history restricted to the popular items
(the top items by sales), with no sale filter: a refund or a zero-priced line
still shows that the owner took the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.functions import item_key
from grocerlens.operators.itemsets import association_rules, frequent_itemsets, mine_itemsets
from grocerlens.plans.sales import PREPARED_LINES_SQL
from grocerlens.workspace import materialize

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.5
MIN_RULE_SIZE = 3
MAX_RULE_SIZE = 4


def owner_item_pairs(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct ``(card_no, description)`` over all lines whose lower-cased item is in ``vocabulary``.

    ``vocabulary`` is a top-n item table (one column ``description``), so it is
    bounded by n and is broadcast into the semi-join; lines with a null card or
    a null description are dropped.
    """
    items = F.broadcast(vocabulary.select("description").where(F.col("description").isNotNull()))
    return (
        lines.select("card_no", item_key("description").alias("description"))
        .where(F.col("card_no").isNotNull() & F.col("description").isNotNull())
        .join(items, "description", "left_semi")
        .select("card_no", "description")
        .distinct()
    )


def owner_baskets(pairs: DataFrame) -> DataFrame:
    """One row per owner: its items, sorted by code point (bounded by the vocabulary size)."""
    return pairs.groupBy("card_no").agg(F.array_sort(F.collect_set("description")).alias("items"))


def owner_item_matrix(pairs: DataFrame, n_owners: int = 10, n_items: int = 20) -> DataFrame:
    """The 0/1 incidence table of the first owners by the first items, as long rows.

    Only ``n_owners`` card numbers and ``n_items`` descriptions reach the
    driver (two top-n queries); the held flags come from the pairs table.
    The pairs serve all three steps, so they are written once first.
    """
    spark = pairs.sparkSession
    pairs = materialize(pairs.select("card_no", "description"), name="matrix-pairs")
    owners = [r[0] for r in pairs.select("card_no").distinct().orderBy("card_no").limit(n_owners).collect()]
    items = [r[0] for r in pairs.select("description").distinct().orderBy("description").limit(n_items).collect()]
    grid = spark.createDataFrame(
        [(o, i) for o in owners for i in items], "card_no bigint, description string"
    )
    held = pairs.where(F.col("card_no").isin(owners) & F.col("description").isin(items)).withColumn(
        "held", F.lit(1)
    )
    return grid.join(held, ["card_no", "description"], "left").select(
        "card_no", "description", F.coalesce("held", F.lit(0)).cast("int").alias("held")
    )


def popular_items(baskets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items held in most baskets, with their share of baskets.

    The baskets are counted and exploded, so they are written once first.
    """
    baskets = materialize(baskets.select("items"), name="popular-baskets")
    n_baskets = baskets.count()
    return (
        baskets.select(F.explode("items").alias("description"))
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("share", F.col("count") / F.lit(float(max(n_baskets, 1))))
        .orderBy(F.col("count").desc(), F.col("description"))
        .limit(n)
    )


def popular_items_from_pairs(pairs: DataFrame, n: int = 20) -> DataFrame:
    """``popular_items`` computed from the distinct owner-item pairs, without building baskets.

    The pairs are distinct, so the number of baskets holding an item is the
    item's number of pairs, and the number of baskets is the number of
    owners.  This skips the shuffle that gathers each owner's items.
    """
    pairs = materialize(pairs.select("card_no", "description"), name="popular-pairs")
    n_baskets = pairs.select("card_no").distinct().count()
    return (
        pairs.groupBy("description")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("share", F.col("count") / F.lit(float(max(n_baskets, 1))))
        .orderBy(F.col("count").desc(), F.col("description"))
        .limit(n)
    )


def basket_itemsets(pairs: DataFrame, min_support: float = MIN_SUPPORT, max_size: int = MAX_RULE_SIZE) -> DataFrame:
    """Frequent item sets of 1..max_size items over the owner baskets."""
    return frequent_itemsets(pairs, min_support, max_size, key="card_no", item="description")


def basket_rules(
    pairs: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_size: int = MIN_RULE_SIZE,
    max_size: int = MAX_RULE_SIZE,
) -> DataFrame:
    """Rules of min_size..max_size items in all (lhs plus one rhs item) with enough support and confidence."""
    sets, n_baskets = mine_itemsets(pairs, min_support, max_size, key="card_no", item="description")
    return association_rules(sets, n_baskets, min_confidence, min_size, max_size)


def rule_count(rules: DataFrame) -> DataFrame:
    """One row: all rules, rules of 3 items and rules of 4 items."""
    size = F.size("lhs") + 1
    return rules.agg(
        F.count(F.lit(1)).alias("n_rules"),
        F.count(F.when(size == 3, 1)).alias("n_3"),
        F.count(F.when(size == 4, 1)).alias("n_4"),
    )


def top_rules(rules: DataFrame, by: str, n: int = 10) -> DataFrame:
    """The best ``n`` rules by confidence or lift, readable: position, lhs joined with ','."""
    if by == "confidence":
        order = [F.col("confidence").desc(), F.col("lhs").asc(), F.col("rhs").asc()]
    elif by == "lift":
        order = [F.col("lift").desc(), F.col("confidence").desc(), F.col("lhs").asc(), F.col("rhs").asc()]
    else:
        raise ValueError("by must be 'confidence' or 'lift'")
    best = rules.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.array_join("lhs", ",").alias("lhs"),
        "rhs",
        "support",
        "confidence",
        "lift",
        "count",
    )


# --- DuckDB SQL stating the basket results (for the default parameters) ------

TOP_ITEM_NAMES_SQL = f"""
SELECT lower(description) AS description FROM ({PREPARED_LINES_SQL}) WHERE item_sale
GROUP BY 1 ORDER BY sum(total) DESC, 1 NULLS LAST LIMIT 200
"""

OWNER_ITEM_PAIRS_SQL = f"""
SELECT DISTINCT card_no, lower(description) AS description FROM pos_lines
WHERE card_no IS NOT NULL AND description IS NOT NULL
  AND lower(description) IN (SELECT description FROM ({TOP_ITEM_NAMES_SQL}) WHERE description IS NOT NULL)
"""

OWNER_BASKETS_SQL = f"""
SELECT card_no, list_sort(list(description)) AS items FROM ({OWNER_ITEM_PAIRS_SQL}) GROUP BY card_no
"""

OWNER_ITEM_MATRIX_SQL = f"""
WITH pairs AS ({OWNER_ITEM_PAIRS_SQL}),
owners AS (SELECT DISTINCT card_no FROM pairs ORDER BY card_no LIMIT 10),
items AS (SELECT DISTINCT description FROM pairs ORDER BY description LIMIT 20)
SELECT o.card_no, i.description,
  CAST(EXISTS (SELECT 1 FROM pairs p WHERE p.card_no = o.card_no AND p.description = i.description) AS INTEGER) AS held
FROM owners o, items i
"""

BASKET_ITEMSETS_SQL = f"""
WITH pairs AS ({OWNER_ITEM_PAIRS_SQL}),
n AS (SELECT count(DISTINCT card_no) AS n FROM pairs),
f1 AS (SELECT description AS d, count(*) AS c FROM pairs GROUP BY 1 HAVING count(*) * 5 >= (SELECT n FROM n)),
fp AS (SELECT p.card_no, p.description AS d FROM pairs p JOIN f1 ON p.description = f1.d),
s2 AS (SELECT a.d AS d1, b.d AS d2, count(*) AS c FROM fp a JOIN fp b ON a.card_no = b.card_no AND a.d < b.d
       GROUP BY ALL HAVING count(*) * 5 >= (SELECT n FROM n)),
s3 AS (SELECT a.d AS d1, b.d AS d2, c.d AS d3, count(*) AS c FROM fp a
       JOIN fp b ON a.card_no = b.card_no AND a.d < b.d
       JOIN fp c ON a.card_no = c.card_no AND b.d < c.d
       GROUP BY ALL HAVING count(*) * 5 >= (SELECT n FROM n)),
s4 AS (SELECT a.d AS d1, b.d AS d2, c.d AS d3, e.d AS d4, count(*) AS c FROM fp a
       JOIN fp b ON a.card_no = b.card_no AND a.d < b.d
       JOIN fp c ON a.card_no = c.card_no AND b.d < c.d
       JOIN fp e ON a.card_no = e.card_no AND c.d < e.d
       GROUP BY ALL HAVING count(*) * 5 >= (SELECT n FROM n)),
all_sets AS (
  SELECT [d] AS items, 1 AS size, c FROM f1
  UNION ALL SELECT [d1, d2], 2, c FROM s2
  UNION ALL SELECT [d1, d2, d3], 3, c FROM s3
  UNION ALL SELECT [d1, d2, d3, d4], 4, c FROM s4)
SELECT items, CAST(size AS INTEGER) AS size, c AS count, c / (SELECT n FROM n) AS support FROM all_sets
"""

BASKET_RULES_SQL = f"""
WITH sets AS ({BASKET_ITEMSETS_SQL}),
n AS (SELECT count(DISTINCT card_no) AS n FROM ({OWNER_ITEM_PAIRS_SQL})),
r AS (SELECT items, count, unnest(items) AS rhs FROM sets WHERE size BETWEEN 3 AND 4)
SELECT list_filter(r.items, lambda x: x <> r.rhs) AS lhs, r.rhs,
  r.count / (SELECT n FROM n) AS support,
  r.count / l.count AS confidence,
  (r.count * (SELECT n FROM n)) / (l.count * h.count) AS lift,
  r.count AS count
FROM r
JOIN sets l ON l.items = list_filter(r.items, lambda x: x <> r.rhs)
JOIN sets h ON h.items = [r.rhs]
WHERE r.count * 2 >= l.count
"""

RULE_COUNT_SQL = f"""
SELECT count(*) AS n_rules, count(*) FILTER (WHERE len(lhs) = 2) AS n_3, count(*) FILTER (WHERE len(lhs) = 3) AS n_4
FROM ({BASKET_RULES_SQL})
"""

RULES_BY_CONFIDENCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lhs, rhs) AS INTEGER) AS position,
  array_to_string(lhs, ',') AS lhs, rhs, support, confidence, lift, count
FROM ({BASKET_RULES_SQL}) ORDER BY confidence DESC, lhs, rhs LIMIT 10
"""

RULES_BY_LIFT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, lhs, rhs) AS INTEGER) AS position,
  array_to_string(lhs, ',') AS lhs, rhs, support, confidence, lift, count
FROM ({BASKET_RULES_SQL}) ORDER BY lift DESC, confidence DESC, lhs, rhs LIMIT 10
"""
