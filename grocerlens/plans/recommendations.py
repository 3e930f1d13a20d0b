"""Items that an owner has never bought but is likely to want, by the basket rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.plans.baskets import BASKET_RULES_SQL, OWNER_BASKETS_SQL


def recommend_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each owner, the items that rules lead to from its basket and that it lacks.

    A rule applies when the basket (``card_no``, ``items``) holds all of its ``lhs``
    but not its ``rhs``.  ``confidence`` is the highest of an item's applying rules
    and ``n_rules`` their number.  Rules with the same ``lhs`` are tried together, and
    only on baskets that hold its first item.
    """
    offers = rules.groupBy(F.element_at("lhs", 1).alias("first_item"), "lhs").agg(
        F.collect_list(F.struct("rhs", "confidence")).alias("offers")
    )
    return (
        baskets.select("card_no", "items", F.explode("items").alias("first_item"))
        .join(offers, "first_item")
        .where(F.forall("lhs", lambda item: F.array_contains("items", item)))
        .select("card_no", "items", F.inline("offers"))
        .where(~F.array_contains("items", F.col("rhs")))
        .groupBy("card_no", F.col("rhs").alias("description"))
        .agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))
    )


OWNER_RECOMMENDATIONS_SQL = f"""
WITH baskets AS ({OWNER_BASKETS_SQL}), rules AS ({BASKET_RULES_SQL})
SELECT card_no, rhs AS description, max(confidence) AS confidence, count(*) AS n_rules
FROM baskets JOIN rules ON list_has_all(items, lhs) AND NOT list_contains(items, rhs)
GROUP BY card_no, rhs
"""
