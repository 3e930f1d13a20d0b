"""The yearly refund of a member-owned store, shared out by what each owner bought."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.operators.cumulative import cumulative_counts
from grocerlens.workspace import materialize

#: The card that tills use for customers who aren't owners.
WALK_IN_CARD = 7


def patronage_refunds(monthly: DataFrame, year: int = 2016, pool: Decimal = Decimal("100000.00")) -> DataFrame:
    """``(card_no, purchases, refund)`` for every owner with sales in ``year``, from owner-month sales.

    Refunds are whole cents, in proportion to purchases, and add up to ``pool`` exactly:
    parts are cut down to cents, and the cents left over go to the largest cut-off
    fractions, equal ones to the lower card number.  Fractions are compared as whole
    numbers, and ranked without sending all owners to one task.
    """
    owners = materialize(
        monthly.where((F.col("y") == year) & F.col("card_no").isNotNull() & (F.col("card_no") != WALK_IN_CARD))
        .groupBy("card_no")
        .agg(F.sum("sales").cast("decimal(22,2)").alias("purchases")),
        name="refund-owners",
    )
    pool_cents = int(pool * 100)
    total = int((owners.agg(F.sum("purchases")).first()[0] or 0) * 100)
    exact = (F.col("purchases") * 100).cast("decimal(24,0)") * F.lit(pool_cents).cast("decimal(14,0)")
    whole = F.lit(max(total, 1)).cast("decimal(38,0)")
    parts = owners.withColumn("left", (exact % whole).cast("decimal(38,0)")).withColumn(
        "cents", ((exact - F.col("left")) / whole).cast("decimal(20,0)")
    )
    remaining = pool_cents - int(parts.agg(F.sum("cents")).first()[0] or 0)
    order = F.struct((-F.col("left")).alias("less"), "card_no")
    placed = cumulative_counts(parts.select("*", order.alias("order"), F.lit(1).alias("f")), [], "order", out_col="place")
    cents = F.col("cents") + F.when(F.col("place") <= remaining, 1).otherwise(0)
    return placed.select("card_no", "purchases", (cents / 100).cast("decimal(22,2)").alias("refund"))
