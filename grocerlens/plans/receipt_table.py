"""The receipt table: one row per shopping trip, with its amounts.

The store keeps only lines, and some receipts were stored several times.  How often is
told by the lines themselves: if a receipt was stored twice, each of its lines occurs an
even number of times.  So the largest number that divides all occurrences is the number
of copies, and everything else counts one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import calendar_date

#: Register lines that one task should gather, so that its memory doesn't grow with the store.
TASK_LINES = 250_000
#: What a receipt's lines share.
RECEIPT_KEY = ("register_no", "trans_no", "card_no", "day")
#: Sums of a receipt's lines, by kind of line.
AMOUNTS = {"items": "I", "discounts": "D", "tax": "A", "tenders": "T"}


def receipt_table(prepared: DataFrame) -> DataFrame:
    """Receipts of ``prepared`` lines: key, ``first_time``, ``copies``, ``lines`` and amounts.

    Lines without a till or a readable time belong to no receipt.  A missing card is one
    value.  Amounts include every line of their kind, refunds and large sums too; null
    totals are skipped.  All lines of a receipt meet in one task, which counts them by their
    whole content and then sums them up.
    """
    content = ("trans_date", "trans_type", "upc", "description", "department", "total")
    placed = prepared.where("register_no is not null and trans_date is not null").withColumn(
        "day", calendar_date("trans_date")
    )
    tasks = 1 + prepared.count() // TASK_LINES
    placed = placed.select(*RECEIPT_KEY, *content).repartition(tasks, *RECEIPT_KEY)
    different = placed.groupBy(*RECEIPT_KEY, *content).agg(F.count(F.lit(1)).alias("n"))

    def amount(code: str):
        own = F.when(F.col("trans_type") == code, F.col("total") * F.col("n"))
        return F.coalesce(F.sum(own), F.lit(0))

    receipts = different.groupBy(*RECEIPT_KEY).agg(
        F.min("trans_date").alias("first_time"),
        F.collect_set("n").alias("occurrences"),
        F.sum("n").alias("stored"),
        *(amount(code).alias(name) for name, code in AMOUNTS.items()),
    )
    divisors = F.filter(
        F.sequence(F.lit(1).cast("bigint"), F.array_min("occurrences")),
        lambda one: F.forall("occurrences", lambda n: n % one == 0),
    )
    return receipts.withColumn("copies", F.array_max(divisors)).select(
        *RECEIPT_KEY,
        "first_time",
        "copies",
        (F.col("stored") / F.col("copies")).cast("bigint").alias("lines"),
        *((F.col(name) / F.col("copies")).cast("decimal(22,2)").alias(name) for name in AMOUNTS),
    )
