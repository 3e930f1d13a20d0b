"""Adding newly exported register lines to the transaction table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.sources.transactions import TRANSACTION_COLUMNS


def merge_exported_lines(lines: DataFrame, exported: DataFrame) -> DataFrame:
    """All of ``lines`` and the rows of ``exported`` that they lack.

    Rows are equal when all nine columns are; null equals null, and an empty text
    in ``lines`` counts as null.  A row that is exported e times and held p times is
    added e - p times, so copies within one input stay, and merging the same exports
    again adds nothing.
    """
    text = {name for name, kind in lines.dtypes if kind == "string"}
    compared = lines.select(
        *(F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in TRANSACTION_COLUMNS)
    )
    incoming = (
        exported.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumnsRenamed({c: f"new_{c}" for c in TRANSACTION_COLUMNS})
    )
    equal = reduce(and_, (F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in TRANSACTION_COLUMNS))
    held = (
        compared.join(incoming, equal, "left_semi")
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("held"))
    )
    lacking = (
        incoming.join(held, equal, "left")
        .withColumn("lacking", F.col("copies") - F.coalesce("held", F.lit(0)))
        .where("lacking > 0")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("lacking").cast("int"))))
        .select(*(F.col(f"new_{c}").alias(c) for c in TRANSACTION_COLUMNS))
    )
    return lines.select(*TRANSACTION_COLUMNS).unionByName(lacking)
