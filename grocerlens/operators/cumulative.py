"""Cumulative counts over sorted values, without sending a whole group to one task.

Ranks and quantiles need, for each distinct value ``v`` of a group, how many
rows of the group hold a value ``<= v``.  ``Window.partitionBy(group)
.orderBy(value)`` computes that, but it places every value of a group in one
task, and a group here (a department, a profiled column) grows with the data.

Instead the value counts are range-partitioned by ``(group, value)`` into
buckets of similar size, each bucket computes running sums locally, and a small
table of per-bucket totals (at most buckets + groups rows) supplies the offset
to add.  The bucketed counts are written once to the shared folder, so both
uses see the same buckets.  Every stage is bounded by the bucket size, not by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.workspace import materialize


def cumulative_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str = "f",
    out_col: str = "cum",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``count_col`` over rows of the same group with value <= this one.

    ``counts`` must hold one row per (group, value); group columns must not be
    null.  ``buckets`` defaults to the session's shuffle partition count.
    """
    group_cols = list(group_cols)
    spark = counts.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The bucket of each row is fixed once and stored: the running sums and the
    # bucket offsets below read the same buckets, whatever ranges a second
    # evaluation of the range partitioner would have sampled.
    bucketed = materialize(
        counts.repartitionByRange(n_buckets, *group_cols, value_col).withColumn(
            "_bucket", F.spark_partition_id()
        ),
        name="value-buckets",
    )
    running = Window.partitionBy("_bucket", *group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = bucketed.withColumn("_local", F.sum(count_col).over(running))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        local.groupBy("_bucket", *group_cols)
        .agg(F.sum(count_col).alias("_bucket_total"))
        .withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)))
        .drop("_bucket_total")
    )
    return (
        local.join(offsets, ["_bucket", *group_cols])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def mean_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "rank"
) -> DataFrame:
    """Ascending rank of ``value_col`` within each group, ties sharing their mean rank.

    10, 20, 20, 30 rank 1, 2.5, 2.5, 4.  Rows with a null value get a null rank.
    Built from value counts, so many rows with one value cost one row of work.
    The input is used twice (value counts, then the join back), so it is
    written once first and its plan, often an aggregate over a large table,
    runs only once.
    """
    group_cols = list(group_cols)
    df = materialize(df, name="rank-input")
    present = df.where(F.col(value_col).isNotNull())
    counts = present.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_f"))
    cum = cumulative_counts(counts, group_cols, value_col, count_col="_f", out_col="_cum")
    ranked = cum.select(
        *group_cols,
        value_col,
        (F.col("_cum") - (F.col("_f") - 1) / 2.0).cast("double").alias(out_col),
    )
    return df.join(ranked, [*group_cols, value_col], "left")
