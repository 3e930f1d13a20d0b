"""Descriptive profiles of table columns: counts, moments, quantiles, extremes, frequencies.

Everything starts from value counts ``(column, value, f)``, which a partial
aggregate builds in one pass however many rows repeat a value.  Cumulative
counts ``c`` come from the bucketed operator in ``cumulative``, so no column's
values are ever sorted in a single task.  From those:

* mean  = sum(v f) / n
* gmd   = 2 sum(v f (2c - f - n)) / (n (n - 1)), the mean absolute difference
          over all pairs, without forming pairs
* info  = (1 - sum((f / n)^3)) / (1 - 1 / n^2)
* quantile p: linear interpolation between the order statistics at
  1 + (n - 1) p, read where ``c - f < position <= c``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.operators.cumulative import cumulative_counts
from grocerlens.workspace import materialize

QUANTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)
QUANTILE_NAMES = ("p05", "p10", "p25", "p50", "p75", "p90", "p95")


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` with every listed column's values as doubles, nulls kept."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], list(columns), "column", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, f)`` for the non-null values of each listed column."""
    return (
        long_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("f"))
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, missing, distinct, mean, gmd, info and seven quantiles.

    The source is read once: one aggregate counts every value of every column,
    nulls included, and is written to the shared folder; the sizes, moments
    and quantiles all come from that table of distinct values.
    """
    columns = list(columns)
    all_counts = materialize(
        long_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("f")),
        name="profile-value-counts",
    )
    # every column has a row, also when the table has none
    named = df.sparkSession.createDataFrame([(name, None, 0) for name in columns], "column string, value double, f bigint")
    sizes = all_counts.unionByName(named).groupBy("column").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("f")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("value").isNull(), F.col("f")).otherwise(0)).alias("missing"),
    )
    counts = all_counts.where(F.col("value").isNotNull())
    cum = cumulative_counts(counts, ["column"], "value").join(sizes.select("column", "n"), "column")
    v, f, c, n = F.col("value"), F.col("f"), F.col("cum"), F.col("n").cast("double")
    moments = cum.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum(v * f).alias("_sum_vf"),
        F.sum(v * f * (2 * c - f - n)).alias("_gini_sum"),
        F.sum(F.pow(f / n, 3)).alias("_cube_share"),
    )

    # Order-statistic positions of each quantile: seven rows per column.
    quantile_list = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in zip(QUANTILE_NAMES, QUANTILES)]
    )
    positions = (
        sizes.where(F.col("n") > 0)
        .select("column", "n", F.inline(quantile_list))
        .withColumn("h", 1 + (F.col("n") - 1) * F.col("p"))
        .withColumn("lo", F.floor("h").cast("long"))
        .withColumn("hi", F.ceil("h").cast("long"))
        .withColumn("frac", F.col("h") - F.col("lo"))
    )
    at = F.broadcast(
        positions.select(F.col("column").alias("q_column"), "name", "lo", "hi", "frac")
    )
    below = F.col("cum") - F.col("f")
    in_lo = (below < F.col("lo")) & (F.col("lo") <= F.col("cum"))
    in_hi = (below < F.col("hi")) & (F.col("hi") <= F.col("cum"))
    hits = cum.join(at, (F.col("column") == F.col("q_column")) & (in_lo | in_hi))
    quantiles = (
        hits.groupBy("column", "name")
        .agg(
            F.max(F.when(in_lo, F.col("value"))).alias("x_lo"),
            F.max(F.when(in_hi, F.col("value"))).alias("x_hi"),
            F.first("frac").alias("frac"),
        )
        .withColumn("q", F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo")))
        .groupBy("column")
        .pivot("name", list(QUANTILE_NAMES))
        .agg(F.first("q"))
    )

    n_d = F.col("n").cast("double")
    return (
        sizes.join(moments, "column", "left")
        .join(quantiles, "column", "left")
        .select(
            "column",
            F.col("n").cast("long").alias("n"),
            F.col("missing").cast("long").alias("missing"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
            F.when(F.col("n") > 0, F.col("_sum_vf") / n_d).alias("mean"),
            F.when(F.col("n") > 1, 2 * F.col("_gini_sum") / (n_d * (n_d - 1))).alias("gmd"),
            F.when(
                F.col("n") > 1, (1 - F.col("_cube_share")) / (1 - 1 / (n_d * n_d))
            ).alias("info"),
            *[F.col(q).cast("double").alias(q) for q in QUANTILE_NAMES],
        )
    )


def column_extremes(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` lowest and ``k`` highest distinct non-null values of each column.

    ``row_number() <= k`` lets Spark keep only k rows per column in each task
    before the shuffle (a partial window group limit), so the final per-column
    window sees at most k rows from every task.  Both directions read one
    stored table of distinct values, so the source is read once.
    """
    distinct = materialize(value_counts(df, columns).select("column", "value"), name="profile-distinct")
    low = Window.partitionBy("column").orderBy(F.col("value").asc())
    high = Window.partitionBy("column").orderBy(F.col("value").desc())
    lowest = (
        distinct.withColumn("rank", F.row_number().over(low))
        .where(F.col("rank") <= k)
        .withColumn("side", F.lit("lowest"))
    )
    highest = (
        distinct.withColumn("rank", F.row_number().over(high))
        .where(F.col("rank") <= k)
        .withColumn("side", F.lit("highest"))
    )
    return lowest.unionByName(highest).select(
        "column", "side", F.col("rank").cast("int").alias("rank"), F.col("value").cast("double")
    )


def column_frequencies(df: DataFrame, columns: Sequence[str], max_distinct: int = 20) -> DataFrame:
    """Count and share of each value, for columns with at most ``max_distinct`` distinct values.

    The value counts are stored once and serve both the per-column totals and
    the rows kept, so the source is read once.
    """
    counts = materialize(value_counts(df, columns), name="profile-value-counts")
    per_column = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("f").alias("_n")
    )
    few = per_column.where(F.col("_distinct") <= max_distinct)
    return counts.join(few, "column").select(
        "column",
        F.col("value").cast("double").alias("value"),
        F.col("f").cast("long").alias("count"),
        (F.col("f") / F.col("_n")).alias("share"),
    )
