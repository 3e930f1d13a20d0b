"""Operator properties: dense numbering, cumulative counts and exact-size samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from grocerlens.operators.cumulative import cumulative_counts, mean_ranks
from grocerlens.operators.sampling import sample_rows


def test_cumulative_counts_match_a_window(spark):
    df = spark.range(0, 20_000, 1, 6).select((F.col("id") % 3).alias("g"), (F.col("id") * 31 % 997).alias("v"))
    counts = df.groupBy("g", "v").agg(F.count("*").alias("f"))
    got = {(r.g, r.v): r.cum for r in cumulative_counts(counts, ["g"], "v", buckets=5).collect()}
    want = {}
    for r in counts.collect():
        want.setdefault(r.g, []).append((r.v, r.f))
    for g, pairs in want.items():
        total = 0
        for v, f in sorted(pairs):
            total += f
            assert got[(g, v)] == total


def test_mean_ranks_ties(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (1, 30), (2, 5)], "g int, v int")
    ranks = sorted((r.g, r.v, r.rank) for r in mean_ranks(df, ["g"], "v").collect())
    assert ranks == [(1, 10, 1.0), (1, 20, 2.5), (1, 20, 2.5), (1, 30, 4.0), (2, 5, 1.0)]


def test_sample_is_exact_repeatable_and_a_submultiset(spark):
    df = spark.range(0, 1000, 1, 4).select((F.col("id") % 300).alias("a"))
    first = sorted(r.a for r in sample_rows(df, 10, seed=3).collect())
    again = sorted(r.a for r in sample_rows(df.repartition(7), 10, seed=3).collect())
    assert len(first) == 10 and first == again
    small = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    assert sorted(r.a for r in sample_rows(small, 10, seed=1).collect()) == [1, 1, 2]
