"""Frequent item sets and association rules over baskets, level by level.

Baskets are whole purchase histories, so they are large, and listing every
subset of every basket would emit far more rows than the baskets hold.  Here
blocks of baskets are turned on their side instead: each frequent item becomes
a bitmap of the block's baskets that hold it.  A candidate set is counted in a
block by ANDing the bitmaps of its items and counting the bits.  Blocks stay
where they are: only one count for each task and candidate is shuffled, so
after the baskets are gathered no level shuffles anything that grows with them
row by row.

Candidates follow Apriori: two frequent sets of size k sharing their first
k - 1 items make one candidate of size k + 1, kept only if all its k-subsets
are frequent.  Candidate tables depend on the item vocabulary, not on the
number of baskets; tasks get them in parts of bounded size.  Thresholds are
compared as exact fractions on integer counts, so a set held by exactly 20% of
baskets passes a 0.2 support threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.workspace import materialize, ship_package

#: Candidates that tasks count in one pass over the baskets; more take several passes.
PASS_CANDIDATES = 200_000
#: Words of 64 baskets that a task ANDs at once.
WORDS_AT_ONCE = 1 << 21


def _fraction(x: float) -> Fraction:
    return Fraction(str(x))


def item_bitmaps(baskets: DataFrame, items: pa.Array) -> DataFrame:
    """``bits``: for each block of ``baskets`` (items), a line of bits for each of ``items``, one bit a basket."""
    ship_package(baskets.sparkSession)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            places = pc.index_in(lists.flatten(), value_set=items)
            basket = pc.list_parent_indices(lists).to_numpy()
            known = places.is_valid().to_numpy(zero_copy_only=False)
            held = np.zeros((len(items), -(-len(lists) // 64) * 64), dtype=bool)
            held[places.drop_null().to_numpy(), basket[known]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])

    return baskets.select("items").mapInArrow(turn, "bits binary")


def count_sets(bitmaps: DataFrame, sets: np.ndarray, n_items: int) -> DataFrame:
    """``(places, count)``: in how many baskets of ``bitmaps`` each of ``sets`` (places of items) is, if in any."""
    bases, base = np.unique(sets[:, :-1], axis=0, return_inverse=True)
    asked = bitmaps.sparkSession.sparkContext.broadcast((sets, bases, base.ravel()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, bases, base = asked.value
        counts = np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            for block in batch.column(0):
                lines = np.frombuffer(block.as_buffer(), dtype=np.uint64).reshape(n_items, -1)
                step = max(1, WORDS_AT_ONCE // lines.shape[1])
                for first in range(0, len(sets), step):
                    # sets are in order, so those of a step share few bases
                    own = slice(base[first], base[min(first + step, len(sets)) - 1] + 1)
                    shared = np.bitwise_and.reduce(lines[bases[own]], axis=1)
                    both = shared[base[first : first + step] - own.start] & lines[sets[first : first + step, -1]]
                    counts[first : first + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(counts)
        places = pa.FixedSizeListArray.from_arrays(pa.array(sets[found].ravel(), "int32"), sets.shape[1])
        yield pa.RecordBatch.from_arrays([places.cast(pa.list_(pa.int32())), pa.array(counts[found])], ["places", "n"])

    return bitmaps.mapInArrow(count, "places array<int>, n bigint").groupBy("places").agg(F.sum("n").alias("count"))


def frequent_itemsets(
    pairs: DataFrame,
    min_support: float,
    max_size: int,
    key: str = "card_no",
    item: str = "item",
) -> DataFrame:
    """``(items, size, count, support)`` for every set of 1..max_size items with enough support.

    ``pairs`` holds distinct ``(key, item)`` rows: one basket per key.
    """
    return mine_itemsets(pairs, min_support, max_size, key, item)[0]


def _candidates(level: DataFrame, size: int) -> DataFrame:
    """``places`` of all sets of ``size`` whose subsets, one item smaller, are all in ``level``."""
    prefix = F.slice("places", 1, size - 2) if size > 2 else F.lit(0)
    left = level.select("places", prefix.alias("prefix"), F.element_at("places", -1).alias("last"))
    right = level.select(prefix.alias("prefix"), F.element_at("places", -1).alias("extra"))
    candidates = left.join(right, "prefix").where("last < extra").select(F.concat("places", F.array("extra")).alias("places"))
    if size == 2:
        return candidates
    smaller = F.transform(
        F.sequence(F.lit(1), F.lit(size)), lambda i: F.filter("places", lambda _, j: j != i - 1)
    )
    return (
        candidates.select("places", F.explode(smaller).alias("subset"))
        .join(level.select(F.col("places").alias("subset")), "subset")
        .groupBy("places")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") == size)
        .select("places")
    )


def mine_itemsets(
    pairs: DataFrame,
    min_support: float,
    max_size: int,
    key: str = "card_no",
    item: str = "item",
) -> tuple[DataFrame, int]:
    """The frequent item sets and the number of baskets they were counted over.

    The baskets are gathered and written once to the shared folder, then their
    bitmaps, which every level reads.  Each level is written too, so its plan
    starts from stored data rather than replaying the levels before it.
    """
    threshold = _fraction(min_support)
    baskets = materialize(pairs.groupBy(key).agg(F.collect_list(item).alias("items")), name="baskets")
    n_baskets = baskets.count()
    enough = F.col("count") * threshold.denominator >= F.lit(threshold.numerator * n_baskets)

    # Level 1: the items themselves, which are numbered in their order.
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("count"))
    single = counts.where(enough).orderBy("item").toArrow()  # at most the items of a basket / min_support
    items = single["item"].combine_chunks()
    places = pa.array([[place] for place in range(len(items))], pa.list_(pa.int32()))
    level = pairs.sparkSession.createDataFrame(
        pa.table({"places": places, "count": single["count"]}), "places array<int>, count bigint"
    )
    found = [level.withColumn("size", F.lit(1))]
    bitmaps = materialize(item_bitmaps(baskets, items), name="item-bitmaps") if len(items) > 1 else None

    for size in range(2, max_size + 1 if bitmaps else 2):
        candidates = materialize(_candidates(level, size), name="candidates")
        passes = -(-candidates.count() // PASS_CANDIDATES)
        parts = []
        for one in range(passes):
            part = candidates.where(F.pmod(F.xxhash64("places"), F.lit(passes)) == one).toArrow()["places"].combine_chunks()
            sets = part.flatten().to_numpy().reshape(-1, size)
            if len(sets):
                sets = sets[np.lexsort(sets.T[::-1])]
                parts.append(materialize(count_sets(bitmaps, sets, len(items)).where(enough), name="itemsets"))
        if not parts:
            break
        level = parts[0]
        for part in parts[1:]:
            level = level.unionByName(part)
        if level.isEmpty():
            break
        found.append(level.withColumn("size", F.lit(size)))

    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    names = pairs.sparkSession.createDataFrame(pa.table({"names": pa.array([items.to_pylist()], pa.list_(items.type))}))
    itemsets = result.crossJoin(F.broadcast(names)).select(  # a single row
        F.transform("places", lambda place: F.get("names", place)).alias("items"),
        F.col("size").cast("int"),
        "count",
        (F.col("count") / F.lit(float(n_baskets))).alias("support"),
    )
    return itemsets, n_baskets


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float, min_size: int, max_size: int
) -> DataFrame:
    """Rules ``lhs -> rhs`` with one item on the right, from frequent sets of min_size..max_size items.

    Every subset of a frequent set is frequent, so the counts of both sides are
    looked up in ``itemsets`` itself.
    """
    conf = _fraction(min_confidence)
    whole = itemsets.where(F.col("size").between(min_size, max_size)).select("items", "count")
    rules = whole.select(
        "items", "count", F.explode("items").alias("rhs")
    ).withColumn("lhs", F.array_remove("items", F.col("rhs")))
    lhs_counts = itemsets.select(F.col("items").alias("lhs"), F.col("count").alias("lhs_count"))
    rhs_counts = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("rhs"), F.col("count").alias("rhs_count")
    )
    n = F.lit(float(n_baskets))

    def whole(name: str) -> Column:  # products of two counts don't fit into a long
        return F.col(name).cast("decimal(19,0)")

    return (
        rules.join(lhs_counts, "lhs")
        .join(rhs_counts, "rhs")
        .where(F.col("count") * conf.denominator >= F.col("lhs_count") * conf.numerator)
        .select(
            "lhs",
            "rhs",
            (F.col("count") / n).alias("support"),
            (F.col("count") / F.col("lhs_count")).alias("confidence"),
            # One division of exact integers, so rules with equal lift as
            # fractions get equal doubles and sort deterministically.
            (
                (whole("count") * F.lit(n_baskets).cast("decimal(19,0)")).cast("double")
                / (whole("lhs_count") * whole("rhs_count")).cast("double")
            ).alias("lift"),
            F.col("count").cast("long").alias("count"),
        )
    )
