"""Groups of near-duplicate texts: an exact Jaccard join over word shingles.

Two texts link when their shingle sets have at least four fifths of their union in
common.  The result is each text's component, the texts that it reaches by links.

1. Texts with equal sets form a class, and only one text of a class goes on.
2. A set that links must share much of its slice, the shingles with the smallest
   hashes, with other sets.  Only such sets are kept whole.
3. Linked sets have one of their rarest shingles in common, so these lead to the
   candidates.  Small sets enumerate pairs of them, large sets scan the lists of sets
   that hold each one.  The boundary is where the two together cost least.
4. In each list one set is compared with all others, which joins most near copies.
   Sets that share lists but are still in different components are then compared in
   blocks, many at once by matrix product; blocks within one component are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grocerlens.llm.batches import keep_shared, map_batches
from grocerlens.llm.words import mix, run_hashes, word_hashes
from grocerlens.workspace import materialize

SHINGLE_WORDS = 5
#: Sets of a block; two blocks are compared at once.
BLOCK_SETS = 256
#: Linked sets share at least this part of their union: LINK[0] / LINK[1].
LINK = (4, 5)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(run_hashes(word_hashes(words), min(SHINGLE_WORDS, max(len(words), 1))))


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell one set from another."""
    parts = (mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64))
    return tuple(int(part.view(np.int64)) for part in parts)


def _spare(size: int) -> int:
    """Shingles of a slice beyond the fifth that a linked set may lack."""
    return 1 + 3 * size // 20


def _smallest_partner(size: int) -> int:
    return -(-LINK[0] * size // LINK[1])


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of each text of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that a text reaches by links, itself
    included.  Letters A to Z count as lower case; words are parted by ASCII white
    space.  A null text, or one without words, has no shingles and links with nothing.
    Repeated rows are equal texts; a null doc_id is never a component's name.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def describe(slices):
        for piece in slices:
            sets = [shingle_set(text) for text in piece.column(1).to_pylist()]
            keys = [_set_key(one) for one in sets]
            yield [piece.column(0), [len(one) for one in sets], [a for a, _ in keys], [b for _, b in keys]]

    sets = materialize(
        map_batches(texts, describe, "doc_id bigint, n_shingles bigint, key bigint, more_key bigint"), spark, "shingle-sets"
    )
    same_set = ["n_shingles", "key", "more_key"]
    classes = materialize(
        sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), spark, "text-classes"
    )
    suspects = _suspects(texts, classes.where("first_id is not null"))
    labels = _components(spark, suspects, _candidate_lists(spark, suspects))
    named = classes.join(labels, F.col("first_id") == F.col("set_id"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _suspects(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Sets (set_id, size, shingles) that share enough of their slices with other sets to link."""

    def slice_sets(slices):
        seen: set[int] = set()
        for piece in slices:
            keys, sizes, found = [], [], []
            for text in piece.column(1).to_pylist():
                shingles = shingle_set(text)
                size = len(shingles)
                if size < LINK[0]:  # smaller sets link only when they are equal
                    continue
                key = _set_key(shingles)[0]
                if key in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                own = shingles[: size // LINK[1] + _spare(size)]
                found.append(own)
                keys += [key] * len(own)
                sizes += [size] * len(own)
            if keys:
                yield [np.concatenate(found).view(np.int64), keys, sizes]

    shared = keep_shared(map_batches(texts, slice_sets, "hash bigint, key bigint, size int"), "key")
    partner = F.ceil(F.col("size") * LINK[0] / LINK[1])
    keys = (
        shared.distinct()
        .groupBy("key", "size")
        .count()
        .where(F.col("count") >= 1 + F.floor(partner * 3 / 20))
        .select("key", F.col("size").cast("bigint").alias("n_shingles"))
    )
    chosen = classes.join(keys, ["key", "n_shingles"], "left_semi").select(F.col("first_id").alias("doc_id"))

    def whole_sets(slices):
        for piece in slices:
            found = [shingle_set(text).view(np.int64) for text in piece.column(1).to_pylist()]
            yield [piece.column(0), [len(one) for one in found], found]

    return materialize(
        map_batches(
            texts.join(chosen.distinct(), "doc_id", "left_semi"), whole_sets, "set_id bigint, size int, shingles array<bigint>"
        ),
        texts.sparkSession,
        "suspect-sets",
    )


def _candidate_lists(spark: SparkSession, suspects: DataFrame) -> DataFrame:
    """Lists (list_id, set_id, size) such that any two linked sets share one."""
    shingles = suspects.select("set_id", "size", F.explode("shingles").alias("hash"))
    shared = shingles.groupBy("hash").agg(F.count("*").alias("uses")).where("uses > 1")
    by_set = (
        shingles.join(shared, "hash")
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "hash"))).alias("shared"))
        # a linked set holds one of the rarest fifth and one more; those that no other set holds come first
        .withColumn("reach", F.expr(f"size div {LINK[1]} + 1 - (size - size(shared))"))
        .where("reach > 0")
        .withColumn("shared", F.slice("shared", 1, F.col("reach") + 1))
    )
    rare = materialize(by_set, spark, "rare-shingles")

    # a row of a list is compared once, with the list's pivot, however long the list is
    costs = (  # a row for each step of a quarter in size
        rare.groupBy(F.floor(F.log("size") / F.log(F.lit(1.25))).alias("step"))
        .agg(
            F.min("size").alias("from_size"),
            F.sum(F.expr("cast(size(shared) as bigint) * (size(shared) - 1) div 2")).alias("pairs"),
            F.sum("reach").alias("scans"),
        )
        .orderBy("step")
        .collect()
    )
    totals = [
        sum(row.pairs for row in costs[:step]) + sum(row.scans for row in costs[step:]) for step in range(len(costs) + 1)
    ]
    step = int(np.argmin(totals)) if costs else 0
    boundary = costs[step].from_size if step < len(costs) else 1 << 31
    hashes = F.transform("shared", lambda one: one["hash"])
    pairs = F.flatten(
        F.transform(
            hashes,
            lambda one, place: F.transform(
                F.slice(hashes, place + 2, F.size(hashes)), lambda other: F.xxhash64(F.least(one, other), F.greatest(one, other))
            ),
        )
    )
    singles = F.slice(hashes, 1, F.col("reach"))
    small = rare.where(F.col("size") < boundary).select(F.explode(pairs).alias("list_id"), "set_id", "size")
    large = rare.where(F.col("size") >= _smallest_partner(boundary)).select(
        F.explode(singles).alias("list_id"), "set_id", "size"
    )
    return materialize(small.unionByName(large), spark, "candidate-lists")


def _components(spark: SparkSession, suspects: DataFrame, lists: DataFrame) -> DataFrame:
    """The smallest set_id that each set reaches by links: set_id, component."""
    pivots = lists.groupBy("list_id").agg(F.max(F.struct("set_id", "size")).alias("pivot"))
    stars = materialize(
        lists.join(pivots, "list_id")
        .where("set_id != pivot.set_id")
        .select("set_id", "size", F.col("pivot.set_id").alias("other_id"), F.col("pivot.size").alias("other_size"))
        .distinct(),
        spark,
        "candidate-stars",
    )
    close = f"{LINK[1]} * least(size, other_size) >= {LINK[0]} * greatest(size, other_size)"
    links = materialize(_linked(suspects, stars.where(close).select("set_id", "other_id")), spark, "links")
    labels = suspects.select("set_id").join(connect(links).toDF("set_id", "component"), "set_id", "left")
    families = connect(stars.select("set_id", "other_id")).toDF("set_id", "family")
    members = materialize(
        labels.join(families, "set_id").select("set_id", F.coalesce("component", "set_id").alias("component"), "family"),
        spark,
        "candidate-families",
    )
    merged = connect(materialize(_compare_blocks(suspects, members), spark, "more-links")).toDF("component", "lowest")
    return members.join(merged, "component", "left").select(
        "set_id", F.coalesce("lowest", "component").alias("component")
    )


def _compare_blocks(suspects: DataFrame, members: DataFrame) -> DataFrame:
    """Links between different components of a family: component, other_component.

    A component that fills a block has blocks of its own; the rest of a family shares blocks.
    """
    owner = F.when(F.col("size") >= BLOCK_SETS, F.col("component").cast("string")).otherwise("")
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("size")).withColumn("owner", owner)
    owners = sizes.groupBy("family", "owner").agg(
        F.ceil(F.sum("size") / BLOCK_SETS).alias("n_blocks"), F.count("*").alias("components")
    )
    blocks = owners.select(
        "family", "owner", "components", F.explode(F.expr("sequence(1, n_blocks)")).alias("number")
    ).withColumn("block", F.concat_ws(":", "owner", "number"))
    others = blocks.select("family", F.col("owner").alias("other_owner"), F.col("block").alias("other"))
    uses = (
        blocks.join(others, "family")
        .where("block <= other and (owner != other_owner or components > 1)")
        .select("family", "block", "other", F.explode(F.array_distinct(F.array("block", "other"))).alias("own"))
        .select("family", F.col("own").alias("block"), F.concat_ws("/", "family", "block", "other").alias("pair"))
    )
    dealt = (
        members.join(sizes.select("component", "owner"), "component")
        .join(owners, ["family", "owner"])
        .withColumn("block", F.concat_ws(":", "owner", F.pmod(F.xxhash64("set_id"), "n_blocks") + 1))
        .join(uses, ["family", "block"])
        .select("set_id", "component", "pair")
        .join(suspects.select("set_id", "shingles"), "set_id")
    )
    schema = "component bigint, other_component bigint"

    def compare(table: pa.Table) -> pa.Table:
        components = table["component"].to_pylist()
        sets = [one.values.to_numpy() for one in table["shingles"]]
        linked = _linked_matrix(sets)
        lowest = {component: component for component in components}
        found = []
        for left, right in zip(*np.nonzero(np.triu(linked, 1)), strict=True):
            one, other = lowest[components[left]], lowest[components[right]]
            if one != other:  # the first link between two groups joins them
                found.append((min(one, other), max(one, other)))
                lowest = {name: min(one, other) if low in (one, other) else low for name, low in lowest.items()}
        columns = [[pair[side] for pair in found] for side in (0, 1)]
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["component", "other_component"])

    return dealt.groupBy("pair").applyInArrow(compare, schema)


def _linked_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Which of some sets link with which, as a square matrix of booleans."""
    sizes = np.array([len(one) for one in sets], dtype=np.int64)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, len(values), 4096):
        own = slice(*np.searchsorted(place, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[row[own], place[own] - first] = 1
        common += holds @ holds.T
    return LINK[1] * common >= LINK[0] * (sizes[:, None] + sizes - common)


def _linked(suspects: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs (set_id, other_id) of ``candidates`` that link."""

    def compare(slices):
        for piece in slices:
            ids, others = piece.column(0).to_pylist(), piece.column(1).to_pylist()
            kept = []
            for row, (left, right) in enumerate(zip(piece.column(2), piece.column(3), strict=True)):
                left, right = left.values.to_numpy(), right.values.to_numpy()
                common = len(np.intersect1d(left, right, assume_unique=True))
                if LINK[1] * common >= LINK[0] * (len(left) + len(right) - common):
                    kept.append(row)
            yield [[ids[row] for row in kept], [others[row] for row in kept]]

    sets = suspects.select("set_id", "shingles")
    both = candidates.join(sets, "set_id").join(sets.toDF("other_id", "other_shingles"), "other_id")
    return map_batches(
        both.select("set_id", "other_id", "shingles", "other_shingles"), compare, "set_id bigint, other_id bigint"
    )


def connect(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph reaches: node, lowest."""
    spark = edges.sparkSession
    one, other = edges.columns
    both = edges.toDF("node", "next").unionByName(edges.select(F.col(other).alias("node"), F.col(one).alias("next")))
    labels = materialize(
        both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("lowest")),
        spark,
        "lowest-nodes",
    )
    while True:
        near = both.join(labels.toDF("next", "seen"), "next").groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", "lowest", F.least("lowest", "seen").alias("seen"))
        ahead = labels.toDF("seen", "jump")  # what the lowest node so far has itself reached
        stepped = materialize(
            lower.join(ahead, "seen").select("node", F.least("seen", "jump").alias("lowest"), (F.least("seen", "jump") != F.col("lowest")).alias("changed")),
            spark,
            "lowest-nodes",
        )
        labels = stepped.select("node", "lowest")
        if stepped.where("changed").isEmpty():
            return labels
