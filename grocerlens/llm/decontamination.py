"""Finding benchmark items, copied or edited, in training documents.

Every run of three words of a test item is a possible seed.  Each place of a text
where several of an item's seeds lie close together is aligned with the item
(Smith-Waterman over words), so replaced, dropped and added words lower the score a
little instead of hiding the copy.  An edited copy may have lost any of the seeds,
so all of them count, common phrases too; a place that has too few of the item's
words for the score asked for is passed over without aligning it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.batches import map_batches
from grocerlens.llm.words import letter_word_hashes, run_hashes
from grocerlens.workspace import materialize

MATCHES = "doc_id bigint, item_id bigint, score double, first_word int, last_word int"
SEED_WORDS = 3
#: Seeds of one item that must lie together before it is aligned.
LEAST_SEEDS = 2
MATCH, MISMATCH, GAP = 2, -1, -1
#: Items compared in one pass over the documents.
BLOCK_ITEMS = 20_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of an item with a passage, both as word hashes.

    Returns the score as a share of what the whole item would reach, and the first
    and last word (excluded) of the passage that take part.
    """
    size = len(passage)
    steps = np.arange(size + 1) * GAP
    row, begin = np.zeros(size + 1), np.arange(size + 1)
    best = (0.0, 0, 0)
    for word in item:
        across = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        down = row[1:] + GAP
        new = np.concatenate([[0.0], np.maximum(np.maximum(across, down), 0)])
        source = np.concatenate([[0], np.where(across >= down, begin[:-1], begin[1:])])
        source = np.where(new > 0, source, np.arange(size + 1))
        run = np.maximum.accumulate(new - steps)  # gaps in the item: from the best cell on the left
        from_cell = np.maximum.accumulate(np.where(new - steps >= run, np.arange(size + 1), 0))
        row, begin = run + steps, source[from_cell]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(begin[end]), end)
    return best[0] / (MATCH * max(len(item), 1)), best[1], best[2]


class _Items:
    """Items of one block with an index of their seeds."""

    def __init__(self, rows: list):
        self.ids = [row.item_id for row in rows]
        self.words = [letter_word_hashes(row.text) for row in rows]
        self.sizes = np.array([len(words) for words in self.words], dtype=np.int64)
        seeds = [np.unique(run_hashes(words, SEED_WORDS)) for words in self.words]
        item = np.repeat(np.arange(len(rows)), [len(own) for own in seeds])
        seeds = np.concatenate([np.zeros(0, dtype=np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.item = item[order]
        self.distinct, self.first = np.unique(seeds[order], return_index=True)
        self.last = np.append(self.first[1:], len(seeds))
        # which leading bits occur: rules out nearly all other seeds before the search
        bits = (16 * len(self.distinct)).bit_length()
        self.shift = np.uint64(64 - max(bits, 1))
        self.leading = np.zeros(1 << max(bits, 1), dtype=bool)
        self.leading[self.distinct >> self.shift] = True

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``seeds`` holds an indexed seed, and that seed's place in ``distinct``."""
        if not len(self.distinct):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(self.leading[seeds >> self.shift])
        place = np.minimum(np.searchsorted(self.distinct, seeds[at]), len(self.distinct) - 1)
        equal = self.distinct[place] == seeds[at]
        return at[equal], place[equal]

    def places(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first seed, last seed) of each place where enough of an item's seeds lie together."""
        at, place = self.find(run_hashes(words, SEED_WORDS))
        sizes = self.last[place] - self.first[place]
        where = np.repeat(at, sizes)
        step = np.arange(len(where)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        item = self.item[np.repeat(self.first[place], sizes) + step]
        order = np.lexsort((where, item))
        where, item = where[order], item[order]
        apart = (np.diff(item) != 0) | (np.diff(where) > self.sizes[item[1:]])
        edges = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(where)]])
        enough = np.diff(edges) >= LEAST_SEEDS
        first, last = edges[:-1][enough], edges[1:][enough] - 1
        return list(zip(item[first].tolist(), where[first].tolist(), where[last].tolist(), strict=True))

    def matches(self, text: str | None, least_score: float) -> list[tuple]:
        """(item_id, score, first word, last word) of each item found in a text."""
        words = letter_word_hashes(text)
        best: dict[int, tuple[float, int, int]] = {}
        for own, first_seed, last_seed in self.places(words):
            target = self.words[own]
            first = max(first_seed - len(target), 0)
            passage = words[first : last_seed + SEED_WORDS + len(target)]
            if np.isin(target, passage).mean() < least_score:  # the score if all these words aligned
                continue
            score, begin, end = align(target, passage)
            if score >= least_score:
                best[own] = max(best.get(own, (0.0, 0, 0)), (score, first + begin, first + end))
        return [(self.ids[own], *match) for own, match in best.items()]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    One row for each document and item whose best alignment reaches ``least_score``
    (1: the whole item, word for word): doc_id, item_id, score, and the first and
    last word (excluded) of the place.  Null and empty texts match nothing, and so
    do items of under four words, which hold too few seeds.  Repeated rows are
    reported as often as they come.  Items are compared in blocks, each against all
    documents, so any number of them fits into memory.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    n_blocks = -(-items.count() // BLOCK_ITEMS)
    blocks = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n_blocks, 1))))
    found = spark.createDataFrame([], MATCHES)
    for number in range(n_blocks):
        block = _Items(blocks.where(F.col("block") == number).drop("block").collect())
        found = found.unionByName(_find_block(docs, block, least_score))
    return found


def _find_block(docs: DataFrame, items: _Items, least_score: float) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(items)

    def find(slices):
        for piece in slices:
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True)
                for match in shared.value.matches(text, least_score)
            ]
            if rows:
                yield list(zip(*rows, strict=True))

    return materialize(map_batches(docs, find, MATCHES), spark, "benchmark-matches")
