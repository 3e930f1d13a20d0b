"""Packing documents into fixed-length sequences with a steady mixture of sources.

The documents of a source form a queue.  Deficit round-robin serves the queues: in
each round, of one sequence's length, a queue may give its share.  A queue whose
share is only a few tokens saves it up until it can give a readable piece; such small
queues take turns, each from a point of its own.  Laid end to end, the rounds are cut
into sequences, so each sequence holds the target proportions until a queue runs out;
the others then share its place.

In which round a token is given follows from its place in the queue and the queue's
rate alone.  So a task can deal any document to its rounds by itself: no queue is
walked through in one task, deficits carry across sequences and partitions, and any
number of sources has queues of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.llm.batches import map_batches
from grocerlens.llm.tokens import text_encoder, tokenizer_spec
from grocerlens.workspace import materialize

#: A queue gives no fewer tokens at a time than a sequence's length by this.
MOST_PIECES = 128
#: Rounds are put in order in stretches of at least so many, and in at most so many stretches.
LEAST_ROUNDS, MOST_STRETCHES = 256, 1 << 16

PIECES = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def deal(first: int, count: int, total: int, rate: float, phase: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``count`` tokens from ``first`` on are cut in a queue of ``total``, and the round of each piece.

    ``rate`` is the queue's share of a round in tokens, ``phase`` (0 to 1) where in its first
    turn a small queue begins, ``least`` what a queue gives at least, if it has as much.
    """
    grain = max(rate, float(min(least, total)))
    turns = np.arange(max(int(first / grain) - 1, 0), int((first + count) / grain) + 3)
    begins = np.ceil(turns * grain).astype(np.int64)
    own = (begins[1:] > first) & (begins[:-1] < first + count) & (begins[1:] > begins[:-1])
    turns = turns[:-1][own]
    rounds = turns if grain == rate else ((turns + phase) * grain / rate).astype(np.int64)
    return np.maximum(begins[:-1][own], first), rounds


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 4096,
    end_id: int = 2,
    mixture: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text, source) into sequences of ``length`` tokens.

    Returns one row for each piece of a document: where it starts there, its
    length and ids (little-endian unsigned 32-bit), the document's token count,
    and the sequence and offset where it lies.  Only the last sequence can be
    shorter.  By default every sequence mixes the sources as the whole corpus does;
    ``mixture`` names sources to be drawn faster (a factor over 1) or slower.  A null
    text is empty and has its end id only; documents without a source share a queue
    with those whose source is empty.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_spec(tokenizer_path))
    least = max(length // MOST_PIECES, 1)
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.col("source").cast("string"),
    )

    def encode(slices):
        encoder = text_encoder(spec.value, end_id)
        width = 2 if encoder.largest_id < 1 << 16 else 4
        part, before = TaskContext.get().partitionId(), {}  # tokens of each source so far
        for piece in slices:
            encoded = encoder.encode(piece.column("text").to_pylist())
            queues = [source or "" for source in piece.column("source").to_pylist()]
            sizes, starts = [len(ids) // 4 for ids in encoded], []
            for queue, size in zip(queues, sizes, strict=True):
                starts.append(before.get(queue, 0))
                before[queue] = starts[-1] + size
            ids = encoded if width == 4 else [np.frombuffer(one, "<u4").astype("<u2").tobytes() for one in encoded]
            yield [[part] * len(ids), queues, starts, piece.column("doc_id"), piece.column("source"), sizes, ids]

    stored = materialize(
        map_batches(
            docs,
            encode,
            "part int, queue string, start_in_part bigint, doc_id bigint, source string, doc_tokens bigint, ids binary",
        ),
        spark,
        "token-queues",
    )
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # a queue has one row for each task that encoded documents of it
        stored.groupBy("queue", "part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("part_start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .withColumn("total", F.sum("tokens").over(Window.partitionBy("queue")))
    )
    factor = F.lit(1.0)
    for name, value in (mixture or {}).items():
        factor = F.when(F.col("queue") == name, F.lit(float(value))).otherwise(factor)
    parts = materialize(parts.withColumn("factor", factor), spark, "queue-parts")
    whole = parts.agg(F.sum(F.col("tokens") * F.col("factor")).alias("weight"), F.max(1 / F.col("factor")).alias("slowest")).first()
    weight = whole.weight or 1.0
    stretch = max(LEAST_ROUNDS, int(weight / length * (whole.slowest or 1.0) / MOST_STRETCHES) + 1)
    placed = stored.join(parts, ["queue", "part"]).select(
        (F.col("part_start") + F.col("start_in_part")).alias("at"),
        "doc_tokens",
        "total",
        F.least(F.col("total") * F.col("factor") / weight * length, F.lit(float(length))).alias("rate"),
        F.xxhash64("queue").alias("queue"),
        "doc_id",
        "source",
        "ids",
    )

    def dealt(piece):
        columns = [piece.column(i).to_pylist() for i in range(5)]
        for row, (at, size, total, rate, queue) in enumerate(zip(*columns, strict=True)):
            phase = (queue & 0xFFFFFFFF) / 2**32
            begins, rounds = deal(at, size, total, rate, phase, least)
            yield row, at, begins, np.diff(np.append(begins, at + size)), rounds

    def measure(slices):
        for piece in slices:
            found = [(rounds // stretch, sizes) for _, _, _, sizes, rounds in dealt(piece)]
            stretches, place = np.unique(np.concatenate([one for one, _ in found]), return_inverse=True)
            yield [stretches, np.bincount(place, weights=np.concatenate([sizes for _, sizes in found])).astype(np.int64)]

    sizes = (  # at most about MOST_STRETCHES rows
        map_batches(placed.select("at", "doc_tokens", "total", "rate", "queue"), measure, "stretch bigint, tokens bigint")
        .groupBy("stretch")
        .agg(F.sum("tokens").alias("tokens"))
    )
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("stretch", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def cut(slices):
        for piece in slices:
            rows, ats, starts, lengths, turns, ids = [], [], [], [], [], []
            texts = piece.column("ids")
            for row, at, begins, sizes, rounds in dealt(piece):
                own = texts[row].as_py()
                width = len(own) // int(sizes.sum())
                rows += [row] * len(begins)
                ats += begins.tolist()
                starts += (begins - at).tolist()
                lengths += sizes.tolist()
                turns += rounds.tolist()
                ids += [own[width * a : width * b] for a, b in zip(begins - at, begins - at + sizes, strict=True)]
            of_doc = [piece.column(name).take(pa.array(rows, pa.int64())) for name in ("queue", "doc_id", "source", "doc_tokens")]
            yield [[turn // stretch for turn in turns], turns, ats, *of_doc, starts, lengths, ids]

    pieces = map_batches(
        placed,
        cut,
        "stretch bigint, round bigint, at bigint, queue bigint, doc_id bigint, source string, "
        "doc_tokens bigint, start bigint, length bigint, ids binary",
    )
    ordered = (
        pieces.join(F.broadcast(bases), "stretch")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "round", "queue", "at", "start")
        .select("stretch", "base", "doc_id", "source", "doc_tokens", "start", "length", "ids")
    )

    def lay(slices):
        last, position = None, 0
        for piece in slices:
            found = []
            for stretch_id, base, doc_id, source, doc_tokens, start, size, ids in zip(
                *(column.to_pylist() for column in piece.columns), strict=True
            ):
                if stretch_id != last:
                    last, position = stretch_id, base
                wide = ids if len(ids) == 4 * size else np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                done = 0
                while done < size:  # a piece ends where its sequence does
                    here = min(size - done, length - position % length)
                    own = wide[4 * done : 4 * (done + here)]
                    found.append((doc_id, source, start + done, here, doc_tokens, position // length, position % length, own))
                    done += here
                    position += here
            yield list(zip(*found, strict=True))

    return map_batches(ordered, lay, PIECES)
