"""Token ids in bit-packed blocks: a compact store with random access.

Each id takes the bits that the largest id of the vocabulary needs.  A row of
the store is a block of whole documents: the packed ids, the documents and
where each begins in the block.  Id ``i`` of a block lies at bit ``i * width``,
so NumPy unpacks any range of a block at once.  The blocks are stored as
Parquet, which Spark writes atomically and reads from any storage.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grocerlens.llm.batches import map_batches
from grocerlens.llm.tokens import text_encoder, tokenizer_spec

BLOCK_SCHEMA = (
    "file int, block int, first_id bigint, n_ids bigint, width int, "
    "doc_ids array<bigint>, doc_starts array<bigint>, packed binary"
)


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.arange(width, dtype=np.uint64)
    parts = []
    for first in range(0, len(ids), 1 << 16):  # a multiple of 8 ids fills whole bytes
        part = ids[first : first + (1 << 16)].astype(np.uint64)
        parts.append(np.packbits(((part[:, None] >> bits) & np.uint64(1)).astype(np.uint8), bitorder="little").tobytes())
    return b"".join(parts)


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded) of a packed block, as unsigned 32-bit integers."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(packed, f"<u{size}", stop - start, start * size).astype("<u4")
    first_byte = start * width // 8
    last_byte = (stop * width + 7) // 8
    data = np.frombuffer(packed[first_byte:last_byte] + bytes(8), dtype=np.uint8)
    bit = np.arange(start, stop, dtype=np.int64) * width - first_byte * 8
    value = np.zeros(stop - start, dtype=np.uint64)
    for byte in range((width + 14) // 8):
        value |= data[(bit >> 3) + byte].astype(np.uint64) << np.uint64(8 * byte)
    return ((value >> (bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def write_token_blocks(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, block_ids: int = 1 << 16
) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write blocks in ascending doc_id order.

    A null or empty text is stored as its end id alone; a null doc_id sorts first.
    Repeated rows are stored as often as they come.  A block closes once it
    holds ``block_ids`` ids; a longer document is a block of its own or ends one.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    def pack(slices):
        encoder = text_encoder(spec.value, end_id)
        width = encoder.largest_id.bit_length()
        file = TaskContext.get().partitionId()
        block, before, names, ids, size = 0, 0, [], [], 0

        def row():
            lengths = [len(one) // 4 for one in ids]
            starts = np.concatenate([[0], np.cumsum(lengths)]).tolist()
            packed = pack_ids(np.frombuffer(b"".join(ids), dtype="<u4"), width)
            return [[file], [block], [before], [size], [width], [names], [starts], [packed]]

        for docs_slice in slices:
            encoded = encoder.encode(docs_slice.column(1).to_pylist())
            for name, own in zip(docs_slice.column(0).to_pylist(), encoded, strict=True):
                names.append(name)
                ids.append(own)
                size += len(own) // 4
                if size >= block_ids:
                    yield row()
                    block, before, names, ids, size = block + 1, before + size, [], [], 0
        if ids:
            yield row()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_batches(ordered, pack, BLOCK_SCHEMA).write.parquet(folder)


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    def unpack(slices):
        for blocks_slice in slices:
            for block in blocks_slice.to_pylist():
                starts = np.array(block["doc_starts"], dtype=np.int64)
                ids = unpack_ids(block["packed"], block["width"], 0, block["n_ids"]).tobytes()
                cut = [ids[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield [
                    [block["file"]] * len(cut),
                    block["doc_ids"],
                    block["first_id"] + starts[:-1],
                    np.diff(starts),
                    cut,
                ]

    in_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (  # one row for each file
        blocks.groupBy("file")
        .agg(F.sum("n_ids").alias("file_ids"))
        .select("file", F.coalesce(F.sum("file_ids").over(in_order), F.lit(0)).alias("file_start"))
    )
    docs = map_batches(
        blocks, unpack, "file int, doc_id bigint, start_in_file bigint, n_tokens bigint, ids binary"
    )
    return docs.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )
