"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.workspace import materialize


def assign_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Put ``docs`` (doc_id, text), in doc_id order, into ``n_shards`` of nearly equal bytes.

    Documents are dealt to ranges of doc_id; each range's total gives the bytes
    before the next, and within a range a running sum gives the bytes before each
    document.  The document goes to the shard in which its middle byte falls, so a
    shard is off its target by half a document at each end at most.

    Returns doc_id, size (UTF-8 bytes of the text and one for its end), text_crc32
    (of those bytes), shard (from 0) and slot (position in the shard, from 0).  A
    null text has no bytes.  A null doc_id sorts first; repeated rows each count.
    With fewer documents than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = (
        docs.select(
            F.col("doc_id").cast("bigint"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
        .repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    stored = materialize(sized, docs.sparkSession, "document-sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = (  # one row for each range
        stored.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("docs"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
            F.sum("bytes").over(everything).alias("all_bytes"),
        )
    )
    in_part = Window.partitionBy("part").orderBy("doc_id", "size", "text_crc32")
    through = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(through) - F.expr("size - size div 2")
    placed = stored.join(F.broadcast(parts), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("docs_before") + F.row_number().over(in_part) - 1).alias("position"),
        F.floor(middle.cast("decimal(38,0)") * n_shards / F.col("all_bytes")).cast("int").alias("shard"),
    )
    placed = materialize(placed, docs.sparkSession, "document-shards")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
