"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir).

They apply the operators of this package to whole tables and digest what those
return, so that results of different runs can be compared in a few columns.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grocerlens.llm import (
    chat_format,
    decontamination,
    jaccard_join,
    packing,
    private_data,
    repeated_spans,
    shards,
    source_divergence,
    token_alignment,
    token_blocks,
    token_counts,
    toxicity,
)
from grocerlens.workspace import materialize, new_output_dir, read_table

#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The word-end BPE vocabulary."""
    return tokenizer_file("word_bpe_49k.json")


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token blocks and digest what is read back."""
    folder = new_output_dir(spark, "token-blocks")
    token_blocks.write_token_blocks(read_table(spark, tables_dir, "documents"), word_tokenizer(), folder)
    return token_blocks.read_token_blocks(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row for each piece."""
    return digest_pieces(packing.pack(read_table(spark, tables_dir, "documents"), word_tokenizer()))


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into eight contiguous shards of nearly equal bytes."""
    return shards.assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and digest the turns and the loss mask read back from the text."""
    read_back = chat_format.format_conversations(turns).select(
        "conv_id",
        chat_format.parse(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "round_trip",
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "round_trip",
    )


#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.7


def _held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from two thirds of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out("doc_id"))
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, copied or edited, with the item and score."""
    return decontamination.find_benchmark_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``spark.grocerlens.surrogateKey``, or a new random key."""
    return spark.conf.get("spark.grocerlens.surrogateKey", None) or secrets.token_hex(16)


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return private_data.replace_private_data(docs, surrogate_key(spark))


def without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every repeated run of 35 words from all documents and digest what is left."""
    return repeated_spans.remove_repeated_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return jaccard_join.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over all documents, with how usual their links are."""
    aligned = token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = materialize(aligned.select("*", digest).drop("groups"), name="aligned-tokens")
    return token_alignment.link_strength(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the piece vocabulary's tokens of all documents and mark those beyond one sequence."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of all sources differs within each language."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
