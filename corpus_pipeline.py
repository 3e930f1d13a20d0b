"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, stored as Parquet, and its decisions
take effect: toxic texts, all but one of each group of near duplicates and texts
that hold benchmark items are left out, personal data is replaced, and what remains
is packed.  Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grocerlens.llm.decontamination import find_benchmark_items
from grocerlens.llm.jaccard_join import group_near_duplicates
from grocerlens.llm.packing import pack
from grocerlens.llm.private_data import replace_private_data
from grocerlens.llm.queries import TOXIC_SCORE, surrogate_key, word_tokenizer
from grocerlens.llm.toxicity import score_toxicity
from grocerlens.workspace import materialize, read_table


def leave_out_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score as ordinary text, by models of all labelled documents."""
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    copies = group_near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without a copy, exact or edited, of a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = replace_private_data(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096 that mix the sources evenly."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("toxicity", leave_out_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", leave_out_benchmark),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
