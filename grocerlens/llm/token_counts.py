"""Token counts of documents, without making the tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grocerlens.llm.batches import map_batches
from grocerlens.llm.transducer import token_counter


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), its ``n_bytes`` in UTF-8 and its ``n_tokens``.

    Tokens are those that sentencepiece gives for the model, without added ones.  A null
    or empty text has none, and repeated rows are counted one by one.  Other columns are
    left out.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(slices):
        counter = token_counter(model.value)
        for piece in slices:
            texts = piece.column(1).to_pylist()
            sizes = [len(text.encode()) if text else 0 for text in texts]
            yield [piece.column(0), sizes, counter.count(texts)]

    return map_batches(docs.select("doc_id", "text"), count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
