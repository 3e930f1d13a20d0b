"""Removing passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  Every window whose words also
start anywhere else, in another document or the same, is removed with all the
words it covers.

Comparing the windows of all texts at once would move each word's hash through a
shuffle twice.  Instead each window is represented by an anchor: of the shorter runs
of words inside it, the one with the smallest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so few anchors stand for many
windows.  Only windows whose anchor occurs more than once are then compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.batches import keep_shared, map_batches
from grocerlens.llm.words import run_hashes, word_hashes


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, parted by ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's runs of ``anchor`` words, and for each window the smallest in it."""
    runs = run_hashes(hashes, anchor)
    width = window - anchor + 1
    return runs, _least(runs, width) if len(runs) >= width else runs[:0]


def _anchor_places(runs: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """The runs that are the smallest of some window."""
    edge = np.zeros(width - 1, dtype=np.uint64)
    around = np.concatenate([edge, least, edge])
    return runs[~_least(~around, width) == runs]  # the largest of the windows' minima that hold the run


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) all words in windows that occur more than once.

    Windows are judged on the texts as given.  Returns one row for each document:
    doc_id, n_words, n_removed and text, the words that are left, joined by one
    space.  Words are parted by ASCII white space and compared as written.  Texts
    shorter than a window, empty and null ones (no words) lose nothing.  Doc_ids must
    differ; a null doc_id's text is kept whole, though its windows count.
    """
    anchor = max(window * 4 // 7, 1)
    width = window - anchor + 1
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def find_anchors(slices):
        for piece in slices:
            ids, found = [], []
            for doc_id, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                runs, least = window_anchors(word_hashes(split_words(text)), window, anchor)
                if len(least):
                    places = _anchor_places(runs, least, width)
                    found.append(places)
                    ids += [doc_id] * len(places)
            if ids:
                yield [np.concatenate(found).view(np.int64), ids]

    anchors = keep_shared(map_batches(texts, find_anchors, "hash bigint, doc_id bigint"))
    by_doc = anchors.groupBy("doc_id").agg(F.collect_set("hash").alias("anchors"))
    suspects = texts.join(by_doc, "doc_id", "left")  # all texts, so that both joins share one shuffle of them

    def find_windows(slices):
        for piece in slices:
            ids, starts, found = [], [], []
            for doc_id, text, shared in zip(*(column.to_pylist() for column in piece.columns), strict=True):
                if not shared:
                    continue
                hashes = word_hashes(split_words(text))
                least = window_anchors(hashes, window, anchor)[1]
                at = np.flatnonzero(np.isin(least, np.array(shared, dtype=np.int64).view(np.uint64)))
                found.append(run_hashes(hashes, window)[at])
                starts.append(at)
                ids += [doc_id] * len(at)
            if ids:
                yield [np.concatenate(found).view(np.int64), ids, np.concatenate(starts)]

    windows = keep_shared(map_batches(suspects, find_windows, "hash bigint, doc_id bigint, start int"))
    spans = windows.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def remove(slices):
        for piece in slices:
            rows = []
            for doc_id, text, starts in zip(*(column.to_pylist() for column in piece.columns), strict=True):
                words = split_words(text)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                if starts:
                    np.add.at(change, starts, 1)
                    np.subtract.at(change, np.array(starts) + window, 1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                left = b" ".join([words[i] for i in kept]).decode("utf-8", "surrogatepass")
                rows.append((doc_id, len(words), len(words) - len(kept), left))
            yield list(zip(*rows, strict=True))

    return map_batches(
        texts.join(spans, "doc_id", "left"), remove, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
