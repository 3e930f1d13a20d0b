"""Every source has a queue of its own, however few documents or tokens it has."""

from __future__ import annotations

import numpy as np

from grocerlens.llm.packing import deal, pack
from grocerlens.llm.queries import word_tokenizer

DOCS = "doc_id bigint, text string, source string"


def packed(spark, rows, **options):
    pieces = pack(spark.createDataFrame(rows, DOCS), word_tokenizer(), **options).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    length = options.get("length", 4096)
    assert (pieces.sequence_id * length + pieces.offset == pieces.length.cumsum() - pieces.length).all()
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    return pieces


def test_two_long_books_among_many_short_texts_are_mixed(spark):
    # made-up texts: each book is one document that holds a quarter of all tokens
    rows = [(i, "word " * 20, "news") for i in range(2000)]
    rows += [(5000, "book " * 20_000, "one"), (5001, "tale " * 20_000, "two")]
    pieces = packed(spark, rows)
    shares = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum").iloc[:-1]
    assert shares.notna().all(axis=None) and (shares.max() - shares.min()).max() <= 3


def test_many_small_sites_are_mixed_in_every_sequence(spark):
    # made-up texts, 2,000 sites of 60 words each
    pieces = packed(spark, [(i, "page " * 60, f"site{i}") for i in range(2000)])
    sites = pieces.groupby("sequence_id").source.agg(list).iloc[:-1]
    assert all(len(set(own)) > 60 for own in sites)
    numbers = [np.mean([int(site[4:]) for site in own]) for own in sites]
    assert min(numbers) > 600 and max(numbers) < 1400  # not in the order of their ids


def test_sources_drawn_faster_run_out_first(spark):
    rows = [(i, "word " * 99, "ab"[i % 2]) for i in range(400)]
    pieces = packed(spark, rows, length=256, mixture={"a": 3.0})
    first = pieces[pieces.sequence_id < 50].groupby("source").length.sum()
    assert 2.9 < first["a"] / first["b"] < 3.1
    assert set(pieces[pieces.sequence_id > 120].source) == {"b"}


def test_a_queue_is_dealt_alike_in_any_stretches():
    for total, rate in ((10_000, 37.3), (10_000, 0.013), (5, 0.0001), (100_000, 4096.0)):
        begins, rounds = deal(0, total, total, rate, 0.4, 32)
        assert begins[0] == 0 and (np.diff(begins) > 0).all() and (np.diff(rounds) >= 0).all()
        assert rounds[-1] <= total / rate + 1
        edge = total // 3
        parts = [deal(0, edge, total, rate, 0.4, 32), deal(edge, total - edge, total, rate, 0.4, 32)]
        token_rounds = np.repeat(rounds, np.diff(np.append(begins, total)))
        again = [np.repeat(r, np.diff(np.append(b, end))) for (b, r), end in zip(parts, (edge, total), strict=True)]
        assert (np.concatenate(again) == token_rounds).all()
