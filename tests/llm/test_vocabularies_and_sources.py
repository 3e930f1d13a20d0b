"""Token counts, aligned tokens and the audit of sources against plain versions of the same."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from grocerlens.llm.queries import tokenizer_file, word_tokenizer
from grocerlens.llm.source_divergence import source_divergence
from grocerlens.llm.token_alignment import align_tokens, link_strength
from grocerlens.llm.token_counts import count_tokens
from grocerlens.llm.tokens import TextEncoder, tokenizer_spec
from grocerlens.workspace import materialize

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")

PARTS = ["a", "B", "The", " ", "  ", "\n", "\t", "'s", "ing", "12", "½", "é", "é", "J̌", "İ", "Σ", "東京", "😀", "\x1c"]
PARTS += ["\xa0", "​", "▁", "-", "</s>", "<|endoftext|>", "tion", "."]


def odd_texts(count: int) -> list[str | None]:
    """Made-up texts of pieces that tokenizers treat in special ways."""
    rng = random.Random(5)
    return [None, "", " ", "▁", "x" * 3000, "word " * 5000, *("".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(count))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", 1) for i, text in enumerate(odd_texts(600))]
    return spark.createDataFrame([*rows, (5, "again", "en", 2), (None, "no id", None, 3)], "doc_id bigint, text string, n_tokens string, links int")


@pytest.mark.parametrize(("path", "plain"), [(word_tokenizer(), False), (BYTES, True), (BYTES, False)])
def test_remembered_chunks_give_the_ids_of_whole_texts(path, plain):
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = plain
    texts = odd_texts(3000)
    for text, ids in zip(texts, TextEncoder(tokenizer_spec(path), 7, plain).encode(texts), strict=True):
        assert memoryview(ids).cast("I").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 7]


def test_token_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = Counter((row.doc_id, len((row.text or "").encode()), len(library.encode(row.text or ""))) for row in docs.collect())
    assert Counter(map(tuple, count_tokens(docs, PIECES).collect())) == expected
    assert count_tokens(docs.limit(0), PIECES).count() == 0


def tokens_by_end(ids: list[int], spell) -> dict[int, int]:
    """Each token's place by the offset where its bytes end."""
    ends, at = {}, 0
    for place, one in enumerate(ids):
        at += len(spell(one))
        ends[at] = place
    return ends


def test_alignment_equals_brute_force(docs):
    encoder = Tokenizer.from_file(BYTES)
    encoder.encode_special_tokens = True
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    spelled_a = TextEncoder(tokenizer_spec(BYTES)).token_bytes()

    def spell_b(one: int) -> bytes:
        piece = library.id_to_piece(one)
        return bytes([int(piece[3:5], 16)]) if library.is_byte(one) else piece.replace("▁", " ").encode()

    expected, links = {}, {}
    for row in docs.distinct().collect():
        a, b = encoder.encode(" " + (row.text or ""), add_special_tokens=False).ids, library.encode(row.text or "")
        if not row.text or b"".join(map(spell_b, b)) != (" " + row.text).encode():
            expected[row.doc_id, row.links], links[row.doc_id, row.links] = (0, 0, 0, ""), []
            continue
        ends_a, ends_b = tokens_by_end(a, spelled_a.__getitem__), tokens_by_end(b, spell_b)
        groups, first_a, first_b = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append((a[first_a : ends_a[end] + 1], b[first_b : ends_b[end] + 1]))
            first_a, first_b = ends_a[end] + 1, ends_b[end] + 1
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected[row.doc_id, row.links] = (len(a), len(b), len(groups), text)
        links[row.doc_id, row.links] = [(group[0][-1], group[1][-1]) for group in groups]
    counts = Counter(pair for own in links.values() for pair in own)
    highest = defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)

    found = materialize(align_tokens(docs, BYTES, PIECES))
    rows = link_strength(found).collect()
    result = Counter((row.doc_id, row.n_a, row.n_b, row.n_groups, row.groups, row.n_links, row.count_sum, row.n_best) for row in rows)
    assert result == Counter(
        (key[0], *value, len(own), sum(counts[pair] for pair in own), sum(counts[pair] == highest[pair[1]] for pair in own))
        for (key, value), own in zip(expected.items(), links.values(), strict=True)
    )
    assert link_strength(found.limit(0)).count() == 0


def test_source_divergence_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["the", "The", "Ünder", "ünder", "ÜNDER", "a1b", "東京", "x'y", *(f"w{c}" for c in "abcdefghijklmnop")]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s", "t", "ü", None])) for _ in range(120)]
    rows += [(None, "fr", "s"), ("", "fr", "t"), ("once", "es", "s"), ("the the the", "de", "only"), (". 1", "en", "empty")]
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = "".join(c if c.isalpha() or not c.isascii() else " " for c in lowered).split()
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    expected = set()
    for (lang, source), own in counts.items():
        kept = [term for term, docs in in_docs[lang].items() if docs >= 3]

        def shares(*sources, kept=kept, lang=lang):
            total = sum((counts[lang, one] for one in sources), Counter())
            size = sum(total[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (total[term] + 1) // size for term in kept}

        others = [one for of_lang, one in counts if of_lang == lang]
        p, q = shares(source), shares(*others)
        pairs = []
        for other in others:
            if other != source:
                of_other = shares(other)
                pairs.append((-sum((p[term] - of_other[term]) ** 2 // of_other[term] for term in kept), other))
        terms = [(-((p[term] - q[term]) ** 2 // q[term]), term) for term in kept if own[term] and p[term] > q[term]]
        for part, found in (("pair", pairs), ("term", terms)):
            for rank, (value, item) in enumerate(sorted(found, key=lambda one: (one[0], one[1].encode())), 1):
                expected.add((lang, source, part, item, -value, rank))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, n int")
    result = source_divergence(docs).collect()
    assert len(result) == len(expected) and set(map(tuple, result)) == expected
    assert source_divergence(docs.limit(0)).count() == 0
