"""Hashing all words of a text at once against splitting it by a pattern."""

from __future__ import annotations

import re

import pytest

from grocerlens.llm.words import letter_word_hashes

# Made up for the test, half a surrogate pair included.
TEXTS = [
    None,
    "",
    " .,;\n",
    "The cat's CAT, the_cat 42",
    "İstanbul ΣΑΣ. ΟΔΟΣ ½² été",
    "half a pair: \ud800 x",
    "a" * 1_100_000 + " b a",
    "é ñ9 " * 300_000,
]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_words_have_equal_hashes_only_when_equal(text):
    words = re.findall(r"\w+", (text or "").lower())
    hashes = letter_word_hashes(text).tolist()
    assert len(hashes) == len(words)
    pairs = set(zip(words, hashes, strict=True))
    assert len(pairs) == len(set(words)) == len(set(hashes))
