"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

#: An odd multiplier and its inverse modulo 2**64, for hashes of runs of words.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, 1 << 15), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """``values`` scrambled one to one, so that their order is as good as random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


#: Characters of a text handled at once; a slice ends at the next blank.
_SLICE_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """Whether each code point is a letter, a digit or an underscore."""
    points = range(sys.maxunicode + 1)
    found = np.fromiter((chr(point).isalnum() for point in points), dtype=bool, count=len(points))
    found[ord("_")] = True
    return found


def letter_word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of letters, digits and underscores, in lower case."""
    return word_start_hashes(text, None)[0]


def word_start_hashes(text: str | None, *letters: int | None) -> list[np.ndarray]:
    """For each of ``letters``, hashes of all words by so many first characters (None: all).

    A word is hashed as a polynomial of its characters, all words of a text at once.
    """
    text, found, first = text or "", [[np.zeros(0, dtype=np.uint64)] for _ in letters], 0
    while first < len(text):
        last = text.find(" ", first + _SLICE_CHARS)
        last = len(text) if last < 0 else last
        codes = np.frombuffer(text[first:last].lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        inside = _word_characters()[codes]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if len(edges):
            sizes = edges[1::2] - edges[::2]
            starts = np.cumsum(sizes) - sizes
            places = np.arange(sizes.sum()) - np.repeat(starts, sizes)
            characters = codes[inside] * _power(_BASE, int(sizes.max()) + 1)[places + 1]
            for own, count in zip(found, letters, strict=True):
                kept = characters if count is None else np.where(places < count, characters, np.uint64(0))
                own.append(mix(np.add.reduceat(kept, starts)))
        first = last
    return [np.concatenate(own) for own in found]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:count]) * _power(_INVERSE, count))
