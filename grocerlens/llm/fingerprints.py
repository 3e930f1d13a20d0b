"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph (line) is hashed to a wide vector and the vectors are summed, lane
by lane, modulo a power of two.  So the order of paragraphs doesn't matter, and a
paragraph is put into or taken out of a fingerprint by adding or subtracting its
own.  Sixteen 64-bit lanes hold a hash of the exact paragraph and tell whether
two documents are equal.  Another 256 lanes of 16 bits hold signed counts of the
paragraph's word triples; the cosine of two such vectors estimates how much of
their wording two documents share.
"""

from __future__ import annotations

from hashlib import shake_128

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grocerlens.llm.batches import map_batches
from grocerlens.llm.words import mix, word_hashes

EXACT_LANES = 16
WORD_LANES = 256
_EXACT_BYTES = 8 * EXACT_LANES


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text; a null text is empty, and that is one empty paragraph."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    digests = b"".join(shake_128(line).digest(_EXACT_BYTES) for line in lines)
    exact = np.frombuffer(digests, dtype="<u8").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)

    words = [line.split() for line in lines]
    sizes = np.array([len(line) for line in words])
    hashes = word_hashes([word for line in words for word in line])
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    triples = hashes.copy()
    for back, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        triples[back:] += np.where(place[back:] >= back, hashes[:-back], np.uint64(0)) * np.uint64(factor)
    triples = mix(triples)
    lanes = (triples >> np.uint64(1)) % np.uint64(WORD_LANES)
    signs = (triples & np.uint64(1)).astype(np.int64) * 2 - 1
    counts = np.bincount(lanes.astype(np.int64), weights=signs, minlength=WORD_LANES).astype(np.int64)
    return exact.astype("<u8").tobytes() + counts.astype("<i2").tobytes()


def combine(left: bytes, right: bytes, remove: bool = False) -> bytes:
    """The fingerprint of all paragraphs of both, or of ``left`` without those of ``right``."""
    join = np.subtract if remove else np.add
    exact = join(*(np.frombuffer(one[:_EXACT_BYTES], dtype="<u8") for one in (left, right)))
    counts = join(*(np.frombuffer(one[_EXACT_BYTES:], dtype="<i2") for one in (left, right)))
    return exact.tobytes() + counts.tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """0 to 1: about the share of wording in common; 1 for equal fingerprints."""
    if left == right:
        return 1.0
    a, b = (np.frombuffer(one[_EXACT_BYTES:], dtype="<i2").astype(np.float64) for one in (left, right))
    size = np.sqrt((a @ a) * (b @ b))
    return float(np.clip(a @ b / size, 0, 1)) if size else 0.0


def add_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint, in hexadecimal, of each text column of ``texts``.

    ``texts`` maps a text column to the name of its fingerprint's column; the text
    columns are left out of the result.
    """
    kept = [name for name in docs.columns if name not in texts and name not in texts.values()]
    schema = StructType(
        [*(docs.schema[name] for name in kept), *(StructField(name, StringType()) for name in texts.values())]
    )

    def run(slices):
        for piece in slices:
            yield [piece.column(name) for name in kept] + [
                [fingerprint(text).hex() for text in piece.column(name).to_pylist()] for name in texts
            ]

    return map_batches(docs, run, schema)


def likeness_of(left: str, right: str) -> Column:
    """The likeness of two columns of fingerprints in hexadecimal; null where one is null."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = zip(a, b, strict=True)
        return pd.Series(
            [None if x is None or y is None else likeness(bytes.fromhex(x), bytes.fromhex(y)) for x, y in pairs],
            dtype="float64",
        )

    return compare(left, right)
