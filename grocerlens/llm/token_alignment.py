"""Two tokenizers' tokens of the same texts, aligned by the bytes they cover.

Knowledge carried from one vocabulary to another (distillation, merged models, moved
embeddings) needs to know which tokens stand for the same stretch of text, and which
pairs of tokens usually do.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.batches import map_batches
from grocerlens.llm.tokens import PieceEncoder, TextEncoder, text_encoder, tokenizer_spec

#: Tokens of one side aligned at once; a longer text is aligned alone.
BATCH_TOKENS = 1 << 17

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, links array<bigint>, groups string"


class _Side:
    """What one vocabulary's ids stand for: their bytes, and how they are written in groups."""

    def __init__(self, pieces: list[bytes], first: str):
        self.pieces = pieces
        self.sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
        self.written = [mark + str(i) for mark in (first, ",") for i in range(len(pieces))]


@lru_cache(maxsize=1)
def _sides(spec: str, model: bytes) -> tuple[TextEncoder, _Side, PieceEncoder, _Side]:
    """The encoder and vocabulary of each side, kept from task to task."""
    encoder, pieces = text_encoder(spec, plain_specials=True), PieceEncoder(model)
    return encoder, _Side(encoder.token_bytes(), ";"), pieces, _Side(pieces.token_bytes, "|")


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each start of ``tokens``, the token of ``others`` that covers it.

    Offsets run on from one document to the next, so they say which document is meant.
    """
    return pd.merge_asof(tokens, others, left_on=tokens.columns[0], right_on=others.columns[0])


def align_batch(sizes_a: list[np.ndarray], sizes_b: list[np.ndarray]) -> tuple[pd.DataFrame, list[pd.DataFrame]]:
    """Overlaps of the tokens of some documents, and the tokens with their groups.

    Both sides' bytes of a document are the same; ``sizes`` are the bytes of each token.
    Overlaps hold the positions ``a`` and ``b`` of two tokens and whether they end together
    (``link``).  A group ends with each link.
    """
    sides = []
    for name, sizes in (("a", sizes_a), ("b", sizes_b)):
        joined = np.concatenate(sizes)
        ends = np.cumsum(joined)
        sides.append(pd.DataFrame({f"start_{name}": ends - joined, f"end_{name}": ends, name: np.arange(len(joined))}))
    a, b = sides
    others = covering(b, a)
    # tokens that start together are found from both sides
    overlaps = pd.concat([covering(a, b), others[others["start_a"] != others["start_b"]]])
    overlaps = overlaps.assign(link=overlaps["end_a"] == overlaps["end_b"]).sort_values("a", kind="stable")
    group_ends = overlaps.loc[overlaps["link"], "end_a"].to_numpy()
    for side, name in zip(sides, "ab", strict=True):
        side["group"] = np.searchsorted(group_ends, side[f"end_{name}"].to_numpy())
    return overlaps, sides


def _written(ids: np.ndarray, groups: np.ndarray, side: _Side) -> np.ndarray:
    """Places in ``side.written``: the first token of a group opens it, others follow a comma."""
    follows = np.diff(groups, prepend=-1) == 0
    return ids + follows * len(side.pieces)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens of two tokenizers over each text of ``docs`` (doc_id, text).

    Side a encodes a blank and the text with a byte-level vocabulary of ``tokenizers``; side
    b the text with a sentencepiece model, which puts that blank itself.  A document gets
    the number of tokens of each side, of groups (stretches between offsets where both
    sides end a token) and of overlapping pairs.  ``links`` has, for each pair that ends
    together, the id of a times 2**32 plus that of b.  ``groups`` reads ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a side doesn't spell out byte for byte, have no
    tokens: zeros, no links and an empty string.  Repeated rows are aligned one by one.
    """
    context = docs.sparkSession.sparkContext
    with open(piece_model, "rb") as file:
        files = context.broadcast((tokenizer_spec(byte_vocabulary), file.read()))

    def align(slices):
        encoder, side_a, pieces, side_b = _sides(*files.value)
        written = side_a.written + side_b.written

        def finish(texts: list[tuple[int | None, np.ndarray, np.ndarray]]) -> list:
            """Columns of some documents, of which each has its id and the ids of both sides."""
            own = [one for one in texts if len(one[1])]
            rows = {at: (0, 0, 0, 0, [], "") for at in range(len(texts))}
            if own:
                overlaps, (a, b) = align_batch([side_a.sizes[one[1]] for one in own], [side_b.sizes[one[2]] for one in own])
                ids_a, ids_b = (np.concatenate([one[side] for one in own]) for side in (1, 2))
                linked = overlaps[overlaps["link"]]
                links = (ids_a[linked["a"].to_numpy()] << 32) + ids_b[linked["b"].to_numpy()]
                ends_a = np.cumsum([len(one[1]) for one in own])
                overlap_ends, link_ends = (np.searchsorted(found["a"], ends_a) for found in (overlaps, linked))
                written_a, written_b = _written(ids_a, a["group"].to_numpy(), side_a), _written(ids_b, b["group"].to_numpy(), side_b)
                # tokens in order of group and side; b's places in the joint list follow a's
                order = np.argsort(np.concatenate([a["group"] * 2, b["group"] * 2 + 1]), kind="stable")
                places = np.concatenate([written_a, written_b + len(side_a.written)])[order]
                ends = np.cumsum([len(one[1]) + len(one[2]) for one in own])
                position = [at for at, one in enumerate(texts) if len(one[1])]
                for at, one, first, last, first_link, last_link, overlapping in zip(
                    position, own, [0, *ends[:-1]], ends, [0, *link_ends[:-1]], link_ends, np.diff(overlap_ends, prepend=0), strict=True
                ):
                    text = "".join(map(written.__getitem__, places[first:last].tolist()))[1:]
                    rows[at] = (len(one[1]), len(one[2]), last_link - first_link, overlapping, links[first_link:last_link], text)
            return [[one[0] for one in texts], *map(list, zip(*rows.values(), strict=True))]

        waiting, tokens = [], 0
        for piece in slices:
            texts = [text or "" for text in piece.column(1).to_pylist()]
            encoded = zip(encoder.encode([" " + text for text in texts]), pieces.encode(texts), strict=True)
            for doc_id, text, (ids_a, ids_b) in zip(piece.column(0).to_pylist(), texts, encoded, strict=True):
                if not text or ids_b is None:
                    ids_a = ids_b = b""
                ids_a, ids_b = (np.frombuffer(ids, "<u4").astype(np.int64) for ids in (ids_a, ids_b))
                waiting.append((doc_id, ids_a, ids_b))
                tokens += len(ids_a)
                if tokens > BATCH_TOKENS:
                    yield finish(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield finish(waiting)

    return map_batches(docs.select("doc_id", "text"), align, ALIGNED)


def link_strength(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how usual their links are over all of them.

    The count of a pair of ids is the number of links that hold it.  ``count_sum`` adds up
    the counts of a document's links; ``n_best`` is how many of them have the highest count
    of any pair with their id of b.  ``aligned`` is read twice, so store it before.

    Tokens that end together spell one another's ends.  So there are never more different
    pairs than the tokens of both vocabularies have ends: some hundred thousand, however
    many documents there are.  They are sent to every task.
    """
    pairs = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow().sort_by("pair")
    pair, count = (pairs.column(name).to_numpy() for name in ("pair", "count"))
    _, of_b = np.unique(pair & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(pair), dtype=np.int64)
    np.maximum.at(highest, of_b, count)
    known = aligned.sparkSession.sparkContext.broadcast((pair, count, count == highest[of_b]))
    schema = aligned.drop("links").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def look_up(slices):
        pair, count, best = known.value
        for piece in slices:
            links = piece.column("links")
            ends = links.offsets.to_numpy() - links.offsets[0].as_py()
            places = np.searchsorted(pair, links.flatten().to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[places])])[ends]) for values in (count, best)]
            others = [piece.column(name) for name in piece.schema.names if name != "links"]
            yield [*others, np.diff(ends), sums[1], sums[0]]

    return map_batches(aligned, look_up, schema)
