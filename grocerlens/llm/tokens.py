"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import regex

#: Chunks and pieces whose ids a worker remembers (about 70 MB each).
KNOWN_CHUNKS = 350_000

#: How the vocabularies read here cut a text into pieces before merging: with blanks
#: dropped, and with one blank at the front of a word.  Neither has pieces with a blank
#: inside, so a text can be taken apart at its blanks.
WORDS_ONLY = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS_WITH_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters that need no normalising but for their case: ASCII and Western European letters.
_plain = re.compile("[\n!-~À-ÖØ-öø-ÿ]*").fullmatch


def tokenizer_spec(path: str) -> str:
    """The text of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def piece_pattern(spec: str) -> str | None:
    """The pattern by which a tokenizer cuts texts into pieces, if it is one of the two known here."""
    settings = json.loads(spec)["pre_tokenizer"] or {}
    steps = settings.get("pretokenizers", [settings])
    if [step.get("type") for step in steps] == ["ByteLevel"] and steps[0].get("use_regex", True):
        return None if steps[0]["add_prefix_space"] else WORDS_WITH_BLANKS
    if [step.get("type") for step in steps] == ["Split", "ByteLevel"] and not steps[1]["use_regex"]:
        split = steps[0]
        if split["pattern"] == {"Regex": WORDS_ONLY} and split["behavior"] == "Removed" and split["invert"]:
            return WORDS_ONLY
    return None


def _byte_characters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | {byte: 256 + at for at, byte in enumerate(hidden)}


class _Remembered(dict):
    """What a function returns for each key, asked once."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        found = self[key] = self._function(key)
        return found


class TextEncoder:
    """Encodes texts without adding special tokens and ends each with ``end_id``, if given.

    Where the tokenizer cuts texts at blanks, each distinct chunk between blanks is
    encoded once and remembered, and so is each piece of the chunks that hold only plain
    characters.  Texts with blanks beside other white space, and all texts of other
    tokenizers, are encoded whole.  ``plain_specials`` treats the strings of special
    tokens inside texts as plain text.
    """

    def __init__(self, spec: str, end_id: int | None = None, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = plain_specials
        self._end = b"" if end_id is None else array("I", [end_id]).tobytes()
        self.largest_id = max(self._tokenizer.get_vocab_size() - 1, end_id or 0)
        pattern = piece_pattern(spec)
        self._cut = pattern and regex.compile(pattern).findall
        self._blank = " " if pattern == WORDS_WITH_BLANKS else ""
        self._model = self._tokenizer.model
        self._lower = "Lowercase" in json.dumps(json.loads(spec)["normalizer"])
        specials = [] if plain_specials else [token["content"] for token in json.loads(spec)["added_tokens"]]
        self._has_special = re.compile("|".join(map(re.escape, specials)) or r"(?!)").search
        self._bytes = _byte_characters()
        self._chunks = _Remembered(self._encode_chunk)
        self._pieces = _Remembered(self._encode_piece)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for, by id."""
        byte_of = {character: byte for byte, character in self._bytes.items()}
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        return [bytes(byte_of[ord(character)] for character in token) for token in tokens]

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(self._bytes)
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes | None:
        """Ids of a chunk after a blank; None if that blank belongs to wider white space."""
        if self._blank and (not chunk or not chunk[0].isprintable() or not chunk[-1].isprintable()):
            return None
        if not _plain(chunk) or self._has_special(chunk):
            return self._encode_whole(self._blank + chunk)
        return b"".join(map(self._pieces.__getitem__, self._cut(self._blank + (chunk.lower() if self._lower else chunk))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        for known in (self._chunks, self._pieces):
            if len(known) > KNOWN_CHUNKS:
                known.clear()
        return [self._encode(text or "") + self._end for text in texts]

    def _encode(self, text: str) -> bytes:
        if not self._cut:
            return self._encode_whole(text)
        chunks = text.split(" ")
        first = self._encode_whole(chunks.pop(0)) if self._blank else b""
        try:
            return first + b"".join(map(self._chunks.__getitem__, chunks))
        except TypeError:  # a chunk without ids of its own
            return self._encode_whole(text)


#: What sentencepiece puts in place of a blank, and before every text.
BLANK = "▁"

blank_led_chunks = re.compile(" +[^ ]*").findall


class PieceEncoder:
    """Encodes texts with a sentencepiece model whose pieces never reach from a word into the next blank.

    Each distinct chunk that begins with blanks is encoded once and remembered.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._library.id_to_piece(i) for i in range(self._library.get_piece_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the model must not join words")
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._library.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._chunks: dict[str, bytes | None] = {" ": array("I", [pieces.index(BLANK)]).tobytes()}

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks, or None where their bytes aren't those of the chunk."""
        for chunk, ids in zip(chunks, self._library.encode([chunk[1:] for chunk in chunks], num_threads=1), strict=True):
            spelled = b"".join(map(self.token_bytes.__getitem__, ids))
            self._chunks[chunk] = array("I", ids).tobytes() if spelled == chunk.encode() else None

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """Ids of a blank and each text; None for a text that they don't spell byte for byte."""
        chunks = [blank_led_chunks(" " + text) for text in texts]
        self._learn(list(set().union(*chunks).difference(self._chunks)))
        found = [[self._chunks[chunk] for chunk in own] for own in chunks]
        if len(self._chunks) > KNOWN_CHUNKS:
            self._chunks = {" ": self._chunks[" "]}
        return [None if None in ids else b"".join(ids) for ids in found]


@lru_cache(maxsize=2)
def text_encoder(spec: str, end_id: int | None = None, plain_specials: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    return TextEncoder(spec, end_id, plain_specials)
