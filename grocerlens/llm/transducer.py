"""A sub-word vocabulary compiled into a transducer that counts tokens.

Byte-pair merging looks like a search over a whole text, yet its result can be read off
from left to right: a row of tokens is what merging yields exactly if that holds for
every two neighbours.  After each character there is thus one token that ends there, and
which one depends only on the pieces that may still be growing and the tokens before
them.  That is a finite state.  A transition reads one character and is annotated with
the tokens it adds: 1 where the character stands alone, 0 or less where it lets earlier
tokens merge.  States are built when a text first leads to them.

No piece reaches from a word into the blank after it, so a chunk of text that begins with
a blank leads from every state to the same one and adds the same number of tokens.  Such
chunks can be run in any order, each distinct one once; running sums put them together.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import sentencepiece

from grocerlens.llm.tokens import BLANK, blank_led_chunks


#: States, and counts of chunks, that a worker holds before it starts anew (about 300 MB).
MOST_STATES = 200_000
MOST_CHUNKS = 500_000

#: Chunks of more characters are not remembered.
LONG_CHUNK = 64


class _State:
    """``last``: the token that ends here; ``growing``: pieces begun but not ended.

    Each of those is the text since its start, the token before it, and how many tokens
    fewer than now there were at its start.
    """

    __slots__ = ("after", "growing", "last")

    def __init__(self, last: str | None, growing: tuple[tuple[str, str | None, int], ...]):
        self.last, self.growing = last, growing
        self.after: dict[str, tuple[_State, int]] = {}


class TokenCounter:
    """Counts the tokens of texts as a sentencepiece model of the merging kind gives them."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self._score = {
            library.id_to_piece(i): library.get_score(i)
            for i in ids
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        }
        if library.encode("a b") != library.encode("a") + library.encode("b"):
            raise ValueError("the model must put a blank before every text")
        if any(BLANK in piece.lstrip(BLANK) for piece in self._score):
            raise ValueError("the model must not join words")
        self._beginnings = {piece[:end] for piece in self._score for end in range(1, len(piece))}
        self._neighbours = cache(lambda left, right: self.merge(left + right) == [left, right])
        self._is_token = cache(lambda piece: piece in self._score and self.merge(piece) == [piece])
        self._states: dict[tuple, _State] = {}
        self._start = self._state(None, ())
        self._known: dict[str, int] = {}

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text, by joining the best-scored two neighbours again and again."""
        parts = list(text)
        while True:
            joined = [(-self._score[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _state(self, last: str | None, growing: tuple) -> _State:
        return self._states.setdefault((last, growing), _State(last, growing))

    def _follow(self, state: _State, character: str) -> tuple[_State, int]:
        """The state after one more character, and the tokens added by it."""
        if character not in self._score:  # spelled in bytes, and never part of a piece
            found = self._state(None, ()), len(character.encode("utf-8", "surrogatepass"))
        else:
            grown = [(text + character, before, fewer) for text, before, fewer in state.growing]
            grown.append((character, state.last, 0))
            last, added = next(
                (text, 1 - fewer)
                for text, before, fewer in grown
                if self._is_token(text) and (before is None or self._neighbours(before, text))
            )
            growing = tuple(
                (text, before, fewer + added) for text, before, fewer in grown if text in self._beginnings
            )
            found = self._state(last, growing), added
        state.after[character] = found
        return found

    def run(self, chunk: str) -> int:
        """The tokens that a chunk adds, which begins with a blank."""
        if len(self._states) > MOST_STATES:
            self._states.clear()
            self._start = self._state(None, ())
        state, tokens = self._start, 0
        for character in chunk.replace(" ", BLANK):
            state, added = state.after.get(character) or self._follow(state, character)
            tokens += added
        return tokens

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        known = self._known
        if len(known) > MOST_CHUNKS:
            known.clear()
        chunks = [blank_led_chunks(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
        added = {chunk: self.run(chunk) for chunk in set().union(*chunks).difference(known)}
        known.update((chunk, tokens) for chunk, tokens in added.items() if len(chunk) <= LONG_CHUNK)
        ends = np.cumsum([0, *map(len, chunks)])
        sums = np.zeros(ends[-1] + 1, dtype=np.int64)
        np.cumsum([known.get(chunk) or added[chunk] for own in chunks for chunk in own], out=sums[1:])
        return np.diff(sums[ends])


@lru_cache(maxsize=1)
def token_counter(model: bytes) -> TokenCounter:
    """The worker's counter for a model, kept from task to task."""
    return TokenCounter(model)
