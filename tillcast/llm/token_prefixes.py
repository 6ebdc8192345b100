"""Exact token counts of every prefix of a text, for byte-level BPE.

A dynamic program walks along each piece of text: the encoding of a prefix is
the encoding of a shorter prefix plus one token, the only one that ends here
and stays whole beside the token before it. The counts are kept as one signed
byte a character, the step from one prefix to the next, so later questions
("how many tokens has this cut?", "how much text fits this budget?") need no
tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: White space with the word, number or symbols after it. A cut inside such a
#: segment changes no token before it.
_SEGMENT = regex.compile(
    r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")
_WHITE = regex.compile(r"\s*")
#: English endings that the tokenizer keeps apart and that are longer than two characters.
_ENDINGS = ("'re", "'ve", "'ll")


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    bytes stand for themselves, the others follow from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter(dict):
    """Maps a segment to the steps of its token count, one byte a character.

    ``remember`` bounds the memory, never the result: full tables are emptied.
    """

    def __init__(self, tokenizer_json: str, remember: int = 700_000):
        super().__init__()
        model, byte_of = json.loads(tokenizer_json), byte_of_character()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        special = [t["content"] for t in model["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.ids = {as_bytes(t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.text_of = {i: t for t, i in self.ids.items()}
        for token in self.text_of.values():  # beginnings that are no tokens tell when to stop looking
            for end in range(1, len(token)):
                self.ids.setdefault(token[:end], -1)
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.remember = remember
        self.stays: dict[int, bool] = {}

    def _merged(self, text: bytes) -> list[bytes]:
        """Plain BPE of a few bytes: join the best-ranked pair until none is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stays_whole(self, before: int, token: int) -> bool:
        """Whether BPE of both tokens' text gives just these two (before < 0: no token before)."""
        pair = [self.text_of[t] for t in (before, token) if t >= 0]
        return self._merged(b"".join(pair)) == pair

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of one pre-tokenized piece."""
        text = piece.encode("utf-8", "surrogatepass")
        size, id_of, stays = len(text), self.ids.get, self.stays
        last, count = [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            before = last[start] << 32
            for end in range(start + 1, size + 1):
                token = id_of(text[start:end])
                if token is None:
                    break
                if token < 0 or count[end]:
                    continue
                whole = stays.get(before | token)
                if whole is None:
                    whole = stays[before | token] = self._stays_whole(last[start], token)
                if whole:
                    last[end], count[end] = token, count[start] + 1
        if len(text) == len(piece):
            return count[1:]
        ends = accumulate(len(c.encode("utf-8", "surrogatepass")) for c in piece)
        return [count[end] for end in ends]

    def _segment_counts(self, segment: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a segment."""
        if segment in _ENDINGS:
            return [1, 2, self.piece_counts(segment)[-1]]
        first, second = segment[0], segment[1:2]
        if not first.isspace() or first == " " and second and not second.isspace():
            return self.piece_counts(segment)
        split = _WHITE.match(segment).end()
        if not split:
            return self.piece_counts(segment)
        white, word = segment[:split], segment[split:]
        counts = self.piece_counts(white)
        if not word:
            return counts
        # the last white space stands apart from the rest once a word follows it
        before = counts[-2] if len(counts) > 1 else 0
        if white.endswith(" "):
            return counts + [before + n for n in self.piece_counts(" " + word)[1:]]
        before += self.piece_counts(white[-1])[-1]
        return counts + [before + n for n in self._segment_counts(word)]

    def __missing__(self, segment: str) -> bytes:
        counts = self._segment_counts(segment)
        steps = self[segment] = bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])
        return steps

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _SEGMENT.findall(text)))

    def steps(self, text: str) -> bytes:
        """The steps of the whole text. A special token's string counts as
        ordinary text until its last character makes it one token."""
        if len(self) > self.remember or len(self.stays) > 2 * self.remember:
            self.clear()
            self.stays.clear()
        found, start = [], 0
        for special in self.special.finditer(text):
            cut = self._plain(text[start:special.end() - 1])
            inside = np.frombuffer(cut, np.int8)[special.start() - start:].sum(dtype=np.int64)
            found += [cut, np.int8(1 - inside).tobytes()]
            start = special.end()
        return b"".join([*found, self._plain(text[start:])])


@lru_cache(maxsize=2)
def _shared_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker."""
    return PrefixCounter(tokenizer_json)


def token_prefixes(text: Column, tokenizer_json: str) -> Column:
    """A struct of ``n_tokens`` of the whole text and its ``steps``.

    A null text counts as empty: no tokens, no steps.
    """

    @F.pandas_udf("n_tokens long, steps binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _shared_counter(tokenizer_json)
        for batch in batches:
            steps = [counter.steps(text) for text in batch]
            yield pd.DataFrame({"n_tokens": [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps],
                                "steps": steps})

    return count(F.coalesce(text, F.lit("")))


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Token count of the text cut after ``n_chars`` characters."""
    return pd.Series([int(np.frombuffer(s, np.int8)[:max(0, n)].sum(dtype=np.int64)) for s, n in zip(steps, n_chars)],
                     dtype="int64")


@F.pandas_udf(LongType())
def chars_within(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Length in characters of the longest prefix of at most ``budget`` tokens."""
    longest = []
    for s, most in zip(steps, budget):
        counts = np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64)
        fits = np.flatnonzero(counts <= most)
        longest.append(int(fits[-1]) + 1 if len(fits) else 0)
    return pd.Series(longest, dtype="int64")
