"""Token ids of whole texts, by way of the pieces that repeat in them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import ByteBpe, byte_of_character, is_byte_level

#: One task runs on one core, so the tokenizer must not start threads.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: A word with the white space before it: no tokenizer here joins across its ends.
_PIECE = re.compile(r"\s*\S+|\s+")
#: Python takes these four for white space, tokenizers take them for symbols.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Fast encoding of plain words for BPE that marks word ends and ignores case.

    A null character stands for the mark, so that words can be joined as bytes.
    """

    #: How such tokenizers split a lower-cased text.
    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    #: ASCII and Latin letters whose lower case is one letter.
    plain = re.compile("[!-~\u00c0-\u012f\u0131-\u024f]+").fullmatch

    def __init__(self, model: dict, special: list[str]):
        byte_of, end = byte_of_character(), model["end_of_word_suffix"]
        as_bytes = lambda token: bytes(byte_of[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end)
        ranks = {as_bytes(token): i for token, i in model["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.is_end = np.zeros(max(ranks.values()) + 1, bool)
        self.is_end[[i for token, i in ranks.items() if token.endswith(b"\0")]] = True
        self.split = regex.compile(self.SPLIT).findall

    @classmethod
    def of(cls, tokenizer_json: str) -> WordEncoder | None:
        """The encoder, if the tokenizer is of this kind."""
        file = json.loads(tokenizer_json)
        steps = [step["type"] for step in (file["normalizer"] or {}).get("normalizers", [])]
        splits = [step.get("pattern", {}).get("Regex") for step in (file["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if steps == ["NFC", "Replace", "Lowercase"] and splits == [cls.SPLIT, None] and file["model"].get("end_of_word_suffix"):
            return cls(file["model"], [token["content"] for token in file["added_tokens"]])
        return None

    def encode(self, pieces: list[str]) -> list[bytes]:
        words = [[piece] if piece.isalpha() else self.split(piece) for piece in map(str.lower, pieces)]
        ids = np.array(self.encoding.encode_ordinary("\0".join(chain.from_iterable(words)) + "\0"), "<u4")
        word_ends = 4 * (np.flatnonzero(self.is_end[ids]) + 1)
        ends = word_ends[np.cumsum(list(map(len, words))) - 1].tolist()
        ids = ids.tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


class PieceEncoder:
    """Encodes texts as the tokenizer does, asking it once for each new piece.

    ``remember`` bounds the memory, never the result: a full table is emptied.
    """

    def __init__(self, tokenizer_json: str, remember: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = WordEncoder.of(tokenizer_json)
        self.remember = remember
        self.known: dict[str, bytes] = {}
        white_space_counts = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        # a special token keeps what stands on either side of it apart
        self.apart = next(((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                           if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        self.split = _PIECE.findall if white_space_counts else str.split

    def _pieces(self, text: str) -> list[str]:
        return [text] if any(c in text for c in _SEPARATORS) else self.split(text)

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.asarray(x.ids, "<u4").tobytes() for x in found]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, from one call on all of them with a special token between."""
        if self.apart is None or any(self.apart[1] in piece for piece in pieces):
            return self._encode_each(pieces)
        ids = np.frombuffer(self._encode_each([self.apart[1].join(pieces)])[0], "<u4")
        ends = [*(4 * np.flatnonzero(ids == self.apart[0])).tolist(), 4 * len(ids)]
        if len(ends) != len(pieces):  # the token also stands for unknown characters
            return self._encode_each(pieces)
        ids = ids.tobytes()
        return [ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.remember:
            self.known.clear()
        split = [self._pieces(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if self.words:
            plain = [piece for piece in new if self.words.plain(piece) and (piece.isalpha() or "<|" not in piece)]
            if plain:
                self.known.update(zip(plain, self.words.encode(plain)))
            new = [piece for piece in new if piece not in self.known]
        for at in range(0, len(new), 64):
            some = new[at:at + 64]
            self.known.update(zip(some, self._encode_pieces(some)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """One encoder for all tasks of a Python worker."""
    if is_byte_level(tokenizer_json):
        encode = ByteBpe(tokenizer_json).encode
        return lambda texts: [encode(text).astype("<u4").tobytes() for text in texts]
    return PieceEncoder(tokenizer_json).encode


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read where the job starts and sent with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, tokenizer_json: str, end_id: int) -> Column:
    """Ids of the whole text, then ``end_id``, as little-endian unsigned
    32-bit integers. A null text counts as empty."""
    end = np.asarray([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoded = shared_encoder(tokenizer_json)
        for batch in batches:
            ids = []
            for at in range(0, len(batch), 256):
                ids += [x + end for x in encoded(batch.iloc[at:at + 256].tolist())]
            yield pd.Series(ids, dtype=object)

    return encode(F.coalesce(text, F.lit("")))
