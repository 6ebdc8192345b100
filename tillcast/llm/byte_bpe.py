"""Byte-level BPE tokenizers, read from their files and run by a faster encoder."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

from tillcast.llm.token_prefixes import byte_of_character

#: How byte-level BPE splits a text before it joins bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def is_byte_level(tokenizer_json: str) -> bool:
    """Whether the tokenizer joins bytes without a normaliser, and numbers tokens in the order of their merges."""
    file = json.loads(tokenizer_json)
    if file["normalizer"] or (file["pre_tokenizer"] or {}).get("type") != "ByteLevel" or file["pre_tokenizer"]["add_prefix_space"] or not file["pre_tokenizer"]["use_regex"]:
        return False
    merged = [file["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
    return merged == sorted(merged)


class ByteBpe:
    """Gives the same ids as the tokenizer, which must be byte-level.

    Strings of special tokens inside texts become these tokens, unless
    ``special_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        file, byte_of = json.loads(tokenizer_json), byte_of_character()
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=special)
        self.special = set() if special_as_text else set(special)
        self.tokenizer_json = tokenizer_json

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())
        except ValueError:  # a million white-space characters in a row are too many for its pattern
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(self.tokenizer_json)
            tokenizer.encode_special_tokens = not self.special
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
