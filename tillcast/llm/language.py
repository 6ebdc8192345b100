"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes within a
word. A byte costs what its longest known context charges for it; a context
that never saw the byte charges an escape and passes on to a shorter one. The
language that codes the text in the fewest bits wins. Statistics stay as
trained, so a byte costs the same after the same context and is worked out once.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
#: Bounds of what is learned for each language: sampled documents, and their most frequent words.
SAMPLE_DOCUMENTS = 500
SAMPLE_WORDS = 10_000

#: Bytes that are looked up at a time, however long the texts are.
STRETCH = 1 << 18

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def learn_words(docs: DataFrame) -> str:
    """Word counts of each language as JSON, from a bounded sample of ``docs``.

    The sample is the documents with the smallest hashes of doc_id among those
    with a ``lang``; their whole texts count.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (docs.where("lang is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= SAMPLE_DOCUMENTS).select("doc_id", F.col("lang").alias("of")).distinct())
    words = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("of", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
             .groupBy("of", "word").agg(F.count("*").alias("n")))
    by_count = Window.partitionBy("of").orderBy(F.desc("n"), "word")
    kept = words.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= SAMPLE_WORDS)
    found: dict[str, dict[str, int]] = {}
    for row in kept.orderBy("of", "rank").collect():
        found.setdefault(row["of"], {})[row["word"]] = row["n"]
    return json.dumps(found)


class ContextTree:
    """Byte counts after every context of one language, as code lengths in bits."""

    def __init__(self, words: dict[str, int]):
        seen: dict[bytes, Counter] = {}
        for word, n in words.items():
            text = f" {word} ".encode()
            for at in range(1, len(text)):
                for start in range(max(0, at - ORDER), at + 1):
                    seen.setdefault(text[start:at], Counter())[text[at]] += n
        self.bits: dict[bytes, float] = {}
        self.escape: dict[bytes, float] = {}
        for context, counts in seen.items():
            total = sum(counts.values()) + len(counts)
            self.escape[context] = log2(total / len(counts))
            for byte, n in counts.items():
                self.bits[context + bytes([byte])] = log2(total / n)

    def cost(self, window: bytes) -> float:
        """Bits for the last byte of ``window`` after the bytes before it."""
        total = 0.0
        for start in range(len(window)):
            found = self.bits.get(window[start:])
            if found is not None:
                return total + found
            total += self.escape.get(window[start:-1], 0.0)
        return total + 8.0


class LanguageScorer(dict):
    """Maps a byte with its context, packed into a number, to its row of costs, one for each language.

    ``remember`` bounds the memory, never the result: a full table is emptied.
    """

    def __init__(self, learned: str, remember: int = 1_000_000):
        super().__init__()
        words = json.loads(learned)
        self.languages = list(words)
        self.trees = [ContextTree(words[lang]) for lang in self.languages]
        self.remember = remember
        self.costs = np.empty((1024, len(self.languages)))

    def __missing__(self, window: int) -> int:
        row = self[window] = len(self)
        if row == len(self.costs):
            self.costs = np.concatenate([self.costs, np.empty_like(self.costs)])
        text = window.to_bytes(ORDER + 1, "big").lstrip(b"\0")
        # the space that opens a text is given
        self.costs[row] = [tree.cost(text) for tree in self.trees] if text.strip() else 0.0
        return row

    def _costs(self, text: bytes, skip: int) -> np.ndarray:
        """Bits of every byte of ``text`` from ``skip`` on in every language."""
        if len(self) > self.remember:
            self.clear()
        data = np.frombuffer(text, np.uint8).astype(np.int64)
        windows, in_word = data.copy(), np.ones(len(data), bool)
        for back in range(1, ORDER + 1):  # a context reaches back to the space before its word
            windows[back:] |= np.where(in_word[back:], data[:-back], 0) << 8 * back
            in_word[back:] &= data[:-back] != ord(" ")
        distinct, which = np.unique(windows[skip:], return_inverse=True)
        rows = np.fromiter(map(self.__getitem__, distinct.tolist()), np.int64, len(distinct))
        return self.costs[rows][which]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [("und", 0.0)] * len(texts)
        coded = [_BETWEEN_WORDS.sub(" ", f" {text.lower()} ").encode("utf-8", "surrogatepass") for text in texts]
        joined, ends = b"".join(coded), np.cumsum(list(map(len, coded)))
        bits = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(joined), STRETCH):
            skip = min(at, ORDER)
            costs = self._costs(joined[at - skip:at + STRETCH], skip)
            of = np.searchsorted(ends, np.arange(at, at + len(costs)), side="right")
            for lang in range(len(self.languages)):
                bits[:, lang] += np.bincount(of, costs[:, lang], len(texts))
        found = []
        for text, own in zip(texts, bits):
            best = int(np.argmin(own))
            score = float(1 / np.exp2(np.maximum(own[best] - own, -1000)).sum())
            found.append((self.languages[best], score) if any(map(str.isalpha, text)) else ("und", 0.0))
        return found


@lru_cache(maxsize=2)
def _shared_scorer(learned: str) -> LanguageScorer:
    """One scorer for all tasks of a Python worker."""
    return LanguageScorer(learned)


def predicted_language(text: Column, learned: str) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for the whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if nothing was learned.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _shared_scorer(learned)
        for batch in batches:
            found = [x for at in range(0, len(batch), 64) for x in scorer.predict(batch.iloc[at:at + 64].tolist())]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(F.coalesce(text, F.lit("")))
