"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences are intervals of bytes. Sorted by start, with the running
maximum of their ends, they fall into groups: a group ends where a start has
reached that maximum, so both tokenizers have a token end there. Within a
group, each token overlaps the other side's last one until that ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import ByteBpe, is_byte_level
from tillcast.llm.scratch import written

#: Characters of text that are aligned at a time, unless one text is longer.
STRETCH = 1 << 18


class Tokens:
    """Token ids of a tokenizer and the bytes that each id stands for."""

    def __init__(self, file: bytes):
        if file.lstrip().startswith(b"{"):
            if not is_byte_level(file.decode()):
                raise ValueError("only byte-level BPE and SentencePiece tokenizers keep all bytes of a text")
            tokenizer = ByteBpe(file.decode(), special_as_text=True)
            self.encode = lambda texts: [tokenizer.encode(f" {text}") for text in texts]
            token_of = {i: token for token, i in tokenizer.ranks.items()}
            self.bytes_of = [token_of.get(i, b"") for i in range(max(token_of) + 1)]
        else:
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=file)
            self.encode = lambda texts: list(map(np.array, pieces.encode(texts, num_threads=1)))  # puts a space before each text itself
            self.bytes_of = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        self.size_of = np.array(list(map(len, self.bytes_of)))

    def covers(self, ids: np.ndarray, text: str) -> bool:
        """Whether the tokens' bytes are those of a space and the text."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())) == f" {text}".encode()


class Aligner:
    """Aligns texts under tokenizers A and B."""

    def __init__(self, a: bytes, b: bytes):
        self.sides = Tokens(a), Tokens(b)
        self.ids = max(len(side.bytes_of) for side in self.sides)
        # an id followed by what separates it from the next
        self.words = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def align(self, texts: list[str]) -> list[tuple]:
        """``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` (A ids, B ids, times) of each text."""
        coded = [side.encode(texts) for side in self.sides]
        whole = [bool(text) and all(side.covers(ids, text) for side, ids in zip(self.sides, both)) for text, *both in zip(texts, *coded)]
        coded = [[ids if ok else ids[:0] for ids, ok in zip(own, whole)] for own in coded]
        counts = [np.fromiter(map(len, own), np.int64, len(texts)) for own in coded]
        ids = [np.concatenate(own).astype(np.int64) for own in coded]
        sizes = [side.size_of[own] for side, own in zip(self.sides, ids)]
        ends = [np.cumsum(own) for own in sizes]  # whole texts lie one behind the other on both sides

        side = np.repeat([0, 1], [len(own) for own in ids])
        start = np.concatenate([end - size for end, size in zip(ends, sizes)])
        order = np.lexsort((side, start))
        side, start, end, token = side[order], start[order], np.concatenate(ends)[order], np.concatenate(ids)[order]
        of = np.concatenate([np.repeat(np.arange(len(texts)), n) for n in counts])[order]
        reached = np.maximum.accumulate(end)
        group = np.cumsum(start >= np.concatenate([[0], reached[:-1]])) if len(start) else start

        place = np.arange(len(side))
        last = [np.maximum.accumulate(np.where(side == s, place, -1)) for s in (0, 1)]
        other = np.where(side == 0, last[1], last[0])
        linked = np.flatnonzero((other >= 0) & (end[other] > start))
        pair = token[last[0][linked]] * self.ids + token[last[1][linked]]
        n_links = np.bincount(of[linked], minlength=len(texts))
        n_groups = np.bincount(of, np.diff(group, prepend=0) > 0, minlength=len(texts)).astype(np.int64)

        shown = np.argsort(2 * group + side, kind="stable")
        next_side, next_group = np.append(side[shown][1:], 0), np.append(group[shown][1:], -1)
        mark = np.where(next_group != group[shown], 2, np.where(next_side != side[shown], 1, 0))
        words = list(map(self.words.__getitem__, (mark * self.ids + token[shown]).tolist()))
        found, word, link = [], 0, 0
        for n_a, n_b, groups, links in zip(*counts, n_groups, n_links):
            pairs, times = np.unique(pair[link:link + links], return_counts=True)
            found.append((n_a, n_b, groups, "".join(words[word:word + n_a + n_b])[:-1], pairs // self.ids, pairs % self.ids, times))
            word, link = word + n_a + n_b, link + links
        return found


@lru_cache(maxsize=1)
def _shared_aligner(a: bytes, b: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(a, b)


def _stretches(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > STRETCH:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    yield held


def aligned_tokens(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """How the tokens of tokenizers ``a`` and ``b`` lie in each text of ``docs``.

    ``a`` and ``b`` are tokenizer files: the JSON of a byte-level BPE or a
    SentencePiece model. Both encode a space and the text, without special
    tokens. One row for each row of ``docs``: ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links`` (``a``, ``b`` and ``times`` for each pair of ids that overlap).

    Null and empty texts have no tokens, nor do texts of which a tokenizer
    changes or drops characters. Repeated rows are all returned, and an empty
    table stays empty.
    """
    files = docs.sparkSession.sparkContext.broadcast((a, b))  # a few megabytes, whatever the input

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(*files.value)
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in _stretches(batch.column(1).to_pylist()):
                n_a, n_b, n_groups, groups, *links = zip(*aligner.align(texts))
                ends = np.cumsum([0, *map(len, links[0])])
                flat = pa.StructArray.from_arrays([pa.array(np.concatenate(part), pa.int32()) for part in links], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(texts)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                at += len(texts)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: int>>"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how usual the links of each row are across all rows.

    A pair of ids counts once for each row that has it linked. ``n_links`` is
    the number of links, ``n_best`` that of links to the B id, or one of several,
    that their A id has most often, and ``count_sum`` the sum of all links' counts. ``links`` goes.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("_row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("rows"))
    best = counts.groupBy("a").agg(F.max("rows").alias("most"))
    counts = written(counts.join(best, "a").select("a", "b", "rows", (F.col("rows") == F.col("most")).alias("is_best")), "link-counts")
    # one row for each pair of ids that ever meets: Spark broadcasts it as long as it is small
    known = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    kept = [c for c in aligned.columns if c != "links"]
    return rows.select("_row", *kept).join(known, "_row", "left").select(*kept, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")])
