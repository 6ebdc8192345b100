"""Near-duplicate documents by SimHash, joined in the middle.

Two fingerprints that differ in few bits meet at a value half way between
them. A join on blocks of bits first finds the fingerprints that have a partner
at all. Each of these emits all values within half the radius, and those that
meet are linked to the smallest one there, so a large group of copies gives as
many links as members and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillcast.llm.components import connected_groups
from tillcast.llm.scratch import written

BITS = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle_words - 1:] or [len(joined)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), 1 << 14):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:], ends[at:at + (1 << 14)])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf(LongType())
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def _flips(bits: range, n: int) -> list[int]:
    """All values with ``n`` of ``bits`` set, as signed 64-bit integers."""
    values = (sum(1 << b for b in chosen) for chosen in combinations(bits, n))
    return [v - (1 << BITS) if v >> (BITS - 1) else v for v in values]


def _with_company(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that have a partner within ``max_bits`` bits.

    Of ``2 * max_bits`` blocks at most ``max_bits`` differ between partners, so
    they agree in some half of the blocks.
    """
    edges = [BITS * i // (2 * max_bits) for i in range(2 * max_bits + 1)]
    blocks = [sum(1 << b for b in range(*span)) for span in zip(edges, edges[1:])]
    signed = lambda v: v - (1 << BITS) if v >> (BITS - 1) else v
    masks = [signed(sum(chosen)) for chosen in combinations(blocks, max_bits)]
    keys = prints.select("print", F.posexplode(F.lit(masks)).alias("of", "mask")).select("print", F.xxhash64("of", F.col("print").bitwiseAND(F.col("mask"))).alias("key"))
    apart = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    # a semi join stops at the first partner, however many there are
    return (keys.alias("a").join(keys.alias("b"), (F.col("a.key") == F.col("b.key")) & (apart > 0) & (apart <= max_bits), "left_semi")
            .select("print").distinct())


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``prints`` within ``max_bits`` bits.

    ``prints`` has distinct values in ``print``. Each that has a partner emits every value up to
    ``max_bits // 2`` flips away. For an odd radius, partners at full distance
    differ in parity, so those with an odd number of ones go one flip further;
    half of the bits that differ always lie in one half of the fingerprint,
    and only flips within a half are needed there.
    """
    if not max_bits:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    near = [v for n in range(max_bits // 2 + 1) for v in _flips(range(BITS), n)]
    far = [v for half in (range(BITS // 2), range(BITS // 2, BITS)) for v in _flips(half, max_bits // 2 + 1)] if max_bits % 2 else []
    odd = F.bit_count("print") % 2 == 1
    emitted = (_with_company(prints, max_bits)
               .select("print", F.explode(F.when(odd, F.lit(near + far)).otherwise(F.lit(near))).alias("flipped"))
               .select("print", F.col("print").bitwiseXOR(F.col("flipped")).alias("middle"),
                       (F.bit_count("flipped") <= max_bits // 2).alias("is_near")))
    # a middle has at most as many fingerprints around it as there are flips
    first = F.min(F.when(F.col("is_near"), F.col("print"))).over(Window.partitionBy("middle"))
    return (emitted.select(first.alias("a"), F.col("print").alias("b")).where("a <> b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the smallest doc_id reachable. Null texts and
    texts without words have fingerprint zero and are linked like any other.
    Repeated rows are all returned.
    """
    marked = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = written(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_groups(linked_fingerprints(prints.select("print"), max_bits)).withColumnRenamed("node", "print")
    grouped = prints.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "group").select("print", "component_id")
    return (marked.join(labels, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
