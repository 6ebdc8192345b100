"""Files of token ids: Huffman-coded blocks of whole documents, in id order.

A folder holds two Parquet tables. ``code`` has the length of each id's code,
which fixes the canonical code. ``blocks`` has one row for each run of about
``BLOCK_IDS`` ids: its part and number, the ids before it in that part, its
documents with their numbers of ids, the packed bits and a bit offset for every
256th id. Each block decodes on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm import huffman
from tillcast.llm.pieces import token_ids
from tillcast.llm.scratch import shared_folder, written

MAX_BITS = 18
BLOCK_IDS = 1 << 18


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in this task's rows."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": used, "n": counts[used]})


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every document's whole text and write it below ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Each
    document ends with ``end_id``, so a null or empty text is that id alone.
    Rows that share a doc_id are all kept, side by side.
    """
    spark = docs.sparkSession
    ids = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              token_ids(F.col("text"), tokenizer_json, end_id).alias("ids")), "ids")
    # as many rows as the vocabulary has ids, whatever the input
    counted = ids.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for row in counted:
        counts[row.id] = row.n
    lengths = huffman.code_lengths(counts, MAX_BITS)
    spark.createDataFrame([(i, int(bits)) for i, bits in enumerate(lengths) if bits],
                          "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    codes = huffman.canonical_codes(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        documents, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            packed, offsets = huffman.encode(np.concatenate(held), lengths, codes)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "ids_before": pa.array([before], pa.int64()), "doc_ids": pa.array([documents], pa.list_(pa.int64())),
                "sizes": pa.array([list(map(len, held))], pa.list_(pa.int64())),
                "bits": pa.array([packed], pa.binary()), "offsets": pa.array([offsets], pa.binary())})

        for batch in batches:
            for doc_id, ids in zip(*batch.columns):
                documents.append(doc_id.as_py())
                held.append(np.frombuffer(ids.as_py(), "<u4"))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    number, before, documents, held, size = number + 1, before + size, [], [], 0
        if held:
            yield block()

    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
        .mapInArrow(blocks, "part int, block int, ids_before long, doc_ids array<long>, sizes array<long>, bits binary, offsets binary")
        .write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    code = spark.read.parquet(f"{path}/code").collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(max((r.id for r in code), default=0) + 1, np.uint8)
    for row in code:
        lengths[row.id] = row.bits

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths, MAX_BITS)
        for batch in batches:
            for start, doc_ids, sizes, bits, offsets in zip(*batch.columns):
                sizes = np.asarray(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = huffman.decode(bits.as_py(), offsets.as_py(), int(ends[-1]), table, MAX_BITS)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids.as_py(), pa.int64()), "start": start.as_py() + ends - sizes, "n_tokens": sizes,
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())})

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    # one row for each written part
    parts = blocks.groupBy("part").agg(F.sum(sizes).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("part_start"))
    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "sizes", "bits", "offsets")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files (by default in the shared folder) and read them back."""
    path = path or shared_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_json, end_id, path)
    return read_token_files(docs.sparkSession, path)
