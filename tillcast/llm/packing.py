"""Best-fit packing of token pieces into sequences of fixed capacity.

The plan needs only how many pieces have each length, so its size depends on
the capacity and not on the data. Pieces then take the planned places by their
rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tillcast.llm.pieces import token_ids
from tillcast.llm.scratch import written


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Each planned row ``(length, first_rank, n, sequence_id, each, offset)``
    places ``n`` pieces of one length: ``each`` of them a sequence, from
    ``offset`` on, in sequences numbered from ``sequence_id``.
    """
    plan, spaces, groups, next_sequence = [], [], {}, 0

    def leave(space: int, first: int, sequences: int) -> None:
        if space and sequences:
            if space not in groups:
                insort(spaces, space)
            groups.setdefault(space, []).append((first, sequences))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):  # the fullest open sequences that still take this length
                space = spaces[at]
                first, sequences = groups[space].pop()
                if not groups[space]:
                    del groups[space], spaces[at]
            else:
                space, first = capacity, next_sequence
                sequences = -(-left // (capacity // length))
                next_sequence += sequences
            each = min(space // length, left)
            filled = min(sequences, left // each)
            plan.append((length, rank, filled * each, first, each, capacity - space))
            leave(space - each * length, first, filled)
            leave(space, first + filled, sequences - filled)
            left, rank = left - filled * each, rank + filled * each
    return plan


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, *kept: str) -> DataFrame:
    """``doc_id``, columns to be ``kept``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` of every document.

    Only documents of more than ``capacity`` ids, end included, are cut; all
    their pieces but the first are full. A null text is the end id alone.
    """
    n = (F.octet_length("all_ids") / 4).cast("long")
    first = (n - 1) % capacity + 1
    cut = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / capacity)), lambda i: F.struct(
        i.cast("int").alias("piece"),
        F.when(i == 0, 0).otherwise(first + (i - 1) * capacity).alias("start"),
        F.when(i == 0, first).otherwise(capacity).alias("length")))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), *kept, token_ids(F.col("text"), tokenizer_json, end_id).alias("all_ids"))
            .select("doc_id", *kept, "all_ids", F.explode(cut).alias("cut"))
            .select("doc_id", *kept, "cut.piece", "cut.start", "cut.length",
                    F.expr("substring(all_ids, cast(4 * cut.start + 1 as int), cast(4 * cut.length as int))").alias("ids")))


def _rank_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each kind as this task meets them."""
    task, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        kind = pd.Series(batch.column(batch.schema.get_field_index("_kind")).to_numpy(zero_copy_only=False))
        rank = kind.groupby(kind).cumcount() + kind.map(lambda x: seen.get(x, 0))
        for x, n in kind.value_counts().items():
            seen[x] = seen.get(x, 0) + n
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(kind), task), pa.int32()), pa.array(rank, pa.int64())],
            [*batch.schema.names, "_task", "_rank"])


def pack(pieces: DataFrame, capacity: int, apart: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Equal and repeated rows
    each get a place of their own. An empty table stays empty. Pieces that
    differ in the text column ``apart``, which has few values, never share a
    sequence.
    """
    spark = pieces.sparkSession
    own = [apart] if apart else []
    # pieces of one kind can take each other's places
    kinds = pieces.withColumn("_kind", F.concat_ws(" ", "length", apart) if apart else F.col("length").cast("long"))
    schema = StructType(list(kinds.schema.fields)).add("_task", IntegerType()).add("_rank", LongType())
    ranked = written(kinds.mapInArrow(_rank_in_task, schema), "pieces")
    by_task = ranked.groupBy("_kind", "length", *own, "_task").agg(F.count("*").alias("n"))
    counts = {}
    for r in by_task.groupBy("_kind", "length", *own).agg(F.sum("n").alias("n")).orderBy("_kind").collect():
        counts.setdefault(r[apart] if apart else None, {})[r.length] = r
    plan, used = [], 0
    for rows in counts.values():
        places = plan_places({length: r.n for length, r in rows.items()}, capacity)
        plan += [(rows[length]["_kind"], first, n, used + sequence, each, offset) for length, first, n, sequence, each, offset in places]
        used += max(sequence + n // each for _, _, n, sequence, each, _ in places)
    before = by_task.select("_kind", "_task", F.coalesce(F.sum("n").over(
        Window.partitionBy("_kind").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    places = spark.createDataFrame(plan, f"_kind {'string' if apart else 'long'}, _first long, _n long, _sequence long, _each long, _offset long")
    place = F.col("_before") + F.col("_rank") - F.col("_first")
    return (ranked.join(before, ["_kind", "_task"])
            .join(F.broadcast(places), "_kind").where((place >= 0) & (place < F.col("_n")))
            .withColumns({"sequence_id": F.col("_sequence") + F.floor(place / F.col("_each")),
                          "offset": F.col("_offset") + place % F.col("_each") * F.col("length")})
            .select(*pieces.columns, "sequence_id", "offset"))
