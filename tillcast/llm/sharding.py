"""A uniform shuffle of a table into shards of exact size.

How many rows go from each partition to each shard is drawn first, as a matrix
with the exact totals of both: what a shuffle of all rows at once would give
follows hypergeometric laws. Each partition then deals its rows out at random
in these numbers, and each shard puts what it gets in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillcast.llm.scratch import written

#: Rows of a shard that are put in order together, on average.
BUCKET_ROWS = 8192
#: monotonically_increasing_id counts the rows of a partition in so many bits.
ROW_BITS = 33


def hypergeometric(draw: np.random.Generator, good: int, total: int, taken: int) -> int:
    """How many of ``taken`` items, drawn from ``total`` without return, are among ``good``.

    The law's weights follow from one another by ratios. Only those within 40
    standard deviations are summed; all others are below what a double can hold.
    """
    if not good or not taken:
        return 0
    share, others = good / total, total - good
    reach = 40 * (taken * share * (1 - share)) ** 0.5 + 40
    low = max(0, taken - others, int(taken * share - reach))
    high = min(good, taken, int(taken * share + reach))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (others - taken + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, draw.random() * sums[-1], side="right"))


def communication_matrix(draw: np.random.Generator, rows: list[int], shards: list[int]) -> np.ndarray:
    """Rows from each partition (with ``rows``) to each shard (of size ``shards``)."""
    room, matrix = list(shards), np.zeros((len(rows), len(shards)), np.int64)
    for part, left in enumerate(rows):
        total = sum(room)
        for shard, free in enumerate(room):
            moved = hypergeometric(draw, free, total, left)
            matrix[part, shard], room[shard] = moved, free - moved
            total, left = total - free, left - moved
    return matrix


def _dealt(row: Column, parts: list[int], matrix: np.ndarray, seed: int) -> Column:
    """The shard of each row, by its place in its partition."""
    row_of = {part: i for i, part in enumerate(parts)}

    def shards_of(part: int) -> np.ndarray:
        counts = matrix[row_of[part]]
        return np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))

    @F.pandas_udf(IntegerType())
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            part, place = batch.to_numpy() >> ROW_BITS, batch.to_numpy() & (1 << ROW_BITS) - 1
            known = {p: known[p] if p in known else shards_of(p) for p in np.unique(part).tolist()}
            found = np.zeros(len(batch), np.int32)
            for p, own in known.items():
                found[part == p] = own[place[part == p]]
            yield pd.Series(found)

    return deal(row)


def shuffled_into_shards(table: DataFrame, shards: int, seed: int = 23) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps) to every row of ``table``.

    Shard sizes differ by one row at most, and every order of all rows is as
    likely as any other. Repeated rows and rows of nulls each get a place of
    their own. Columns that have the added names are replaced. With fewer rows
    than shards, some shards stay empty. Rows of a shard lie together, so
    ``write.partitionBy("shard")`` stores each shard in few files.
    """
    kept = [c for c in table.columns if c not in ("shard", "slot")]
    rows = written(table.select(*kept, F.monotonically_increasing_id().alias("_row")), "numbered-rows")
    counts = sorted(rows.groupBy(F.shiftright("_row", ROW_BITS).alias("part")).count().collect())  # one for each partition
    total = sum(r["count"] for r in counts)
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix(np.random.default_rng(seed), [r["count"] for r in counts], sizes)
    # the order within a shard is that of a random key, whose first bits part the shard into buckets
    buckets = -(-total // (shards * BUCKET_ROWS)) or 1
    key = F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(1 << 52))
    placed = rows.withColumns({"shard": _dealt(F.col("_row"), [r["part"] for r in counts], matrix, seed), "_key": key,
                               "_bucket": F.floor(key * (buckets / (1 << 52))).cast("int")})
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("n")
    starts = written(placed.groupBy("shard", "_bucket").agg(F.count("*").alias("n")).select("shard", "_bucket", before.alias("_start")), "shard-buckets")
    within = Window.partitionBy("shard", "_bucket").orderBy("_key", "_row")
    return (placed.withColumn("_place", F.row_number().over(within)).join(starts, ["shard", "_bucket"])
            .select(*kept, "shard", (F.col("_start") + F.col("_place") - 1).alias("slot")))
