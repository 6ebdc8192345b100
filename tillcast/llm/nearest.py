"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve orders the vectors by a few directions of their own, so what is far
apart on one curve can be close on another. A curve's order is cut into ranges
of about equal size. A query is held against its own range and the ranges
beside it on every curve, and the nearest found anywhere are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import written

CURVES = 8
AXES = 8
CELL_BITS = 3
#: Ranges a curve is cut into, and how many on either side a query also searches.
#: Vectors without structure need this share of the table; 0.9 of the true neighbours are then found.
RANGES = 16
REACH = 1
#: The curves are laid out on a sample of at most about this many vectors; all vectors are then placed.
SAMPLE = 10_000
#: Most vectors, or queries, that one task holds at a time.
SLICE = 16_384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of grid ``cells`` (0 to 2**bits - 1 on every axis) on the Hilbert curve."""
    axes = [axis.astype(np.int64) for axis in cells.T]
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each finer level
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            mirrored = axis >> bit & 1 == 1
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(mirrored, low, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turn) >> bit & 1
    return keys


class Curves:
    """Directions, shifts and range borders of all curves, from a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        draw, size = np.random.default_rng(seed), sample.shape[1]
        turns = [np.linalg.qr(draw.normal(size=(size, size)))[0] for _ in range(-(-CURVES * AXES // size))]
        axes = min(AXES, size)
        directions = np.concatenate(turns, axis=1)
        self.directions = [directions[:, np.arange(c * axes, (c + 1) * axes) % directions.shape[1]] for c in range(CURVES)]
        self.shifts = draw.uniform(0, 1, (CURVES, axes))
        self.middle = sample.mean(axis=0)
        self.spread = [(sample - self.middle) @ d for d in self.directions]
        self.spread = [np.maximum(s.std(axis=0), 1e-12) for s in self.spread]
        self.borders = [np.quantile(self._keys(sample, c), np.arange(1, RANGES) / RANGES) for c in range(CURVES)]

    def _keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        side = 1 << CELL_BITS
        place = (vectors - self.middle) @ self.directions[curve] / self.spread[curve] / 6 + 0.5
        return hilbert_keys(np.clip(place * side + self.shifts[curve], 0, side - 1).astype(np.int64), CELL_BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range of every vector on every curve."""
        return np.stack([np.searchsorted(b, self._keys(vectors, c)) for c, b in enumerate(self.borders)], axis=1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Left out are null vectors, zero vectors, those with a null or non-finite
    component, and those of another length than most.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # not a number is above all
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _best_of(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query within one slice of a range."""
    vectors = vectors.sort_values("vec_id")
    ids, data = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"])
    found = []
    for at in range(0, len(queries), 256):
        some = queries.iloc[at:at + 256]
        asked = np.stack(some["vector"])
        for query_id, query, near in zip(some["query_id"], asked, asked @ data.T):
            near[ids == query_id] = -np.inf
            least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
            kept = np.flatnonzero((near >= least - 1e-9 * max(1.0, abs(least))) & (near > -np.inf))
            exact = (data[kept] * query).sum(axis=1)  # the same sum wherever the pair meets
            order = np.lexsort((ids[kept], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[kept][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(table: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product.

    ``table`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries by vec_id. A query never finds rows of its own id. Ties go to the
    smaller vec_id, and repeated rows count once. Queries whose ranges hold
    fewer than ``k`` others are held against the whole table; with fewer than
    ``k`` there, all are returned.
    """
    spark = table.sparkSession
    vectors = written(usable_vectors(table).distinct(), "vectors")
    n = vectors.count()
    share = min(1.0, SAMPLE / max(n, 1))
    sample = [r["vector"] for r in vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) < share * (1 << 52)).select("vector").collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = Curves(np.asarray(sample))

    @F.pandas_udf("array<int>")
    def ranges(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(curves.ranges(np.stack(batch)).astype(np.int32)) if len(batch) else [], dtype=object)

    placed = vectors.select("vec_id", "vector", F.posexplode(ranges("vector")).alias("curve", "range"))
    near = written(_nearest_in_ranges(placed, placed.where(is_query), k, REACH), "neighbours")
    wanted = min(k, vectors.select("vec_id").distinct().count() - 1)
    full = near.where(F.col("rank") == wanted).select(F.col("query_id").alias("vec_id"))
    short = written(vectors.where(is_query).join(full, "vec_id", "left_anti"), "lonely-vectors")
    if wanted < 1 or short.isEmpty():
        return near
    # one curve has all vectors
    first = placed.where("curve = 0")
    rest = _nearest_in_ranges(first, first.join(short.select("vec_id").distinct(), "vec_id", "left_semi"), k, RANGES)
    return near.join(full, F.col("query_id") == full["vec_id"], "left_semi").unionByName(rest)


def _nearest_in_ranges(placed: DataFrame, queries: DataFrame, k: int, reach: int) -> DataFrame:
    """The ``k`` nearest of each query within ``reach`` ranges on either side of its own."""
    spark = placed.sparkSession
    size = {(r["curve"], r["range"]): r["n"] for r in placed.groupBy("curve", "range").agg(F.count("*").alias("n")).collect()}
    asked = {(r["curve"], r["range"]): r["n"] for r in queries.groupBy("curve", "range").agg(F.count("*").alias("n")).collect()}
    # a range that outgrows a task is dealt out in slices, and so are its queries
    slices = [(c, r, -(-size[c, r] // SLICE), -(-sum(asked.get((c, r + d), 0) for d in range(-reach, reach + 1)) // SLICE) or 1) for c, r in size]
    plan = F.broadcast(spark.createDataFrame(slices, "curve int, range int, slices int, parts int"))
    groups = ["curve", "range", "slice", "part"]
    right = (placed.join(plan, ["curve", "range"])
             .select("curve", "range", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int").alias("slice"), "vec_id", "vector",
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    # new names, as both sides come from one table
    left = (queries.select(F.col("curve").alias("curve"), F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach)).alias("range"),
                           F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"))
            .join(plan, ["curve", "range"])
            .select("curve", "range", F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int").alias("part"), "query_id", "vector",
                    F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")))
    found = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInPandas(
        lambda queries, vectors: _best_of(queries, vectors, k) if len(queries) and len(vectors) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
