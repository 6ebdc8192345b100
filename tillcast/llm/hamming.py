"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments. If a code differs from the query in at most
``SEGMENTS * (r + 1) - 1`` bits, one of its segments differs in at most ``r``.
So queries look up their segments with ever more bits flipped, and stop as soon
as their ``k``-th neighbour lies within what has surely been seen.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import written

BITS = 64
SEGMENTS = 5


def sign_code(vector: Column) -> Column:
    """One bit for each of the first 64 components: whether it is above zero."""
    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit))


def _segments() -> list[tuple[int, int]]:
    edges = [BITS * i // SEGMENTS for i in range(SEGMENTS + 1)]
    return [(start, end - start) for start, end in zip(edges, edges[1:])]


def _looked_up(flips: list[list[int]]) -> Column:
    """Each segment's number and value under each of its ``flips``."""
    def segment(number: int, start: int, width: int, own: list[int]) -> Column:
        value = F.shiftrightunsigned("code", start).bitwiseAND(F.lit((1 << width) - 1))
        return F.transform(F.lit(own), lambda flip: value.bitwiseXOR(flip.cast("long")) * SEGMENTS + number)

    return F.explode(F.concat(*[segment(number, *span, own) for number, (span, own) in enumerate(zip(_segments(), flips)) if own]))


def _sorted(table: DataFrame) -> DataFrame:
    """``table`` as a side of a join by sorting.

    Spark judges a written table by its compressed size and would collect many
    of them, one or more for each radius, on the driver to broadcast them.
    """
    return table.hint("merge")


def nearest_codes(codes: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``distance`` in bits.

    ``codes`` needs ``vec_id`` and ``code`` (a 64-bit integer); ``is_query``
    picks the queries by vec_id. Rows without a code take no part, repeated
    rows count once, and a query never finds its own id. Ties go to the smaller
    vec_id. With fewer than ``k`` others, all are returned.
    """
    spark = codes.sparkSession
    codes = codes.select(F.col("vec_id").cast("long").alias("vec_id"), "code").where("vec_id is not null and code is not null").distinct()
    # of equal codes, only the first k + 1 can be among anyone's k nearest
    by_code = Window.partitionBy("code").orderBy("vec_id")
    kept = written(codes.withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1).drop("n"), "codes")
    wanted = min(k, kept.count() - 1)
    open_ = written(codes.where(is_query).select(F.col("vec_id").alias("query_id"), "code", F.lit(BITS).alias("worst")), "code-queries")
    found = spark.createDataFrame([], "query_id long, vec_id long, distance int")
    if wanted < 1:
        return found.select("query_id", F.lit(1).alias("rank"), "vec_id", "distance")
    index = written(kept.select("vec_id", "code", _looked_up([[0]] * SEGMENTS).alias("key")), "code-index")
    done = found
    for radius in range(max(width for _, width in _segments()) + 1):
        flips = [[sum(1 << b for b in chosen) for chosen in combinations(range(width), radius)] for _, width in _segments()]
        distance = F.bit_count(F.col("q.code").bitwiseXOR(F.col("c.code")))
        asked = open_.select("query_id", "code", "worst", _looked_up(flips).alias("key"))
        seen = (asked.alias("q").join(_sorted(index.alias("c")), (F.col("q.key") == F.col("c.key")) & (distance <= F.col("worst")) & (F.col("query_id") != F.col("vec_id")))
                .select("query_id", "vec_id", distance.cast("int").alias("distance")))
        best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
        found = written(found.unionByName(seen).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted).drop("rank"), "codes-found")
        # the k-th distance so far bounds what is still worth a look
        reached = found.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        covered = SEGMENTS * (radius + 1) - 1
        state = open_.drop("worst").join(_sorted(reached), "query_id", "left")
        settled = (F.col("n") == wanted) & (F.col("far") <= covered)
        done = done.unionByName(found.join(_sorted(state.where(settled).select("query_id")), "query_id", "left_semi"))
        open_ = written(state.where(~F.coalesce(settled, F.lit(False)))
                        .select("query_id", "code", F.when(F.col("n") == wanted, F.col("far")).otherwise(BITS).alias("worst")), "code-queries")
        if open_.isEmpty():
            break
        found = found.join(_sorted(open_), "query_id", "left_semi")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return done.withColumn("rank", F.row_number().over(order)).select("query_id", "rank", "vec_id", "distance")
