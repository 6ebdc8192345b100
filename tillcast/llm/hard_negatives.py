"""Hard negatives: rows of other labels that score almost as high as a positive.

Each positive of an anchor has a window of scores for its negatives, and these
windows overlap. Their upper limits cut the scores into slots that don't. So
every block of rows keeps only the best few of each slot, and a positive's
negatives start where its own slot does in the anchor's falling order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import written

#: Most anchors, or rows, that one task holds at a time.
BLOCK = 8192
_HIGHEST, _LOWEST = (1 << 63) - 1, -(1 << 63)


def comparable_rows(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose components are whole numbers of 1/``scale``."""
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # not a number is above all
    return (table.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", vector.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = vectors.map(len).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = np.concatenate(vectors.tolist())
    return matrix


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exactly; what no long can hold becomes the nearest long."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), _LOWEST, _HIGHEST).astype(np.int64)


def _best_of_slots(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> Iterator[tuple]:
    """The ``k`` best rows of each slot of each anchor within one block."""
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
    rows = rows.sort_values("vec_id")
    for label, some in anchors.groupby("label"):
        others = rows[(rows["label"] == label) == same_label]
        if not len(others):
            continue
        ids, data = others["vec_id"].to_numpy(), _matrix(others["vector"], width)
        for at in range(0, len(some), 256):
            part = some.iloc[at:at + 256]
            for anchor, edges, scores in zip(part["anchor_id"], part["edges"], _scores(_matrix(part["vector"], width), data)):
                for slot, (top, below) in enumerate(zip(edges, edges[1:])):
                    inside = np.flatnonzero((scores <= top) & (scores > below) & (ids != anchor))
                    if len(inside) > k:
                        inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                    for i in inside[np.argsort(-scores[inside], kind="stable")][:k]:
                        yield anchor, slot, ids[i], scores[i]


def _best(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``slot``, ``vec_id`` and ``score`` of the ``k`` best rows in each slot of each anchor.

    ``edges`` of an anchor has the upper limits of its slots in falling order,
    then what all scores must exceed. Anchors and rows meet block by block; both
    sides number the blocks in one type, as equal numbers of two types are sent
    to different tasks.
    """
    parts, slices = (max(1, -(-n // BLOCK)) for n in sizes)
    left = anchors.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    right = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    columns = ["anchor_id", "slot", "vec_id", "score"]

    def visit(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_best_of_slots(anchors, rows, same_label, k) if len(anchors) and len(rows) else [], columns=columns)

    found = left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInPandas(visit, "anchor_id long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``table`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks
    the anchors by vec_id. An anchor's positives are the best other rows of its
    label. A positive's negatives are the best rows of other labels whose score
    is within ``window``, in percent of the positive's. Scores are inner
    products of components rounded down to 1/``scale``, and ties go to the
    smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as ending in zeros. Repeated
    rows count once; of different rows with one vec_id, that with the smallest
    label, then vector counts. A positive with a score below zero has no window.
    """
    low, high = window
    rows = written(comparable_rows(table, scale), "labelled-vectors")
    # new names, as both sides of the comparison come from one table
    anchors = rows.where(is_anchor).select(*[F.col(c).alias(name) for c, name in zip(rows.columns, ["anchor_id", "label", "vector"])])
    sizes = anchors.count(), rows.count()
    nearest = written(_best(anchors.withColumn("edges", F.lit([_HIGHEST, _LOWEST])), rows, sizes, True, positives)
                      .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wide = F.col("positive_score").cast("decimal(38,0)")
    windows = nearest.where("positive_score >= 0").select("*", F.floor(wide * high / 100).cast("long").alias("most"), F.ceil(wide * low / 100).cast("long").alias("least"))
    edges = windows.groupBy("anchor_id").agg(F.concat(F.sort_array(F.collect_set("most"), asc=False), F.array(F.min("least") - 1)).alias("edges"))
    falling = (_best(anchors.join(edges, "anchor_id"), rows, sizes, False, negatives)
               .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("falling")))
    first = F.slice(F.filter("falling", lambda x: -x["minus"] <= F.col("most")), 1, negatives)
    return (windows.join(falling, "anchor_id").select("*", F.posexplode(F.filter(first, lambda x: -x["minus"] >= F.col("least"))).alias("at", "found"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("found.minus")).alias("negative_score")))
