import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, slot string"


def by_hand(rows, is_anchor, positives, negatives, window):
    """All scores of every anchor, in plain Python."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector, _ in rows}
    found = []
    for anchor, (label, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own == label) for i, (own, other) in whole.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [(i, -m) for m, i, same in scored if not same and window[0] * -minus <= 100 * -m <= window[1] * -minus]
            found += [(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [50, 8192])
def test_equal_to_a_search_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(4, 6))
    rows = [(i, int(c) if i % 5 else (int(c) + 1) % 4, (middles[c] + draw.normal(size=6) / 2).round(1).tolist(), "x") for i, c in enumerate(draw.integers(0, 4, 400))]
    rows += [(1000 + i, *rows[i][1:]) for i in range(60)]  # many ties
    found = hn.hard_negatives(spark.createDataFrame(rows + rows[:9], SCHEMA), F.col("vec_id") % 20 == 0, 5, 7).collect()
    expected = by_hand(rows, lambda i: i % 20 == 0, 5, 7, (30, 90))
    assert sorted(map(tuple, found)) == expected and len(expected) > 300


def test_blocks_meet_in_any_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 20)
    draw = np.random.default_rng(5)
    rows = [(i, i % 3, (1 + draw.random(4)).round(1).tolist(), "x") for i in range(90)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = by_hand(rows, lambda i: i % 3 == 0, 5, 10, (30, 90))
    assert sorted(map(tuple, found)) == expected and len(expected) > 300


def test_odd_rows(spark):
    odd = [(0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.5, 9.0, 9.0]), (3, 2, None), (4, None, [1.0, 0.0]), (5, 2, [None, 1.0]), (6, 2, [float("nan"), 1.0]),
           (7, 2, [float("-inf"), 1.0]), (None, 2, [0.5, 0.0]), (8, 1, [-1.0, 0.0]), (9, 2, [])]
    table = spark.createDataFrame([(*row, "x") for row in odd], SCHEMA)
    # shorter vectors end in zeros, and the positive with a negative score has no window
    assert [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hn.hard_negatives(table, F.col("vec_id") == 77).count() == 0


def test_scores_beyond_doubles_are_exact():
    a, b = np.array([[1 << 40, 3]]), np.array([[1 << 20, 1], [1 << 40, 1]])
    assert hn._scores(a, b).tolist() == [[(1 << 60) + 3, (1 << 63) - 1]]
