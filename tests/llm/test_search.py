import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import hamming, nearest


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 2), (4, 2)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    grid = np.stack(np.meshgrid(*[range(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = nearest.hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall_and_scores(spark):
    draw = np.random.default_rng(1)
    data = draw.normal(size=(3000, 16)) + draw.normal(size=(10, 16))[draw.integers(0, 10, 3000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    rows = nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0, 10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        scores = data @ data[q]
        scores[q] = -np.inf
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        assert all(r.score == pytest.approx(scores[r.vec_id], rel=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / 600 >= 0.9


def test_unusable_vectors_take_no_part(spark):
    odd = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [1.0])]
    table = spark.createDataFrame(odd + odd[-2:-1], "vec_id long, embedding array<float>")
    rows = nearest.nearest_vectors(table, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 6, 1.0), (0, 2, 7, 1.0)]
    assert nearest.nearest_vectors(table.limit(0), F.col("vec_id") == 0, 3).count() == 0


@pytest.mark.parametrize("n", [2, 21, 45])
def test_few_vectors_find_all_neighbours(spark, n):
    draw = np.random.default_rng(n)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(n, 8)))]
    table = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, 20).collect()
    for q in range(0, n, 20):
        scores = {i: float(np.dot(v, rows[q][1])) for i, v in rows if i != q}
        own = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        assert len(own) == min(20, n - 1) and (n > 21 or own == sorted(scores, key=lambda i: -scores[i]))


def test_nearest_codes_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    codes = [int(c) for c in draw.integers(-2**63, 2**63, 700)]
    codes += [codes[0] ^ 1 << int(b) for b in draw.integers(0, 60, 30)] + [codes[5]] * 40
    table = spark.createDataFrame([*enumerate(codes), (None, 1), (9999, None)], "vec_id long, code long")
    rows = hamming.nearest_codes(table, F.col("vec_id") % 100 == 0, 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(codes), 100):
        near = sorted((((c ^ codes[q]) & (1 << 64) - 1).bit_count(), i) for i, c in enumerate(codes) if i != q)[:7]
        expected += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    assert [tuple(r) for r in rows] == expected


def test_nearest_codes_broadcast_no_table(spark, capsys):
    draw = np.random.default_rng(4)
    table = spark.createDataFrame(list(enumerate(map(int, draw.integers(-2**63, 2**63, 300)))), "vec_id long, code long")
    hamming.nearest_codes(table, F.col("vec_id") % 100 == 0, 7).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_few_codes(spark):
    table = spark.createDataFrame([(0, 0), (1, 7)], "vec_id long, code long")
    assert [tuple(r) for r in hamming.nearest_codes(table, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 3)]
    assert hamming.nearest_codes(table.limit(1), F.lit(True), 5).count() == 0


def test_sign_code(spark):
    vector = spark.createDataFrame([([0.5, -1.0, 0.0, 2.0],)], "v array<double>")
    assert vector.select(hamming.sign_code(F.col("v"))).first()[0] == 0b1001
