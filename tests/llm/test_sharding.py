from collections import Counter
from math import comb

import numpy as np
import pytest

from tillcast.llm import sharding


@pytest.mark.parametrize("good,total,taken", [(5, 12, 4), (7, 9, 6), (3, 3, 2), (0, 4, 2), (30, 1000, 500)])
def test_hypergeometric_law(good, total, taken):
    draw, n = np.random.default_rng(1), 20_000
    found = Counter(sharding.hypergeometric(draw, good, total, taken) for _ in range(n))
    for k in range(max(0, taken - total + good), min(good, taken) + 1):
        share = comb(good, k) * comb(total - good, taken - k) / comb(total, taken)
        assert abs(found.pop(k, 0) - n * share) <= 5 * (n * share * (1 - share)) ** 0.5 + 1
    assert not found


def test_hypergeometric_of_many_rows():
    found = [sharding.hypergeometric(np.random.default_rng(i), 10**12, 8 * 10**12, 10**9) for i in range(50)]
    assert abs(np.mean(found) / 125e6 - 1) < 1e-4 and len(set(found)) > 40


def test_matrix_has_exact_totals():
    rows, shards = [0, 17, 1, 400, 82], [63, 63, 62, 62, 62, 63, 63, 62]
    matrix = sharding.communication_matrix(np.random.default_rng(2), rows, shards)
    assert matrix.sum(axis=1).tolist() == rows and matrix.sum(axis=0).tolist() == shards and (matrix >= 0).all()


def test_every_row_has_a_place_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 40)
    table = spark.createDataFrame([(i // 2, f"text {i // 2}", "clash") for i in range(1001)], "doc_id long, text string, shard string").repartition(7)
    rows = sharding.shuffled_into_shards(table, 8).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in table.collect())
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(8)) and set(sizes.values()) == {125, 126}
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_order_and_shard_do_not_follow_the_rows(spark):
    rows = sharding.shuffled_into_shards(spark.range(4000).withColumnRenamed("id", "doc_id"), 4).collect()
    place = {r.doc_id: r.shard * 1000 + r.slot for r in rows}
    assert abs(np.corrcoef(range(4000), [place[i] for i in range(4000)])[0, 1]) < 0.08
    assert abs(np.mean([place[i] < place[i + 1] for i in range(3999)]) - 0.5) < 0.05


def test_few_and_odd_rows(odd_docs):
    rows = sharding.shuffled_into_shards(odd_docs, 64).collect()
    assert len(rows) == odd_docs.count() == len({r.shard for r in rows}) and {r.slot for r in rows} == {0}
    assert sharding.shuffled_into_shards(odd_docs.limit(0), 8).count() == 0
