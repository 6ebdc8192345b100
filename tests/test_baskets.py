"""Products bought together, against a count of all pairs in plain Python."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from tillcast.operators import baskets

CATALOG = "ProductId long, ProductLabel string"


def test_pairs_by_hand(spark):
    day, night = dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 1, 23)
    rows = [("A", "1", day, 1), ("A", "1", night, 2), ("A", "1", day, 2), (None, "1", day, 1), (None, "1", day, 2), ("A", "2", day, 1), ("A", None, day, 3), ("A", None, day, 1),
            ("A", "1", day + dt.timedelta(1), 3)]
    items = spark.createDataFrame(rows, "Outlet string, ReceiptNumber string, DateTime timestamp_ntz, ProductId long")
    found = baskets.bought_together(items, spark.createDataFrame([(1, "Tea"), (2, "Bun"), (3, "Jam")], CATALOG)).collect()
    # four baskets; tea is in three of them and buns in two, both with tea
    assert [tuple(r) for r in found] == [(1, 2, "Tea", "Bun", 2, 3, 2, 0.5, 2 / 3, 1.0, 8 / 6)]


@pytest.mark.parametrize("slice_", [4, 64])
def test_wide_baskets_lose_no_pair(spark, monkeypatch, slice_):
    monkeypatch.setattr(baskets, "SLICE", slice_)
    draw = random.Random(1)
    sets = [sorted(draw.sample(range(90), n)) for n in [1, 2, 3, 4, 5, 9, 17, 80, 90] for _ in range(4)]
    found = baskets.pair_counts(spark.createDataFrame([(s,) for s in sets], "products array<long>")).collect()
    expected = Counter(pair for s in sets for pair in [*combinations(s, 2), *[(p, p) for p in s]])
    assert {(r.ProductA, r.ProductB): r.n for r in found} == expected
