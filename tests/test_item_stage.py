"""Stored item tables, from a few made-up receipts."""

import pytest

from tillcast.operators import items as it
from tillcast.plans import items, stages
from tillcast.sources.readers import read_table
from tillcast.sources.schemas import RAW_PRODUCTS, RAW_RECEIPTS


@pytest.fixture
def exports(spark, tmp_path):
    receipt = ("SHOP1", "2025-03-01", "10:00:00", "R1", "Tea, Cake", "Cash", "30", "0", "30", "2", "0")
    spark.createDataFrame([receipt], RAW_RECEIPTS).write.parquet(f"{tmp_path}/receipts.parquet")
    spark.createDataFrame([(1, "Tea", "-", "Drinks", None, "10")], RAW_PRODUCTS).write.parquet(f"{tmp_path}/products.parquet")
    return str(tmp_path)


def test_matching_needs_no_item_fact(spark, exports, monkeypatch):
    monkeypatch.setattr(stages, "item_stage", None)
    assert {(r.TransactionItem, r.ProductId) for r in items.item_match(spark, exports).collect()} == {("Tea", 1), ("Cake", None)}


def test_only_unmatched_items_keep_the_whole_list(spark, exports):
    lists = {r.TransactionItem: r.Items for r in items.parsed_items(spark, exports).collect()}
    assert lists == {"Tea": None, "Cake": "Tea, Cake"}


def test_item_fact_has_the_calendar_of_its_receipt(spark, exports):
    paths = stages.shared_items(spark, exports)
    fact, sale = (read_table(spark, paths.table(name)).first().asDict() for name in (stages.ITEMS, stages.SALES))
    assert list(fact) == it.ITEM_FACT_COLUMNS + stages.ITEM_TIME_COLUMNS
    assert all(fact[c] == sale[c] for c in stages.ITEM_TIME_COLUMNS)
