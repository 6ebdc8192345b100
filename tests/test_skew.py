"""A receipt number holding a third of all rows (made-up rows for the test)."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillcast.operators import catalog as cat
from tillcast.operators import cleaning, items as it, product_reports as pr
from tillcast.sources.schemas import RAW_PRODUCTS, RAW_RECEIPTS

PRICES = {"Latte": 30.0, "Scone": 20.0, "Tea": 10.0, "Bagel": 15.0}


@pytest.fixture(scope="module")
def hot_sales(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        number = "R-HOT" if i % 3 == 0 else f"R{i:05d}"
        picked = rnd.sample(sorted(PRICES), rnd.randint(1, 3))
        total = sum(PRICES[p] for p in picked)
        rows.append((f"SHOP{1 + i % 5:05d}", "2025-03-0%d" % (1 + i % 9), "10:00:00", number,
                     ", ".join(picked), "Cash", f"{total:.2f}", "0", f"{total + 1:.2f}",
                     str(len(picked)), "0"))
    raw = spark.createDataFrame(rows, RAW_RECEIPTS).repartition(8)
    return cleaning.clean_sales(raw)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(i, name, "-", "Food", None, f"{price:.0f}")
            for i, (name, price) in enumerate(sorted(PRICES.items()), start=1)]
    return cat.prepare_catalog(spark.createDataFrame(rows, RAW_PRODUCTS))


def test_hot_receipt_allocation_matches_brute_force(hot_sales, catalog):
    fact = it.item_fact(it.parse_and_match(hot_sales, catalog)).toPandas()
    sales = hot_sales.toPandas()
    lines = sales.assign(part=sales["Items"].str.split(", ")).explode("part")
    lines["price"] = lines["part"].map(PRICES)
    price_total = lines.groupby("ReceiptNumber")["price"].sum()
    lines["share"] = lines["price"] / lines["ReceiptNumber"].map(price_total)
    lines["alloc"] = lines["share"] * lines["TotalAmount"].astype(float)
    assert len(fact) == len(lines)
    assert fact["AllocatedRevenue"].sum() == pytest.approx(lines["alloc"].sum(), rel=1e-9)
    hot = fact[fact["ReceiptNumber"] == "R-HOT"]
    assert hot["PriceShare"].sum() == pytest.approx(1.0, rel=1e-9)
    assert (hot["ReceiptCatalogPriceTotal"] == price_total["R-HOT"]).all()
    per_product = pr.product_performance(
        it.item_fact(it.parse_and_match(hot_sales, catalog))).toPandas()
    assert per_product["UnitsSold"].sum() == len(lines)


def test_receipt_totals_use_aggregate_not_window(hot_sales, catalog):
    fact = it.item_fact(it.parse_and_match(hot_sales, catalog))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "HashAggregate" in plan
    assert isinstance(fact.select(F.sum("AllocatedRevenue")).first()[0], float)
