"""Physical plan checks: no Python evaluation, broadcast catalog joins,
pruned scans."""

import pytest

from tillcast.operators import items as match
from tillcast.plans import demand, forecasting, items, products, resends, sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [sales.cleaned_sales, sales.outlet_sales, sales.monthly_sales, items.item_match,
           items.item_match, products.product_performance, demand.daily_table,
           demand.train_medians, forecasting.recursive_naive_forecast,
           forecasting.demand_index_levels, resends.upsert_receipt_resends]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_catalog_matching_is_broadcast(spark, small_dir):
    text = plan_text(match.parse_and_match(sales.cleaned_sales(spark, small_dir), items.prepared_catalog(spark, small_dir)))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = sales.outlet_sales(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and all("Items" not in line and "PaymentMethod" not in line for line in scan)


@pytest.mark.parametrize("query", [products.product_performance, products.category_performance, products.outlet_category_performance,
                                   items.item_dataset_summary])
def test_distinct_counts_copy_no_rows(spark, small_dir, query):
    assert "Expand" not in plan_text(query(spark, small_dir))
