"""Reference-SQL comparisons on the copy of the tables with nulls, repeated
rows and repeated keys (``odd`` next to the scale folders, when present)."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from tillcast.plans import jobs, demand, forecasting, items, products, resends, sales

CASES = [
    (jobs.ingest_sales, sales.INGEST_SALES_SQL),
    (sales.clean_reject_counts, sales.CLEAN_REJECT_COUNTS_SQL),
    (sales.raw_table_profile, sales.RAW_TABLE_PROFILE_SQL),
    (sales.validate_sales, sales.VALIDATE_SALES_SQL),
    (sales.sales_value_counts, sales.SALES_VALUE_COUNTS_SQL),
    (sales.payment_sales, sales.PAYMENT_SALES_SQL),
    (items.catalog_labels, items.CATALOG_LABELS_SQL),
    (items.label_lookup_stats, items.LABEL_LOOKUP_STATS_SQL),
    (items.item_match, items.ITEM_MATCH_SQL),
    (jobs.item_sales_build, items.ITEM_SALES_BUILD_SQL),
    (items.revenue_reconciliation, items.REVENUE_RECONCILIATION_SQL),
    (products.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    (jobs.daily_demand_build, demand.DAILY_DEMAND_BUILD_SQL),
    (demand.missing_dates, demand.MISSING_DATES_SQL),
    (forecasting.demand_index_levels, forecasting.DEMAND_INDEX_LEVELS_SQL),
    (resends.upsert_receipt_resends, resends.UPSERT_RECEIPT_RESENDS_SQL),
    (resends.resend_changes, resends.RESEND_CHANGES_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, query, reference):
    assert_same(query(spark, odd_dir), reference, odd_dir)
