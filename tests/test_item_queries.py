import pytest

from tests.oracle import assert_same
from tillcast.plans import jobs, items

CASES = [
    (items.catalog_labels, items.CATALOG_LABELS_SQL),
    (items.label_lookup_stats, items.LABEL_LOOKUP_STATS_SQL),
    (items.item_explode, items.ITEM_EXPLODE_SQL),
    (items.item_match, items.ITEM_MATCH_SQL),
    (items.match_tier_counts, items.MATCH_TIER_COUNTS_SQL),
    (jobs.item_sales_build, items.ITEM_SALES_BUILD_SQL),
    (items.unmatched_items, items.UNMATCHED_ITEMS_SQL),
    (items.unmatched_item_review, items.UNMATCHED_ITEM_REVIEW_SQL),
    (items.item_count_mismatches, items.ITEM_COUNT_MISMATCHES_SQL),
    (items.revenue_reconciliation, items.REVENUE_RECONCILIATION_SQL),
    (items.item_dataset_summary, items.ITEM_DATASET_SUMMARY_SQL),
    (items.top_categories_by_items, items.TOP_CATEGORIES_BY_ITEMS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, reference):
    assert_same(query(spark, small_dir), reference, small_dir)
