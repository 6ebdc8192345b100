import pytest

from tests.oracle import assert_same
from tillcast.plans import jobs, sales

CASES = [
    (jobs.ingest_sales, sales.INGEST_SALES_SQL),
    (sales.clean_reject_counts, sales.CLEAN_REJECT_COUNTS_SQL),
    (sales.sales_time_features, sales.SALES_TIME_FEATURES_SQL),
    (sales.sales_business_metrics, sales.SALES_BUSINESS_METRICS_SQL),
    (sales.parsed_item_count, sales.PARSED_ITEM_COUNT_SQL),
    (sales.raw_table_profile, sales.RAW_TABLE_PROFILE_SQL),
    (sales.validate_sales, sales.VALIDATE_SALES_SQL),
    (sales.sales_value_counts, sales.SALES_VALUE_COUNTS_SQL),
    (sales.executive_kpis, sales.EXECUTIVE_KPIS_SQL),
    (sales.outlet_sales, sales.OUTLET_SALES_SQL),
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.weekday_sales, sales.WEEKDAY_SALES_SQL),
    (sales.hourly_sales, sales.HOURLY_SALES_SQL),
    (sales.time_period_sales, sales.TIME_PERIOD_SALES_SQL),
    (sales.payment_sales, sales.PAYMENT_SALES_SQL),
    (sales.loyalty_sales, sales.LOYALTY_SALES_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, reference):
    assert_same(query(spark, small_dir), reference, small_dir)
