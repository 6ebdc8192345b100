import pytest

from tests.oracle import assert_same
from tillcast.operators import resends as rs
from tillcast.plans import items, jobs, resends
from tillcast.plans.sales import cleaned_sales
from tillcast.sources.readers import read_resends

CASES = [
    (resends.upsert_receipt_resends, resends.UPSERT_RECEIPT_RESENDS_SQL),
    (resends.resend_changes, resends.RESEND_CHANGES_SQL),
    (resends.corrected_daily_demand, resends.CORRECTED_DAILY_DEMAND_SQL),
    (resends.late_receipt_report, resends.LATE_RECEIPT_REPORT_SQL),
    (jobs.revenue_restatement_run, resends.REVENUE_RESTATEMENT_SQL),
    (jobs.catalog_price_check, items.CATALOG_PRICE_CHECK_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, reference):
    assert_same(query(spark, small_dir), reference, small_dir)


def test_upsert_is_idempotent(spark, small_dir):
    once = resends.upsert_receipt_resends(spark, small_dir)
    twice = rs.upsert(once, read_resends(spark, small_dir))
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_every_change_type_is_known(spark, small_dir):
    kinds = {r[0] for r in resends.resend_changes(spark, small_dir)
             .select("change_type").distinct().collect()}
    assert kinds <= {"insert", "same", "update"}
    assert "insert" in kinds and "update" in kinds
    assert cleaned_sales(spark, small_dir).count() > 0
