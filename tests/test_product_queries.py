import pytest

from tests.oracle import assert_same
from tillcast.plans import products

CASES = [
    (products.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    (products.category_performance, products.CATEGORY_PERFORMANCE_SQL),
    (products.outlet_category_performance, products.OUTLET_CATEGORY_PERFORMANCE_SQL),
    (products.monthly_category_performance, products.MONTHLY_CATEGORY_PERFORMANCE_SQL),
    (products.product_outlet_performance, products.PRODUCT_OUTLET_PERFORMANCE_SQL),
    (products.product_monthly_performance, products.PRODUCT_MONTHLY_PERFORMANCE_SQL),
    (products.top10_revenue_concentration, products.TOP10_REVENUE_CONCENTRATION_SQL),
    (products.price_units_correlation, products.PRICE_UNITS_CORRELATION_SQL),
    (products.top_products, products.TOP_PRODUCTS_SQL),
    (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, reference):
    assert_same(query(spark, small_dir), reference, small_dir)


def test_approx_receipts_within_bounds(spark, small_dir):
    exact = {tuple(r[:4]): r["Transactions"] for r in
             products.product_performance(spark, small_dir).collect()}
    approx = products.approx_product_receipts(spark, small_dir).collect()
    assert len(approx) == len(exact)
    close = 0
    for r in approx:
        t = exact[tuple(r[:4])]
        err = abs(r["ApproxTransactions"] - t)
        assert err <= 0.15 * t + 1
        close += err <= max(1, 0.05 * t)
    assert close >= 0.95 * len(approx)


def test_insight_lines_mention_every_section(spark, small_dir):
    lines = [r["line"] for r in products.product_insight_lines(spark, small_dir)
             .orderBy("section", "seq").collect()]
    assert lines[0] == "PRODUCT BUSINESS INSIGHTS"
    assert any(s.startswith("Top-10 products take") for s in lines)
    assert any(s.startswith("Correlation of average price") for s in lines)
