import pytest

from tests.oracle import assert_same
from tillcast.plans import forecasting as fq

CASES = [
    (fq.future_calendar, fq.FUTURE_CALENDAR_SQL),
    (fq.recursive_naive_forecast, fq.RECURSIVE_NAIVE_FORECAST_SQL),
    (fq.demand_index_levels, fq.DEMAND_INDEX_LEVELS_SQL),
    (fq.forecast_outlet_summary, fq.FORECAST_OUTLET_SUMMARY_SQL),
    (fq.forecast_daily_totals, fq.FORECAST_DAILY_TOTALS_SQL),
    (fq.outlet_forecast_insights, fq.OUTLET_FORECAST_INSIGHTS_SQL),
    (fq.daily_forecast_insights, fq.DAILY_FORECAST_INSIGHTS_SQL),
    (fq.top_product_signals, fq.TOP_PRODUCT_SIGNALS_SQL),
    (fq.category_signals, fq.CATEGORY_SIGNALS_SQL),
    (fq.forecast_overview, fq.FORECAST_OVERVIEW_SQL),
    (fq.forecast_extreme_days, fq.FORECAST_EXTREME_DAYS_SQL),
    (fq.dash_kpis, fq.DASH_KPIS_SQL),
    (fq.dash_sales_summary, fq.DASH_SALES_SUMMARY_SQL),
    (fq.dash_monthly, fq.DASH_MONTHLY_SQL),
    (fq.dash_outlet, fq.DASH_OUTLET_SQL),
    (fq.dash_breakdowns, fq.DASH_BREAKDOWNS_SQL),
    (fq.dash_forecast_view, fq.DASH_FORECAST_VIEW_SQL),
    (fq.dash_forecast_series, fq.DASH_FORECAST_SERIES_SQL),
    (fq.dash_outlet_signals, fq.DASH_OUTLET_SIGNALS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, reference):
    assert_same(query(spark, small_dir), reference, small_dir)


@pytest.mark.parametrize("query", [fq.forecast_summary_report, fq.recommendation_lines])
def test_text_reports_have_lines(spark, small_dir, query):
    lines = query(spark, small_dir).orderBy("section", "seq").collect()
    assert len(lines) > 10
    assert all(r["line"] is not None for r in lines)
