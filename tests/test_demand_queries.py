import pytest

from tests.oracle import assert_same
from tillcast.plans import jobs, demand

CASES = [
    (demand.daily_demand, demand.DAILY_DEMAND_SQL),
    (jobs.daily_demand_build, demand.DAILY_DEMAND_BUILD_SQL),
    (demand.daily_calendar_features, demand.DAILY_CALENDAR_FEATURES_SQL),
    (demand.demand_lag_features, demand.DEMAND_LAG_FEATURES_SQL),
    (demand.demand_rolling_features, demand.DEMAND_ROLLING_FEATURES_SQL),
    (demand.daily_dataset_checks, demand.DAILY_DATASET_CHECKS_SQL),
    (demand.outlet_date_coverage, demand.OUTLET_DATE_COVERAGE_SQL),
    (demand.missing_dates, demand.MISSING_DATES_SQL),
    (demand.outlet_closures, demand.OUTLET_CLOSURES_SQL),
    (demand.ml_feature_table, demand.ML_FEATURE_TABLE_SQL),
    (demand.chronological_split, demand.CHRONOLOGICAL_SPLIT_SQL),
    (demand.train_medians, demand.TRAIN_MEDIANS_SQL),
    (demand.weekly_naive_baseline, demand.WEEKLY_NAIVE_BASELINE_SQL),
    (demand.naive_outlet_metrics, demand.NAIVE_OUTLET_METRICS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, reference):
    assert_same(query(spark, small_dir), reference, small_dir)
