"""Daily demand queries: the outlet-day table, its features, checks and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand as dm
from tillcast.operators import evaluation as ev
from tillcast.plans import sql, stages
from tillcast.plans.sales import can_store, cleaned_sales, stored_table
from tillcast.sources.readers import read_table


def daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """The outlet-days with all features, which model and forecast queries read."""
    if can_store(spark):
        return read_table(spark, stages.shared_daily(spark, folder).table(stages.DAILY))
    return dm.build_daily_table(cleaned_sales(spark, folder))


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    return ev.with_split(ev.feature_table(daily_table(spark, folder)))


_DAILY_SQL = """
SELECT CAST(DateTime AS DATE) AS Date, Outlet, count(DISTINCT ReceiptNumber) AS Orders,
  CAST(coalesce(sum(TotalItem), 0) AS BIGINT) AS ItemsSold,
  CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue,
  CAST(coalesce(sum(NetSales), 0) AS DOUBLE) AS NetRevenue,
  CAST(coalesce(sum(Tax), 0) AS DOUBLE) AS Tax,
  CASE WHEN count(DISTINCT ReceiptNumber) > 0
       THEN CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) / count(DISTINCT ReceiptNumber)
       ELSE 0.0 END AS AOV
FROM sales WHERE Outlet IS NOT NULL GROUP BY 1, 2"""

_DAILY_TABLE_SQL = f"""
SELECT Date, Outlet, Orders, ItemsSold, Revenue, NetRevenue, Tax, AOV,
  CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
  monthname(Date) AS MonthName, CAST(day(Date) AS INTEGER) AS Day,
  CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek, dayname(Date) AS DayName,
  CAST(weekofyear(Date) AS INTEGER) AS WeekOfYear,
  CAST((day(Date) - 1) // 7 + 1 AS INTEGER) AS WeekOfMonth,
  CAST(CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS IsWeekend,
  CAST(quarter(Date) AS INTEGER) AS Quarter,
  lag(Orders, 1) OVER w AS Orders_Lag_1, lag(Orders, 7) OVER w AS Orders_Lag_7,
  lag(Orders, 14) OVER w AS Orders_Lag_14, lag(Orders, 28) OVER w AS Orders_Lag_28,
  lag(Revenue, 1) OVER w AS Revenue_Lag_1, lag(Revenue, 7) OVER w AS Revenue_Lag_7,
  lag(Revenue, 14) OVER w AS Revenue_Lag_14, lag(Revenue, 28) OVER w AS Revenue_Lag_28,
  lag(ItemsSold, 1) OVER w AS Items_Lag_1, lag(ItemsSold, 7) OVER w AS Items_Lag_7,
  avg(Orders) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS Orders_RollingMean_7,
  avg(Orders) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS Orders_RollingMean_14,
  avg(Orders) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS Orders_RollingMean_28,
  avg(Revenue) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS Revenue_RollingMean_7,
  avg(Revenue) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS Revenue_RollingMean_28
FROM daily WINDOW w AS (PARTITION BY Outlet ORDER BY Date)"""


def with_daily(body: str, more: str = "") -> str:
    """``body`` with CTEs sales, daily (outlet-days) and daily_table (with features)."""
    extra = f",\n{more}" if more else ""
    return sql.with_sales(f", daily AS ({_DAILY_SQL}),\ndaily_table AS ({_DAILY_TABLE_SQL}){extra}\n{body}")


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet-day: orders, items, revenue, net revenue, tax, AOV."""
    return daily_table(spark, folder).select(*dm.DAILY_COLUMNS)


DAILY_DEMAND_SQL = with_daily("SELECT * FROM daily")


DAILY_DEMAND_BUILD_SQL = with_daily("SELECT * FROM daily_table")


def daily_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every outlet-day."""
    return daily_table(spark, folder).select("Date", "Outlet", *dm.CALENDAR_COLUMNS)


DAILY_CALENDAR_FEATURES_SQL = with_daily(
    f"SELECT Date, Outlet, {', '.join(dm.CALENDAR_COLUMNS)} FROM daily_table")


def demand_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, values 1, 7, 14, 28 observed rows back."""
    return daily_table(spark, folder).select("Date", "Outlet", *dm.lag_columns())


DEMAND_LAG_FEATURES_SQL = with_daily(
    f"SELECT Date, Outlet, {', '.join(dm.lag_columns())} FROM daily_table")


def demand_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, means over the preceding 7 / 14 / 28 observed days."""
    return daily_table(spark, folder).select("Date", "Outlet", *dm.rolling_columns())


DEMAND_ROLLING_FEATURES_SQL = with_daily(
    f"SELECT Date, Outlet, {', '.join(dm.rolling_columns())} FROM daily_table")


def daily_dataset_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeated keys, missing cells and outlets of the daily table."""
    return dm.dataset_checks(daily_table(spark, folder))


_DAILY_TABLE_COLUMNS = (dm.DAILY_COLUMNS + dm.CALENDAR_COLUMNS + dm.lag_columns()
                        + dm.rolling_columns())

DAILY_DATASET_CHECKS_SQL = with_daily(f"""
SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT Date, Outlet FROM daily_table GROUP BY 1, 2 HAVING count(*) > 1))
    AS duplicate_keys,
  ({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in _DAILY_TABLE_COLUMNS)})
    AS missing_cells,
  count(DISTINCT Outlet) AS outlets
FROM daily_table""")


def outlet_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: first and last sales day, days with sales, rows."""
    return dm.outlet_date_coverage(daily_demand(spark, folder))


OUTLET_DATE_COVERAGE_SQL = with_daily(
    "SELECT Outlet, min(Date) AS first_date, max(Date) AS last_date, "
    "count(DISTINCT Date) AS days, count(*) AS rows FROM daily GROUP BY Outlet")


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside the sales period without any sales."""
    return dm.missing_dates(daily_demand(spark, folder))


MISSING_DATES_SQL = with_daily("""
SELECT CAST(c.Date AS DATE) AS Date,
  (SELECT max(Date) - min(Date) + 1 FROM daily) AS calendar_days,
  (SELECT count(DISTINCT Date) FROM daily) AS observed_days
FROM (SELECT unnest(generate_series((SELECT min(Date) FROM daily), (SELECT max(Date) FROM daily),
                                    INTERVAL 1 DAY)) AS Date) c
WHERE CAST(c.Date AS DATE) NOT IN (SELECT Date FROM daily)""")


def ml_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, fifteen features and the target for every outlet-day."""
    return ev.feature_table(daily_table(spark, folder))


ML_FEATURE_TABLE_SQL = with_daily(
    f"SELECT Date, {', '.join(ev.FEATURES)}, Orders FROM daily_table")


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / test label per outlet-day: the last 54 distinct dates are test."""
    return split_table(spark, folder).select("Date", "Outlet", "split", "test_start")


_SPLIT_CTE = f"""bound AS (SELECT min(Date) AS test_start FROM
  (SELECT DISTINCT Date FROM daily_table ORDER BY Date DESC LIMIT {ev.TEST_DAYS})),
split AS (SELECT d.*, b.test_start,
            CASE WHEN d.Date >= b.test_start THEN 'test' ELSE 'train' END AS split
          FROM daily_table d, bound b)"""

CHRONOLOGICAL_SPLIT_SQL = with_daily("SELECT Date, Outlet, split, test_start FROM split",
                                     _SPLIT_CTE)


def train_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the numeric features over training rows."""
    return ev.train_medians(split_table(spark, folder))


TRAIN_MEDIANS_SQL = with_daily("\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, median(CAST({f} AS DOUBLE)) AS median, count({f}) AS non_null "
    f"FROM split WHERE split = 'train'" for f in ev.NUMERIC_FEATURES), _SPLIT_CTE)


def approx_train_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians of the numeric features over training rows."""
    return ev.approx_train_medians(split_table(spark, folder))


def weekly_naive_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the 7-rows-back prediction over the test period."""
    return ev.weekly_naive_baseline(split_table(spark, folder))


_METRICS_SQL = """count(*) AS rows, avg(abs(Orders_Lag_7 - Orders)) AS MAE,
  sqrt(avg((Orders_Lag_7 - Orders) * (Orders_Lag_7 - Orders))) AS RMSE,
  sum(abs(Orders_Lag_7 - Orders)) / NULLIF(sum(abs(Orders)), 0) * 100 AS WAPE_Percent,
  avg(CASE WHEN abs(Orders) + abs(Orders_Lag_7) > 0
           THEN 2.0 * abs(Orders_Lag_7 - Orders) / (abs(Orders) + abs(Orders_Lag_7)) END) * 100
    AS SMAPE_Percent"""

WEEKLY_NAIVE_BASELINE_SQL = with_daily(
    f"SELECT 'WeeklyNaiveBaseline' AS Model, {_METRICS_SQL} FROM split "
    "WHERE split = 'test' AND Orders IS NOT NULL AND Orders_Lag_7 IS NOT NULL", _SPLIT_CTE)


def naive_outlet_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet accuracy of the weekly-naive prediction over the test period."""
    return ev.naive_outlet_metrics(split_table(spark, folder))


NAIVE_OUTLET_METRICS_SQL = with_daily(
    f"SELECT Outlet, {_METRICS_SQL} FROM split "
    "WHERE split = 'test' AND Orders IS NOT NULL AND Orders_Lag_7 IS NOT NULL GROUP BY Outlet",
    _SPLIT_CTE)


def approx_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders and exact revenue per outlet-day."""
    return dm.approx_daily_orders(cleaned_sales(spark, folder))


def daily_demand_densified(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand on every calendar day, with lags and rolling means."""
    return dm.densified(daily_demand(spark, folder))


def outlet_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The staffing view: what each outlet sells on each weekday."""
    return dm.weekday_profile(daily_demand(spark, folder))


def outlet_closures(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each outlet sold nothing."""
    return dm.closures(daily_demand(spark, folder))


OUTLET_CLOSURES_SQL = with_daily("""
SELECT Outlet, min(day) AS ClosedFrom, max(day) AS ClosedTo, count(*) AS Days,
  count(*) FILTER (WHERE day NOT IN (SELECT Date FROM daily)) AS NetworkDays,
  max(day) = (SELECT max(Date) FROM daily) AS StillClosed
FROM (SELECT Outlet, day, day - CAST(row_number() OVER (PARTITION BY Outlet ORDER BY day) AS INTEGER) AS stretch
      FROM (SELECT Outlet, CAST(unnest(generate_series(min(Date), (SELECT max(Date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day
            FROM daily GROUP BY Outlet) c
      WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.Outlet = c.Outlet AND d.Date = c.day))
GROUP BY Outlet, stretch""")


def order_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries from which orders of any range of days are answered."""
    return stored_table(spark, folder, "order_summaries", ["receipts"], lambda: dm.order_summaries(cleaned_sales(spark, folder)))


def approx_period_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders of every month, quarter, year and the whole history."""
    return dm.period_orders(order_summaries(spark, folder))
