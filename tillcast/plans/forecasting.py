"""Forecast queries: future calendar, recursive naive forecast, demand levels,
summaries, business insights and dashboard panels.

The naive recursive forecast (each day repeats the value seven steps back)
stands in for a trained model so that every downstream report can be stated
exactly; the model-driven forecast lives in ``plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import forecast as fc
from tillcast.operators import insights as ins
from tillcast.operators import product_reports as pr
from tillcast.operators import report_lines as rl
from tillcast.operators import sales_reports as sr
from tillcast.plans import products as products_plan
from tillcast.plans import sql
from tillcast.plans.demand import daily_demand, with_daily
from tillcast.plans.items import item_sales
from tillcast.plans.sales import enriched_sales, stored_table


def naive_forecast_from_daily(d: DataFrame, horizon: int = fc.HORIZON) -> DataFrame:
    calendar = fc.future_calendar(d, horizon)
    steps = fc.recursive_naive(fc.history_state(d), horizon)
    return fc.attach_dates(steps, calendar)


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return naive_forecast_from_daily(daily_demand(spark, folder))


def naive_levels(spark: SparkSession, folder: str) -> DataFrame:
    return fc.demand_levels(naive_forecast(spark, folder))


_NAIVE_CTES = """calendar AS (
  SELECT o.Outlet, CAST(m.last_day + t.t * INTERVAL 1 DAY AS DATE) AS Date, t.t
  FROM (SELECT DISTINCT Outlet FROM daily) o, (SELECT max(Date) AS last_day FROM daily) m,
       range(1, 15) t(t)),
hist AS (SELECT Outlet, Orders, row_number() OVER (PARTITION BY Outlet ORDER BY Date) - 1 AS idx,
           count(*) OVER (PARTITION BY Outlet) AS n FROM daily),
naive AS (SELECT c.Date, c.Outlet, CAST(h.Orders AS INTEGER) AS ForecastOrders
          FROM calendar c JOIN hist h ON c.Outlet = h.Outlet AND h.idx = h.n - 7 + (c.t - 1) % 7),
levels AS (
  SELECT *, CASE WHEN DemandIndex >= 115 THEN 'High' WHEN DemandIndex <= 85 THEN 'Low'
                 ELSE 'Normal' END AS DemandLevel
  FROM (SELECT Date, Outlet, ForecastOrders, dayname(Date) AS DayName,
          CAST(CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS IsWeekend,
          CASE WHEN avg(ForecastOrders) OVER (PARTITION BY Outlet) > 0
               THEN ForecastOrders * 100.0 / avg(ForecastOrders) OVER (PARTITION BY Outlet)
               ELSE 0.0 END AS DemandIndex
        FROM naive))"""


def with_forecast(body: str, more: str = "") -> str:
    """``body`` with CTEs sales, daily, daily_table, calendar, hist, naive, levels."""
    return with_daily(body, _NAIVE_CTES + (f",\n{more}" if more else ""))


# ---------------------------------------------------------------- forecast
def future_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every outlet x the 14 days after the last sales day, with calendar columns."""
    return fc.future_calendar(daily_demand(spark, folder))


FUTURE_CALENDAR_SQL = with_forecast("""
SELECT Date, Outlet, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
  CAST(day(Date) AS INTEGER) AS Day, CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek,
  dayname(Date) AS DayName, CAST(weekofyear(Date) AS INTEGER) AS WeekOfYear,
  CAST((day(Date) - 1) // 7 + 1 AS INTEGER) AS WeekOfMonth,
  CAST(CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS IsWeekend,
  CAST(quarter(Date) AS INTEGER) AS Quarter
FROM calendar""")


def recursive_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """14-day recursive forecast repeating the value seven steps back."""
    return naive_forecast(spark, folder)


RECURSIVE_NAIVE_FORECAST_SQL = with_forecast("SELECT Date, Outlet, ForecastOrders FROM naive")


def demand_index_levels(spark: SparkSession, folder: str) -> DataFrame:
    """High / Normal / Low demand relative to the outlet's own forecast mean."""
    return naive_levels(spark, folder)


DEMAND_INDEX_LEVELS_SQL = with_forecast("SELECT * FROM levels")


def forecast_outlet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: total, average, peak, lowest and high-demand days."""
    return fc.outlet_summary(naive_levels(spark, folder))


FORECAST_OUTLET_SUMMARY_SQL = with_forecast("""
SELECT Outlet, CAST(sum(ForecastOrders) AS BIGINT) AS TotalForecastOrders,
  avg(ForecastOrders) AS AverageDailyOrders, max(ForecastOrders) AS PeakDailyOrders,
  min(ForecastOrders) AS LowestDailyOrders,
  count(*) FILTER (WHERE DemandLevel = 'High') AS HighDemandDays
FROM levels GROUP BY Outlet""")


def forecast_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Network forecast orders per day."""
    return fc.daily_totals(naive_forecast(spark, folder))


FORECAST_DAILY_TOTALS_SQL = with_forecast(
    "SELECT Date, CAST(sum(ForecastOrders) AS BIGINT) AS TotalForecastOrders FROM naive GROUP BY Date")


def summary_lines(levels: DataFrame, horizon: int = fc.HORIZON) -> DataFrame:
    """The forecast summary text: horizon, totals per outlet and day, high days."""
    spark = levels.sparkSession
    span = levels.agg(F.min("Date").alias("d0"), F.max("Date").alias("d1"),
                      F.sum("ForecastOrders").alias("total"))
    parts = [
        rl.text_lines(spark, 0, ["FUTURE DEMAND FORECAST SUMMARY", ""]),
        rl.formatted(span, 1, F.format_string(
            f"Horizon: {horizon} days, %s to %s; total forecast orders: %d",
            F.col("d0").cast("string"), F.col("d1").cast("string"), F.col("total"))),
        rl.text_lines(spark, 2, ["", "Per outlet (total / average / peak / lowest / high days):"]),
        rl.formatted(fc.outlet_summary(levels), 3, F.format_string(
            "%s: %d / %.1f / %d / %d / %d", "Outlet", "TotalForecastOrders", "AverageDailyOrders",
            "PeakDailyOrders", "LowestDailyOrders", "HighDemandDays"), [F.col("Outlet")]),
        rl.text_lines(spark, 4, ["", "Per day (network total):"]),
        rl.formatted(fc.daily_totals(levels), 5, F.format_string(
            "%s: %d", F.col("Date").cast("string"), F.col("TotalForecastOrders")), [F.col("Date")]),
        rl.text_lines(spark, 6, ["", "High-demand outlet-days:"]),
        rl.formatted(levels.where(F.col("DemandLevel") == "High"), 7, F.format_string(
            "%s %s: %d orders (index %.1f)", F.col("Date").cast("string"), F.col("Outlet"),
            F.col("ForecastOrders"), F.col("DemandIndex")), [F.col("Date"), F.col("Outlet")]),
    ]
    return rl.combine(parts)


def forecast_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast summary text lines (section, seq, line)."""
    return summary_lines(naive_levels(spark, folder))


# ---------------------------------------------------------------- insights
def outlet_forecast_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet forecast totals, high / low days, share and operational signal."""
    return ins.outlet_insights(naive_levels(spark, folder))


OUTLET_FORECAST_INSIGHTS_SQL = with_forecast("""
SELECT *, CASE WHEN HighDemandDays >= 3 THEN 'Prepare for elevated demand'
               WHEN AverageDailyOrders >= 75 THEN 'Maintain strong operational capacity'
               WHEN AverageDailyOrders <= 40 THEN 'Monitor demand and avoid overstaffing'
               ELSE 'Maintain normal operations' END AS OperationalSignal,
  'Outlet Forecast' AS InsightType
FROM (SELECT *, CASE WHEN sum(ForecastOrders) OVER () > 0
                     THEN ForecastOrders / sum(ForecastOrders) OVER () * 100 ELSE 0.0 END
                  AS ForecastSharePercent
      FROM (SELECT Outlet, CAST(sum(ForecastOrders) AS BIGINT) AS ForecastOrders,
              avg(ForecastOrders) AS AverageDailyOrders, max(ForecastOrders) AS PeakDailyOrders,
              min(ForecastOrders) AS LowestDailyOrders,
              count(*) FILTER (WHERE DemandLevel = 'High') AS HighDemandDays,
              count(*) FILTER (WHERE DemandLevel = 'Low') AS LowDemandDays
            FROM levels GROUP BY Outlet))""")


def daily_forecast_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast day: network total, outlets high / low, demand status."""
    return ins.daily_insights(naive_levels(spark, folder))


DAILY_FORECAST_INSIGHTS_SQL = with_forecast("""
SELECT *, CASE WHEN OutletsWithHighDemand >= 2 THEN 'Multi-outlet high demand'
               WHEN OutletsWithLowDemand >= 2 THEN 'Multi-outlet low demand'
               ELSE 'Normal demand' END AS DemandStatus
FROM (SELECT Date, CAST(sum(ForecastOrders) AS BIGINT) AS TotalForecastOrders,
        count(*) FILTER (WHERE DemandLevel = 'High') AS OutletsWithHighDemand,
        count(*) FILTER (WHERE DemandLevel = 'Low') AS OutletsWithLowDemand
      FROM levels GROUP BY Date)""")


def top_product_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products by units, tagged high-volume."""
    return ins.product_signals(pr.product_performance(item_sales(spark, folder)))


TOP_PRODUCT_SIGNALS_SQL = sql.with_items("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY UnitsSold DESC, ProductId, ProductName, Variant, Category)
           AS INTEGER) AS rank, *, 'High-volume product' AS BusinessSignal FROM products)
WHERE rank <= 10""", products_plan.PRODUCTS_CTE)


def category_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue shares with a contributor label."""
    return ins.category_signals(pr.category_performance(item_sales(spark, folder)))


CATEGORY_SIGNALS_SQL = sql.with_items("""
SELECT * REPLACE (share AS RevenueSharePercent),
  CASE WHEN share >= 25 THEN 'Major revenue contributor'
       WHEN share <= 5 THEN 'Smaller revenue contributor'
       ELSE 'Important revenue contributor' END AS BusinessSignal
FROM (SELECT *, CASE WHEN sum(AllocatedRevenue) OVER () > 0
                     THEN AllocatedRevenue / sum(AllocatedRevenue) OVER () * 100 ELSE 0.0 END AS share
      FROM categories)""", products_plan.CATEGORIES_CTE).replace(
    "SELECT * REPLACE (share AS RevenueSharePercent),",
    "SELECT * EXCLUDE (share) REPLACE (share AS RevenueSharePercent),")


def forecast_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Network forecast headline."""
    return ins.forecast_overview(naive_forecast(spark, folder))


FORECAST_OVERVIEW_SQL = with_forecast("""
SELECT CAST(coalesce(sum(ForecastOrders), 0) AS BIGINT) AS TotalForecastOrders,
  count(DISTINCT Date) AS ForecastDays,
  CAST(coalesce(sum(ForecastOrders), 0) AS DOUBLE) / NULLIF(count(DISTINCT Date), 0)
    AS AverageDailyForecast,
  count(DISTINCT Outlet) AS Outlets
FROM naive""")


def forecast_extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest and five quietest forecast days."""
    return ins.extreme_days(fc.daily_totals(naive_forecast(spark, folder)))


FORECAST_EXTREME_DAYS_SQL = with_forecast("""
SELECT * FROM (SELECT 'peak' AS ranking, CAST(row_number() OVER (ORDER BY TotalForecastOrders DESC,
                 Date) AS INTEGER) AS rank, Date, TotalForecastOrders FROM totals) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'low' AS ranking, CAST(row_number() OVER (ORDER BY TotalForecastOrders,
                 Date) AS INTEGER) AS rank, Date, TotalForecastOrders FROM totals) WHERE rank <= 5""",
    "totals AS (SELECT Date, CAST(sum(ForecastOrders) AS BIGINT) AS TotalForecastOrders "
    "FROM naive GROUP BY Date)")


def recommendation_text(levels: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The business recommendation text as ordered lines."""
    spark = levels.sparkSession
    overview = ins.forecast_overview(levels)
    totals = fc.daily_totals(levels)
    extremes = ins.extreme_days(totals)
    parts = [
        rl.text_lines(spark, 0, ["BUSINESS RECOMMENDATIONS", ""]),
        rl.formatted(overview, 1, F.format_string(
            "Forecast: %d orders over %d days (%.1f per day) across %d outlets",
            "TotalForecastOrders", "ForecastDays", "AverageDailyForecast", "Outlets")),
        rl.text_lines(spark, 2, ["", "Outlets:"]),
        rl.formatted(ins.outlet_insights(levels), 3, F.format_string(
            "%s: %d orders (%.2f%% of network), %d high / %d low days - %s", "Outlet",
            "ForecastOrders", "ForecastSharePercent", "HighDemandDays", "LowDemandDays",
            "OperationalSignal"), [F.col("ForecastOrders").desc(), F.col("Outlet")]),
        rl.text_lines(spark, 4, ["", "Peak days:"]),
        rl.formatted(extremes.where(F.col("ranking") == "peak"), 5, F.format_string(
            "%d. %s: %d orders", F.col("rank"), F.col("Date").cast("string"),
            F.col("TotalForecastOrders")), [F.col("rank")]),
        rl.text_lines(spark, 6, ["", "Low days:"]),
        rl.formatted(extremes.where(F.col("ranking") == "low"), 7, F.format_string(
            "%d. %s: %d orders", F.col("rank"), F.col("Date").cast("string"),
            F.col("TotalForecastOrders")), [F.col("rank")]),
        rl.text_lines(spark, 8, ["", "Top products by units:"]),
        rl.formatted(pr.top_by(products, "UnitsSold", 5), 9, F.format_string(
            "%d. %s (%s): %d units", "rank", "ProductName", "Variant", "UnitsSold"),
            [F.col("rank")]),
        rl.text_lines(spark, 10, ["", "Categories:"]),
        rl.formatted(ins.category_signals(categories), 11, F.format_string(
            "%s: %.2f%% of revenue - %s", "Category", "RevenueSharePercent", "BusinessSignal"),
            [F.col("AllocatedRevenue").desc(), F.col("Category")]),
    ]
    return rl.combine(parts)


def recommendation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Business recommendation text lines."""
    items = item_sales(spark, folder)
    return recommendation_text(naive_levels(spark, folder), pr.product_performance(items),
                               pr.category_performance(items))


# --------------------------------------------------------------- dashboard
def dash_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The small written table behind all sales panels."""
    return stored_table(spark, folder, "dash_sales_summary", ["receipts"], lambda: sr.dash_summary(enriched_sales(spark, folder)))


DASH_SALES_SUMMARY_SQL = with_daily("""
SELECT o.Outlet, p.panel, p.value, CAST(sum(TotalAmount) AS DOUBLE) AS Revenue, count(*) AS SalesRows,
  count(ReceiptNumber) AS ReceiptRows, CAST(sum(TotalItem) AS BIGINT) AS Items
FROM sales s, LATERAL (SELECT s.Outlet WHERE s.Outlet IS NOT NULL UNION ALL SELECT NULL) o(Outlet),
  LATERAL (VALUES ('total', 'all'), ('month', strftime(s.DateTime, '%Y-%m')), ('weekday', s.DayName), ('hour', CAST(s.Hour AS VARCHAR)),
                  ('payment', s.PaymentMethod), ('time_period', s.TimePeriod)) p(panel, value)
WHERE p.value IS NOT NULL GROUP BY ALL""")


def dash_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline tiles: sales totals with receipt rows, forecast totals."""
    return sr.dash_kpis(dash_sales_summary(spark, folder), naive_forecast(spark, folder))


DASH_KPIS_SQL = with_forecast("""
SELECT s.*, f.* FROM
 (SELECT CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue, count(*) AS ReceiptRows,
    CAST(coalesce(sum(TotalItem), 0) AS BIGINT) AS Items,
    CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) / count(*)
         ELSE 0.0 END AS AOV FROM sales) s,
 (SELECT CAST(coalesce(sum(ForecastOrders), 0) AS BIGINT) AS ForecastTotal,
    coalesce(sum(ForecastOrders), 0) / 14.0 AS AverageDailyForecast,
    count(DISTINCT Outlet) AS ForecastOutlets FROM naive) f""")


def dash_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and receipt rows per year-month."""
    return sr.dash_monthly(dash_sales_summary(spark, folder))


DASH_MONTHLY_SQL = with_daily("""
SELECT strftime(DateTime, '%Y-%m') AS YearMonth,
  CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue, count(ReceiptNumber) AS ReceiptRows
FROM sales GROUP BY 1""")


def dash_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet table with receipt rows, AOV and revenue share."""
    return sr.dash_outlet(dash_sales_summary(spark, folder))


DASH_OUTLET_SQL = with_daily("""
SELECT Outlet, Revenue, ReceiptRows, Items, Revenue / NULLIF(ReceiptRows, 0) AS AOV,
  Revenue / NULLIF(sum(Revenue) OVER (), 0) * 100 AS RevenueShare
FROM (SELECT Outlet, CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue,
        count(ReceiptNumber) AS ReceiptRows, CAST(coalesce(sum(TotalItem), 0) AS BIGINT) AS Items
      FROM sales WHERE Outlet IS NOT NULL GROUP BY Outlet)""")


def dash_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and receipt rows by weekday, hour, payment method and period."""
    return sr.dash_breakdowns(dash_sales_summary(spark, folder))


DASH_BREAKDOWNS_SQL = with_daily("""
SELECT 'weekday' AS dimension, d.DayName AS value, g.Revenue, g.ReceiptRows
FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'),
             ('Sunday')) d(DayName)
LEFT JOIN (SELECT DayName, CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue,
             count(ReceiptNumber) AS ReceiptRows FROM sales GROUP BY DayName) g USING (DayName)
UNION ALL
SELECT 'hour', CAST(Hour AS VARCHAR), CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE),
  count(ReceiptNumber) FROM sales GROUP BY Hour
UNION ALL
SELECT 'payment', PaymentMethod, CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE), count(ReceiptNumber)
FROM sales WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
UNION ALL
SELECT 'time_period', TimePeriod, CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE),
  count(ReceiptNumber) FROM sales GROUP BY TimePeriod""")


def dash_forecast_view(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast panel for All Outlets and each outlet."""
    return ins.dash_forecast_view(naive_levels(spark, folder))


DASH_FORECAST_VIEW_SQL = with_forecast("""
SELECT 'All Outlets' AS selection, CAST(sum(v) AS BIGINT) AS Total, avg(v) AS Average,
  CAST(max(v) AS BIGINT) AS Peak, CAST(min(v) AS BIGINT) AS Lowest, CAST(0 AS BIGINT) AS HighDemandDays
FROM (SELECT Date, sum(ForecastOrders) AS v FROM levels GROUP BY Date)
UNION ALL
SELECT Outlet, CAST(sum(ForecastOrders) AS BIGINT), avg(ForecastOrders),
  CAST(max(ForecastOrders) AS BIGINT), CAST(min(ForecastOrders) AS BIGINT),
  count(*) FILTER (WHERE DemandLevel = 'High')
FROM levels GROUP BY Outlet""")


def dash_forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast orders per day for All Outlets and each outlet."""
    return ins.dash_forecast_series(naive_levels(spark, folder))


DASH_FORECAST_SERIES_SQL = with_forecast("""
SELECT 'All Outlets' AS selection, Date, CAST(sum(ForecastOrders) AS BIGINT) AS ForecastOrders FROM levels GROUP BY Date
UNION ALL
SELECT Outlet, Date, CAST(ForecastOrders AS BIGINT) FROM levels WHERE Outlet <> 'All Outlets'""")


def dash_outlet_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet forecast summary with the share-based staffing message."""
    return ins.dash_outlet_signals(naive_forecast(spark, folder))


DASH_OUTLET_SIGNALS_SQL = with_forecast("""
SELECT *, CASE WHEN ForecastSharePercent > 45 THEN 'Maintain strong operational capacity'
               WHEN ForecastSharePercent < 20
                 THEN 'Monitor demand closely and avoid unnecessary overstaffing'
               ELSE 'Maintain normal operations' END AS Signal
FROM (SELECT *, ForecastOrders / NULLIF(sum(ForecastOrders) OVER (), 0) * 100 AS ForecastSharePercent
      FROM (SELECT Outlet, CAST(sum(ForecastOrders) AS BIGINT) AS ForecastOrders,
              avg(ForecastOrders) AS AverageDailyOrders, max(ForecastOrders) AS PeakDailyOrders,
              min(ForecastOrders) AS LowestDailyOrders FROM naive GROUP BY Outlet))""")
