"""Sales history queries: cleaning, enrichment, quality checks and KPI reports.

Each query is a function ``(spark, folder) -> DataFrame`` over the raw
exports in ``folder``. ``*_SQL`` constants state the same result in DuckDB
SQL over views ``receipts`` / ``products``; the test-suite compares the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import cleaning, sales_reports
from tillcast.plans import sql, stages
from tillcast.session import CHECKPOINT_CONF
from tillcast.sources.readers import read_products, read_receipts, read_table
from tillcast.sources.schemas import SALES_COLUMNS
from tillcast.sources.sinks import write_table

VALUE_COUNT_COLUMNS = ["Outlet", "PaymentMethod", "TimePeriod", "LoyaltyCustomer"]


def can_store(spark: SparkSession) -> bool:
    """Whether there is a shared folder to keep tables in; without one they are
    built on the fly."""
    return bool(spark.conf.get(CHECKPOINT_CONF, None))


def stored_table(spark: SparkSession, folder: str, name: str, inputs: list[str],
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` gives, written once per snapshot of ``inputs``."""
    if not can_store(spark):
        return build()
    return read_table(spark, stages.published(spark, folder, name, inputs, lambda path: write_table(build(), path)))


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales rows with all their calendar, business and count columns."""
    if not can_store(spark):
        return cleaning.enrich_sales(cleaning.clean_sales(read_receipts(spark, folder)))
    return read_table(spark, stages.shared_sales(spark, folder).table(stages.SALES))


def cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, cleaned sales rows of the receipt export in ``folder``."""
    return enriched_sales(spark, folder).select(*SALES_COLUMNS)


# ------------------------------------------------------------------ ingest
INGEST_SALES_SQL = sql.clean_sales()


def clean_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning rule."""
    return cleaning.reject_counts(read_receipts(spark, folder))


CLEAN_REJECT_COUNTS_SQL = f"""
WITH t AS ({sql.typed_receipts()})
SELECT 'bad_datetime' AS reason, count(*) FILTER (WHERE DateTime IS NULL) AS rows FROM t
UNION ALL
SELECT 'missing_number', count(*) FILTER (WHERE DateTime IS NOT NULL AND (NetSales IS NULL
  OR TotalAmount IS NULL OR TotalItem IS NULL)) FROM t
UNION ALL
SELECT 'bad_value', count(*) FILTER (WHERE DateTime IS NOT NULL AND NetSales IS NOT NULL
  AND TotalAmount IS NOT NULL AND TotalItem IS NOT NULL
  AND (TotalItem <= 0 OR TotalAmount < 0)) FROM t
"""

TIME_FEATURE_COLUMNS = ["Year", "Month", "Quarter", "Day", "DayOfWeek", "WeekOfYear",
                        "WeekOfMonth", "IsWeekend", "Hour", "Minute", "MonthName", "DayName",
                        "TimePeriod"]


def sales_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and time-of-day attributes of every cleaned sales row."""
    return enriched_sales(spark, folder).select(
        "Outlet", "ReceiptNumber", "DateTime", *TIME_FEATURE_COLUMNS)


SALES_TIME_FEATURES_SQL = sql.with_sales(
    f"SELECT Outlet, ReceiptNumber, DateTime, {', '.join(TIME_FEATURE_COLUMNS)} FROM sales")


def sales_business_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue aliases, revenue per item and loyalty label per sales row."""
    return enriched_sales(spark, folder).select(
        "Outlet", "ReceiptNumber", "DateTime", "Revenue", "NetRevenue", "TaxAmount",
        "RevenuePerItem", "LoyaltyCustomer")


SALES_BUSINESS_METRICS_SQL = sql.with_sales(
    "SELECT Outlet, ReceiptNumber, DateTime, Revenue, NetRevenue, TaxAmount, RevenuePerItem, "
    "LoyaltyCustomer FROM sales")


def parsed_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of listed item labels on every cleaned sales row."""
    return enriched_sales(spark, folder).select(
        "Outlet", "ReceiptNumber", "DateTime", "Items", "TotalItem", "ParsedItemCount")


PARSED_ITEM_COUNT_SQL = sql.with_sales(
    "SELECT Outlet, ReceiptNumber, DateTime, Items, TotalItem, ParsedItemCount FROM sales")


# ----------------------------------------------------------------- quality
def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column types, NULL counts, row counts and repeated rows of both raw inputs."""
    return cleaning.profile_table(read_receipts(spark, folder), "receipts").unionByName(
        cleaning.profile_table(read_products(spark, folder), "products"))


def raw_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five sample rows of each raw input, to see what its text columns really hold."""
    return cleaning.preview(read_receipts(spark, folder), "receipts").unionByName(
        cleaning.preview(read_products(spark, folder), "products"))


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, "
             f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count "
             f"FROM {table}" for c, t in columns]
    dup = (f"SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
           f"AS duplicate_rows FROM {table}")
    return f"SELECT p.*, d.duplicate_rows FROM ({' UNION ALL '.join(parts)}) p, ({dup}) d"


RAW_TABLE_PROFILE_SQL = (
    _profile_sql("receipts", [(c, "string") for c in [
        "Outlet", "Date", "Time", "ReceiptNumber", "Items", "PaymentMethod", "NetSales", "Tax",
        "TotalAmount", "TotalItem", "UseLoyaltyCard"]])
    + "\nUNION ALL\n"
    + _profile_sql("products", [("ProductId", "bigint"), ("ProductName", "string"),
                                ("Variant", "string"), ("Category", "string"),
                                ("Description", "string"), ("Price", "string")]))


def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Size, missing cells, repeats, date range and headline totals."""
    return cleaning.validate_sales(enriched_sales(spark, folder))


_ENRICHED_COLUMNS = (
    "Outlet, Date, Time, ReceiptNumber, Items, PaymentMethod, NetSales, Tax, TotalAmount, "
    "TotalItem, UseLoyaltyCard, DateTime, Year, Month, Quarter, Day, DayOfWeek, WeekOfYear, "
    "WeekOfMonth, IsWeekend, Hour, Minute, MonthName, DayName, TimePeriod, Revenue, NetRevenue, "
    "TaxAmount, RevenuePerItem, LoyaltyCustomer, ParsedItemCount").split(", ")

VALIDATE_SALES_SQL = sql.with_sales(f"""
SELECT count(*) AS rows,
  ({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in _ENRICHED_COLUMNS)}) AS missing_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales)) AS duplicate_rows,
  min(DateTime) AS first_datetime, max(DateTime) AS last_datetime,
  CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(NetSales), 0) AS DOUBLE) AS net_revenue,
  count(DISTINCT ReceiptNumber) AS orders, CAST(coalesce(sum(TotalItem), 0) AS BIGINT) AS items,
  CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) / NULLIF(count(DISTINCT ReceiptNumber), 0) AS aov
FROM sales""")


def sales_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each value of Outlet, PaymentMethod, TimePeriod, LoyaltyCustomer."""
    return cleaning.value_counts(enriched_sales(spark, folder), VALUE_COUNT_COLUMNS)


SALES_VALUE_COUNTS_SQL = sql.with_sales("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM sales "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in VALUE_COUNT_COLUMNS))


# ------------------------------------------------------------- KPI reports
def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Network totals: revenue, net revenue, orders, items, AOV, revenue per item."""
    return sales_reports.executive_kpis(cleaned_sales(spark, folder))


EXECUTIVE_KPIS_SQL = sql.with_sales("""
SELECT CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS TotalRevenue,
  CAST(coalesce(sum(NetSales), 0) AS DOUBLE) AS NetRevenue,
  count(DISTINCT ReceiptNumber) AS TotalOrders,
  CAST(coalesce(sum(TotalItem), 0) AS BIGINT) AS TotalItems,
  CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) / NULLIF(count(DISTINCT ReceiptNumber), 0) AS AverageOrderValue,
  CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) / NULLIF(coalesce(sum(TotalItem), 0), 0) AS RevenuePerItem
FROM sales""")

_GROUP_MEASURES = """CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue,
  count(DISTINCT ReceiptNumber) AS Orders, CAST(coalesce(sum(TotalItem), 0) AS BIGINT) AS Items"""


def outlet_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: revenue, orders, items, AOV and revenue share."""
    return sales_reports.outlet_sales(cleaned_sales(spark, folder))


OUTLET_SALES_SQL = sql.with_sales(f"""
SELECT Outlet, Revenue, Orders, Items, Revenue / NULLIF(Orders, 0) AS AOV,
  Revenue / NULLIF(sum(Revenue) OVER (), 0) * 100 AS RevenueShare
FROM (SELECT Outlet, {_GROUP_MEASURES} FROM sales WHERE Outlet IS NOT NULL GROUP BY Outlet)""")


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: revenue, orders, items, AOV and growth against the previous month."""
    return sales_reports.monthly_sales(enriched_sales(spark, folder))


MONTHLY_SALES_SQL = sql.with_sales(f"""
SELECT Year, Month, MonthName, Revenue, Orders, Items, Revenue / NULLIF(Orders, 0) AS AOV,
  (Revenue - lag(Revenue) OVER w) / NULLIF(lag(Revenue) OVER w, 0) * 100 AS RevenueGrowth
FROM (SELECT Year, Month, MonthName, {_GROUP_MEASURES} FROM sales GROUP BY ALL)
WINDOW w AS (ORDER BY Year, Month)""")


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Seven weekday rows: revenue, orders, items, AOV."""
    return sales_reports.weekday_sales(enriched_sales(spark, folder))


WEEKDAY_SALES_SQL = sql.with_sales(f"""
SELECT CAST(d.DayOrder AS INTEGER) AS DayOrder, d.DayName, g.Revenue, g.Orders, g.Items,
  g.Revenue / NULLIF(g.Orders, 0) AS AOV
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
             (5, 'Saturday'), (6, 'Sunday')) d(DayOrder, DayName)
LEFT JOIN (SELECT DayName, {_GROUP_MEASURES} FROM sales GROUP BY DayName) g USING (DayName)""")


def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day: revenue, orders, items, AOV."""
    return sales_reports.hourly_sales(enriched_sales(spark, folder))


HOURLY_SALES_SQL = sql.with_sales(f"""
SELECT Hour, Revenue, Orders, Items, Revenue / NULLIF(Orders, 0) AS AOV
FROM (SELECT Hour, {_GROUP_MEASURES} FROM sales GROUP BY Hour)""")


def time_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Six time-of-day rows: revenue, orders, items, AOV."""
    return sales_reports.time_period_sales(enriched_sales(spark, folder))


TIME_PERIOD_SALES_SQL = sql.with_sales(f"""
SELECT CAST(d.PeriodOrder AS INTEGER) AS PeriodOrder, d.TimePeriod, g.Revenue, g.Orders, g.Items,
  g.Revenue / NULLIF(g.Orders, 0) AS AOV
FROM (VALUES (1, 'Early Morning'), (2, 'Morning'), (3, 'Lunch'), (4, 'Afternoon'),
             (5, 'Evening'), (6, 'Night')) d(PeriodOrder, TimePeriod)
LEFT JOIN (SELECT TimePeriod, {_GROUP_MEASURES} FROM sales GROUP BY TimePeriod) g USING (TimePeriod)""")


def payment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method: revenue, orders and their shares."""
    return sales_reports.payment_sales(cleaned_sales(spark, folder))


PAYMENT_SALES_SQL = sql.with_sales("""
SELECT PaymentMethod, Revenue, Orders,
  Revenue / NULLIF(sum(Revenue) OVER (), 0) * 100 AS RevenueShare,
  CAST(Orders AS DOUBLE) / NULLIF(sum(Orders) OVER (), 0) * 100 AS OrderShare
FROM (SELECT PaymentMethod, CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) AS Revenue,
        count(DISTINCT ReceiptNumber) AS Orders
      FROM sales WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod)""")


def loyalty_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty-card versus other customers."""
    return sales_reports.loyalty_sales(enriched_sales(spark, folder))


LOYALTY_SALES_SQL = sql.with_sales(f"""
SELECT LoyaltyCustomer, Revenue, Orders, Items, Revenue / NULLIF(Orders, 0) AS AOV,
  Revenue / NULLIF(sum(Revenue) OVER (), 0) * 100 AS RevenueShare
FROM (SELECT LoyaltyCustomer, {_GROUP_MEASURES} FROM sales GROUP BY LoyaltyCustomer)""")


def payment_method_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per payment method, however it was typed."""
    return sales_reports.payment_method_normalised(cleaned_sales(spark, folder))


def like_for_like_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Growth against the same month a year earlier, over comparable outlets."""
    return sales_reports.like_for_like_sales(cleaned_sales(spark, folder))
