"""Sales KPI reports over the enriched sales table.

Every report is one grouped aggregate. "Orders" is the number of distinct
non-NULL receipt numbers in a group: a single distinct aggregate, which Spark
plans as a partial aggregate on (group, receipt) followed by a merge, so a
big outlet does not become one hot shuffle partition. Shares divide by a total
taken over the (small) aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import calendar as cal
from tillcast.functions.numbers import percent, ratio



def _all() -> Window:
    """Window over a whole aggregated result (bounded by outlets / months /
    methods), used for shares of a total."""
    return Window.partitionBy()


def _revenue():
    return F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("Revenue")


def _orders():
    return F.count_distinct("ReceiptNumber").alias("Orders")


def _items():
    return F.coalesce(F.sum("TotalItem"), F.lit(0)).cast("bigint").alias("Items")


def sales_by(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, Orders, Items and AOV per group of ``keys``."""
    return (sales.groupBy(*keys).agg(_revenue(), _orders(), _items())
            .withColumn("AOV", ratio(F.col("Revenue"), F.col("Orders"))))


def executive_kpis(sales: DataFrame) -> DataFrame:
    """One row of network totals."""
    return sales.agg(
        F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("TotalRevenue"),
        F.coalesce(F.sum("NetSales"), F.lit(0)).cast("double").alias("NetRevenue"),
        F.count_distinct("ReceiptNumber").alias("TotalOrders"),
        F.coalesce(F.sum("TotalItem"), F.lit(0)).cast("bigint").alias("TotalItems"),
    ).select("*",
             ratio(F.col("TotalRevenue"), F.col("TotalOrders")).alias("AverageOrderValue"),
             ratio(F.col("TotalRevenue"), F.col("TotalItems")).alias("RevenuePerItem"))


def outlet_sales(sales: DataFrame) -> DataFrame:
    """Per non-NULL outlet, with its share of revenue."""
    grouped = sales_by(sales.where(F.col("Outlet").isNotNull()), ["Outlet"])
    return grouped.withColumn("RevenueShare",
                              percent(F.col("Revenue"), F.sum("Revenue").over(_all())))


def monthly_sales(enriched: DataFrame) -> DataFrame:
    """Per calendar month, with growth against the previous month present."""
    grouped = sales_by(enriched, ["Year", "Month", "MonthName"])
    prev = F.lag("Revenue").over(Window.orderBy("Year", "Month"))
    return grouped.withColumn("RevenueGrowth", percent(F.col("Revenue") - prev, prev))


def weekday_sales(enriched: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday; empty weekdays keep NULL measures."""
    grouped = sales_by(enriched, ["DayName"])
    dim = cal.weekday_dimension(enriched.sparkSession)
    return (F.broadcast(dim).join(grouped, "DayName", "left")
            .select("DayOrder", "DayName", "Revenue", "Orders", "Items", "AOV"))


def hourly_sales(enriched: DataFrame) -> DataFrame:
    """Per hour of day present in the data."""
    return sales_by(enriched, ["Hour"])


def time_period_sales(enriched: DataFrame) -> DataFrame:
    """Six rows in display order; empty periods keep NULL measures."""
    grouped = sales_by(enriched, ["TimePeriod"])
    dim = cal.time_period_dimension(enriched.sparkSession)
    return (F.broadcast(dim).join(grouped, "TimePeriod", "left")
            .select("PeriodOrder", "TimePeriod", "Revenue", "Orders", "Items", "AOV"))


def payment_sales(sales: DataFrame) -> DataFrame:
    """Per payment method as cleaned, with revenue and order shares.

    The order share divides by the sum of per-method distinct counts.
    """
    grouped = (sales.where(F.col("PaymentMethod").isNotNull())
               .groupBy("PaymentMethod").agg(_revenue(), _orders()))
    return grouped.select(
        "PaymentMethod", "Revenue", "Orders",
        percent(F.col("Revenue"), F.sum("Revenue").over(_all())).alias("RevenueShare"),
        percent(F.col("Orders"), F.sum("Orders").over(_all())).alias("OrderShare"))


def loyalty_sales(enriched: DataFrame) -> DataFrame:
    """Loyalty-card customers versus the rest."""
    grouped = sales_by(enriched, ["LoyaltyCustomer"])
    return grouped.withColumn("RevenueShare",
                              percent(F.col("Revenue"), F.sum("Revenue").over(_all())))


# ---------------------------------------------------------------- dashboard
# All sales panels of the dashboard read one small summary. They count sales
# rows (repeats included) instead of distinct receipts.

def dash_summary(enriched: DataFrame) -> DataFrame:
    """(Outlet, panel, value) -> Revenue, SalesRows, ReceiptRows, Items.

    Outlet NULL stands for all outlets together, where sales without an outlet
    count too. Every sales row is summed once per panel; the network's figures
    are then added up from those of the outlets.
    """
    panels = {"total": F.lit("all"), "month": F.date_format("DateTime", "yyyy-MM"), "weekday": F.col("DayName"),
              "hour": F.col("Hour").cast("string"), "payment": F.col("PaymentMethod"), "time_period": F.col("TimePeriod")}
    long = enriched.select("Outlet", "TotalAmount", "TotalItem", "ReceiptNumber", F.explode(F.array(
        *[F.struct(F.lit(panel).alias("panel"), value.alias("value")) for panel, value in panels.items()])).alias("p"))
    by_outlet = long.where(F.col("p.value").isNotNull()).groupBy("Outlet", "p.panel", "p.value").agg(
        F.sum("TotalAmount").alias("Revenue"), F.count(F.lit(1)).alias("SalesRows"),
        F.count("ReceiptNumber").alias("ReceiptRows"), F.sum("TotalItem").alias("Items"))
    everyone = F.lit(None).cast("string")
    own_and_all = F.when(F.col("Outlet").isNull(), F.array(everyone)).otherwise(F.array("Outlet", everyone))
    return (by_outlet.withColumn("Outlet", F.explode(own_and_all)).groupBy("Outlet", "panel", "value")
            .agg(F.sum("Revenue").cast("double").alias("Revenue"), *[F.sum(c).alias(c) for c in ("SalesRows", "ReceiptRows", "Items")]))


def _panel(summary: DataFrame, *panels: str) -> DataFrame:
    return summary.where(F.col("Outlet").isNull() & F.col("panel").isin(*panels))


def dash_kpis(summary: DataFrame, forecast: DataFrame, horizon: int = 14) -> DataFrame:
    """Headline tiles: sales totals and forecast totals."""
    s = _panel(summary, "total").agg(F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("Revenue"),
                                     F.coalesce(F.sum("SalesRows"), F.lit(0)).alias("ReceiptRows"),
                                     F.coalesce(F.sum("Items"), F.lit(0)).alias("Items"))
    s = s.withColumn("AOV", F.when(F.col("ReceiptRows") > 0,
                                   F.col("Revenue") / F.col("ReceiptRows")).otherwise(F.lit(0.0)))
    f = forecast.agg(
        F.coalesce(F.sum("ForecastOrders"), F.lit(0)).cast("bigint").alias("ForecastTotal"),
        F.count_distinct("Outlet").alias("ForecastOutlets"))
    f = f.withColumn("AverageDailyForecast", F.col("ForecastTotal") / F.lit(float(horizon)))
    return s.crossJoin(f).select("Revenue", "ReceiptRows", "Items", "AOV", "ForecastTotal",
                                 "AverageDailyForecast", "ForecastOutlets")


def dash_monthly(summary: DataFrame) -> DataFrame:
    """Revenue and receipt rows per yyyy-MM."""
    return _panel(summary, "month").select(F.col("value").alias("YearMonth"), "Revenue", "ReceiptRows")


def dash_outlet(summary: DataFrame) -> DataFrame:
    """Outlet table with receipt-row AOV and revenue share."""
    return summary.where(F.col("Outlet").isNotNull() & (F.col("panel") == "total")).select(
        "Outlet", "Revenue", "ReceiptRows", "Items",
        ratio(F.col("Revenue"), F.col("ReceiptRows")).alias("AOV"),
        percent(F.col("Revenue"), F.sum("Revenue").over(_all())).alias("RevenueShare"))


def dash_breakdowns(summary: DataFrame) -> DataFrame:
    """(dimension, value) -> Revenue, ReceiptRows for weekday, hour, payment
    method and time period."""
    grouped = _panel(summary, "weekday", "hour", "payment", "time_period").select(
        F.col("panel").alias("dimension"), "value", "Revenue", "ReceiptRows")
    weekdays = cal.weekday_dimension(summary.sparkSession).select(
        F.lit("weekday").alias("dimension"), F.col("DayName").alias("value"))
    # keep all seven weekdays, with NULL measures on a weekday without sales
    absent = weekdays.join(grouped, ["dimension", "value"], "left_anti").select(
        "dimension", "value", F.lit(None).cast("double").alias("Revenue"),
        F.lit(None).cast("bigint").alias("ReceiptRows"))
    return grouped.unionByName(absent)


def payment_method_normalised(sales: DataFrame) -> DataFrame:
    """Payment sales with ``cash`` and ``Cash `` counted together.

    Methods are compared in lower case without surrounding white space; those
    that only say that nothing was entered are left out.
    """
    method = F.regexp_replace(F.lower("PaymentMethod"), r"(?U)^\s+|\s+$", "")
    return payment_sales(sales.withColumn("PaymentMethod", method)
                         .where(~F.col("PaymentMethod").isin("", "nan", "none", "na", "null")))


def like_for_like_sales(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, over the outlets
    that traded in both, so that new outlets do not pass for growth."""
    monthly = (sales.where(F.col("Outlet").isNotNull())
               .groupBy("Outlet", F.year("DateTime").alias("Year"), F.month("DateTime").alias("Month"))
               .agg(F.coalesce(F.sum("TotalAmount"), F.lit(0)).alias("Revenue")))
    earlier = monthly.select("Outlet", (F.col("Year") + 1).alias("Year"), "Month", F.col("Revenue").alias("Earlier"))
    growth = monthly.join(earlier, ["Outlet", "Year", "Month"]).groupBy("Year", "Month").agg(
        F.count("*").alias("ComparableOutlets"), F.sum("Revenue").cast("double").alias("Revenue"),
        F.sum("Earlier").cast("double").alias("PreviousYearRevenue"))
    return growth.withColumn("GrowthPercent", percent(F.col("Revenue") - F.col("PreviousYearRevenue"), F.col("PreviousYearRevenue")))
