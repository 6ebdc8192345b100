"""Per-outlet daily demand: aggregation, calendar, lags, rolling means, checks.

The receipt-grain shuffle happens once, in the (Date, Outlet) aggregate,
whose distinct-receipt count is planned as a partial aggregate on
(Date, Outlet, receipt) so the flagship outlet does not skew it. Everything
after works on outlet-days: lags and rolling means use windows partitioned
by outlet, each holding one row per sales day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import date_calendar_columns

LAGS = {"Orders": [1, 7, 14, 28], "Revenue": [1, 7, 14, 28], "ItemsSold": [1, 7]}
LAG_NAMES = {"Orders": "Orders", "Revenue": "Revenue", "ItemsSold": "Items"}
ROLLING = {"Orders": [7, 14, 28], "Revenue": [7, 28]}
CALENDAR_COLUMNS = ["Year", "Month", "MonthName", "Day", "DayOfWeek", "DayName", "WeekOfYear",
                    "WeekOfMonth", "IsWeekend", "Quarter"]
DAILY_COLUMNS = ["Date", "Outlet", "Orders", "ItemsSold", "Revenue", "NetRevenue", "Tax", "AOV"]


def lag_columns() -> list[str]:
    return [f"{LAG_NAMES[c]}_Lag_{k}" for c, ks in LAGS.items() for k in ks]


def rolling_columns() -> list[str]:
    return [f"{c}_RollingMean_{k}" for c, ks in ROLLING.items() for k in ks]


def daily_demand(sales: DataFrame) -> DataFrame:
    """One row per (Date, Outlet) with sales."""
    grouped = (sales.where(F.col("Outlet").isNotNull())
               .groupBy(F.to_date("DateTime").alias("Date"), "Outlet")
               .agg(F.count_distinct("ReceiptNumber").alias("Orders"),
                    F.coalesce(F.sum("TotalItem"), F.lit(0)).cast("bigint").alias("ItemsSold"),
                    F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("Revenue"),
                    F.coalesce(F.sum("NetSales"), F.lit(0)).cast("double").alias("NetRevenue"),
                    F.coalesce(F.sum("Tax"), F.lit(0)).cast("double").alias("Tax")))
    return grouped.withColumn("AOV", F.when(F.col("Orders") > 0, F.col("Revenue") / F.col("Orders"))
                              .otherwise(F.lit(0.0)))


def add_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumns(date_calendar_columns(F.col("Date")))


def _series() -> Window:
    return Window.partitionBy("Outlet").orderBy("Date")


def add_lags(daily: DataFrame) -> DataFrame:
    """Values k observed rows earlier within the outlet (not calendar days)."""
    w = _series()
    return daily.withColumns({f"{LAG_NAMES[c]}_Lag_{k}": F.lag(c, k).over(w)
                              for c, ks in LAGS.items() for k in ks})


def add_rolling(daily: DataFrame) -> DataFrame:
    """Means over the up to k rows before the current one (never including it)."""
    w = _series()
    return daily.withColumns({f"{c}_RollingMean_{k}": F.avg(c).over(w.rowsBetween(-k, -1))
                              for c, ks in ROLLING.items() for k in ks})


def build_daily_table(sales: DataFrame) -> DataFrame:
    """Daily demand with calendar, lag and rolling-mean columns."""
    daily = add_calendar(daily_demand(sales))
    return add_rolling(add_lags(daily)).select(
        *DAILY_COLUMNS, *CALENDAR_COLUMNS, *lag_columns(), *rolling_columns())


def dataset_checks(table: DataFrame) -> DataFrame:
    """rows, repeated (Date, Outlet) keys, NULL cells and outlets."""
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in table.columns])
    stats = table.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("bigint").alias("missing_cells"),
                      F.count_distinct("Outlet").alias("outlets"))
    dups = (table.groupBy("Date", "Outlet").count().agg(
        F.count_if(F.col("count") > 1).alias("duplicate_keys")))
    return stats.crossJoin(dups).select("rows", "duplicate_keys", "missing_cells", "outlets")


def outlet_date_coverage(daily: DataFrame) -> DataFrame:
    return daily.groupBy("Outlet").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.count_distinct("Date").alias("days"), F.count(F.lit(1)).alias("rows"))


def missing_dates(daily: DataFrame) -> DataFrame:
    """Days between the first and last sales day on which no outlet sold."""
    observed = daily.select("Date").distinct()
    span = observed.agg(F.min("Date").alias("d0"), F.max("Date").alias("d1"),
                        F.count(F.lit(1)).alias("observed_days"))
    calendar = span.select(
        F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("Date"),
        (F.datediff("d1", "d0") + 1).cast("bigint").alias("calendar_days"), "observed_days")
    return calendar.join(observed, "Date", "left_anti").select("Date", "calendar_days",
                                                               "observed_days")


def approx_daily_orders(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (Date, Outlet): exact revenue and HyperLogLog++ distinct orders."""
    return (sales.where(F.col("Outlet").isNotNull())
            .groupBy(F.to_date("DateTime").alias("Date"), "Outlet")
            .agg(F.approx_count_distinct("ReceiptNumber", rsd).alias("ApproxOrders"),
                 F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("Revenue")))


def densified(daily: DataFrame) -> DataFrame:
    """Daily demand with a zero row for every day without sales, from each
    outlet's first day to the last day of all, so that lags and rolling means
    count calendar days."""
    last = daily.agg(F.max("Date").alias("last"))
    days = (daily.groupBy("Outlet").agg(F.min("Date").alias("first")).crossJoin(F.broadcast(last))
            .select("Outlet", F.explode(F.sequence("first", "last")).alias("Date")))
    filled = days.join(daily, ["Outlet", "Date"], "left").na.fill(0, DAILY_COLUMNS[2:])
    return add_rolling(add_lags(filled)).select(*DAILY_COLUMNS, *lag_columns(), *rolling_columns())


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean orders and revenue of each outlet on each weekday, over the days it
    sold; a weekday without sales keeps its row, with NULL means."""
    day = F.weekday("Date").alias("DayOrder")
    observed = daily.groupBy("Outlet", day).agg(F.count("*").alias("Days"), F.avg("Orders").alias("AverageOrders"),
                                                F.avg("Revenue").alias("AverageRevenue"))
    names = F.array(*map(F.lit, ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]))
    week = daily.select("Outlet").distinct().select("Outlet", F.posexplode(names).alias("DayOrder", "DayName"))
    return (week.join(observed, ["Outlet", "DayOrder"], "left")
            .select("Outlet", "DayOrder", "DayName", F.coalesce("Days", F.lit(0)).cast("bigint").alias("Days"), "AverageOrders", "AverageRevenue"))


def closures(daily: DataFrame) -> DataFrame:
    """Stretches of days on which an outlet sold nothing, from its first day to
    the last day of all. ``NetworkDays`` are those on which nobody sold, which
    points to a failed export."""
    everyone = daily.agg(F.max("Date").alias("_last"), F.collect_set("Date").alias("_open"))  # one value per calendar day
    to = F.coalesce(F.date_sub(F.lead("Date").over(_series()), 1), "_last")
    gaps = (daily.select("Outlet", "Date").crossJoin(F.broadcast(everyone))
            .select("Outlet", F.date_add("Date", 1).alias("ClosedFrom"), to.alias("ClosedTo"), "_last", "_open")
            .where("ClosedFrom <= ClosedTo").withColumn("Days", F.datediff("ClosedTo", "ClosedFrom").cast("bigint") + 1))
    sold = F.size(F.filter("_open", lambda d: d.between(F.col("ClosedFrom"), F.col("ClosedTo"))))
    return gaps.select("Outlet", "ClosedFrom", "ClosedTo", "Days", (F.col("Days") - sold).alias("NetworkDays"),
                       (F.col("ClosedTo") == F.col("_last")).alias("StillClosed"))


# ------------------------------------------------ orders of any range of days
def order_summaries(sales: DataFrame) -> DataFrame:
    """One small row per outlet and day: a sketch of its receipt numbers and its
    exact revenue. Sketches of any rows can be merged, so a number that comes on
    several days or at several outlets counts once."""
    return sales.groupBy(F.to_date("DateTime").alias("Date"), "Outlet").agg(
        F.hll_sketch_agg("ReceiptNumber").alias("Receipts"), F.sum("TotalAmount").alias("Revenue"))


def orders_of(summaries: DataFrame, *keys: str) -> DataFrame:
    """Approximate distinct orders and exact revenue of the summarised days, per ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("Receipts")).alias("ApproxOrders"), F.sum("Revenue").cast("double").alias("Revenue"))


def period_orders(summaries: DataFrame) -> DataFrame:
    """Orders per month, quarter, year and the whole history, for each outlet and
    for all together (Outlet NULL)."""
    first = summaries.agg(F.min("Date").alias("_first"))
    periods = F.array(*[F.struct(F.lit(p).alias("PeriodType"), F.trunc("Date", p).alias("PeriodStart")) for p in ("month", "quarter", "year")],
                      F.struct(F.lit("all").alias("PeriodType"), F.col("_first").alias("PeriodStart")))
    everyone = F.lit(None).cast("string")
    own_and_all = F.when(F.col("Outlet").isNull(), F.array(everyone)).otherwise(F.array("Outlet", everyone))
    placed = (summaries.crossJoin(F.broadcast(first)).withColumn("Outlet", F.explode(own_and_all))
              .select("Outlet", "Receipts", "Revenue", F.explode(periods).alias("p")).select("p.*", "Outlet", "Receipts", "Revenue"))
    return orders_of(placed, "PeriodType", "PeriodStart", "Outlet")
