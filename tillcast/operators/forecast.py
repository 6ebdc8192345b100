"""Future calendar, recursive forecasts and demand levels.

History state is one row per outlet holding its last ``window`` daily order
counts as an array, so a forecast never touches more than 28 values per
outlet whatever the length of the sales history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import date_calendar_columns

HORIZON = 14
HISTORY = 28
HIGH_INDEX = 115.0
LOW_INDEX = 85.0
FUTURE_CALENDAR_COLUMNS = ["Year", "Month", "Day", "DayOfWeek", "DayName", "WeekOfYear",
                           "WeekOfMonth", "IsWeekend", "Quarter"]


def future_calendar(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every outlet x the ``horizon`` days after the latest sales day overall."""
    end = daily.agg(F.max("Date").alias("_end"))
    days = end.select(F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon)))
                      .alias("Date"))
    outlets = daily.where(F.col("Outlet").isNotNull()).select("Outlet").distinct()
    # the day list holds exactly ``horizon`` rows, so it is broadcast
    grid = outlets.crossJoin(F.broadcast(days))
    cal = date_calendar_columns(F.col("Date"))
    return grid.select("Date", "Outlet", *[cal[c].alias(c) for c in FUTURE_CALENDAR_COLUMNS])


def history_state(daily: DataFrame, window: int = HISTORY, min_rows: int = HISTORY) -> DataFrame:
    """(Outlet, n, hist): the outlet's observed-row count and its last
    ``window`` Orders values in date order. Fails naming an outlet with fewer
    than ``min_rows`` rows."""
    w = Window.partitionBy("Outlet").orderBy(F.col("Date").desc())
    recent = (daily.where(F.col("Outlet").isNotNull())
              .withColumn("_r", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("Outlet"))))
    state = (recent.where(F.col("_r") <= window).groupBy("Outlet")
             .agg(F.max("_n").alias("n"),
                  F.sort_array(F.collect_list(F.struct("Date", F.col("Orders").cast("double")
                                                       .alias("v")))).alias("_h")))
    # the check lives inside ``hist`` so that no projection can prune it away
    hist = F.when(F.col("n") >= min_rows, F.transform("_h", lambda s: s["v"])).otherwise(
        F.raise_error(F.format_string(
            f"outlet %s has %d daily rows; at least {min_rows} are needed to forecast",
            F.col("Outlet"), F.col("n"))))
    return state.select("Outlet", F.col("n").cast("bigint").alias("n"), hist.alias("hist"))


def states_before(daily: DataFrame, starts: DataFrame, window: int = HISTORY) -> DataFrame:
    """(Outlet, Start, hist): what an outlet's history was before each start day.

    ``starts`` has distinct days in ``Date``, few enough for one row. ``hist``
    holds the last ``window`` Orders before the start; outlets with fewer are
    left out there. Each row of ``daily`` serves the starts up to the next one,
    so no outlet's history is joined with all starts.
    """
    series = Window.partitionBy("Outlet").orderBy("Date")
    known = daily.where(F.col("Outlet").isNotNull()).select(
        "Outlet", "Date", F.lead("Date").over(series).alias("_next"),
        F.collect_list(F.col("Orders").cast("double")).over(series.rowsBetween(1 - window, 0)).alias("hist"))
    days = starts.agg(F.collect_set("Date").alias("_days"))
    served = F.filter("_days", lambda s: (s > F.col("Date")) & (F.col("_next").isNull() | (s <= F.col("_next"))))
    return (known.where(F.size("hist") == window).crossJoin(F.broadcast(days))
            .select("Outlet", F.explode(served).alias("Start"), "hist"))


def clip_round(c: Column) -> Column:
    """Forecast value: below 0 becomes 0, then rounded half to even."""
    return F.bround(F.greatest(c, F.lit(0.0)), 0)


def naive_steps(hist: Column, horizon: int = HORIZON) -> Column:
    """``horizon`` forecasts, each the 7th last value of the history extended by earlier ones."""
    extended = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), hist,
        lambda acc, _t: F.concat(acc, F.array(clip_round(F.element_at(acc, -7)))))
    return F.slice(extended, -horizon, horizon)


def recursive_naive(state: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """(Outlet, step, ForecastOrders) by the naive rule. One ``aggregate`` per outlet."""
    return state.select("Outlet", F.posexplode(naive_steps(F.col("hist"), horizon)).alias("_p", "_v")).select(
        "Outlet", (F.col("_p") + 1).alias("step"), F.col("_v").cast("int").alias("ForecastOrders"))


def attach_dates(steps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map forecast step t to the t-th future date of the calendar."""
    start = calendar.agg(F.min("Date").alias("_d0"))
    return (steps.crossJoin(F.broadcast(start))
            .select(F.date_add("_d0", F.col("step") - 1).alias("Date"), "Outlet", "ForecastOrders"))


def demand_levels(forecast: DataFrame) -> DataFrame:
    """DayName, IsWeekend, DemandIndex vs the outlet's own mean, DemandLevel."""
    mean = F.avg("ForecastOrders").over(Window.partitionBy("Outlet"))
    # scale before dividing so that whole-number ratios such as 115 stay exact
    index = F.when(mean > 0, F.col("ForecastOrders") * 100.0 / mean).otherwise(F.lit(0.0))
    level = (F.when(F.col("DemandIndex") >= HIGH_INDEX, F.lit("High"))
             .when(F.col("DemandIndex") <= LOW_INDEX, F.lit("Low")).otherwise(F.lit("Normal")))
    cal = date_calendar_columns(F.col("Date"))
    return (forecast.select("Date", "Outlet", F.col("ForecastOrders").cast("int"),
                            cal["DayName"].alias("DayName"), cal["IsWeekend"].alias("IsWeekend"),
                            index.alias("DemandIndex"))
            .withColumn("DemandLevel", level))


def outlet_summary(levels: DataFrame) -> DataFrame:
    return levels.groupBy("Outlet").agg(
        F.sum("ForecastOrders").cast("bigint").alias("TotalForecastOrders"),
        F.avg("ForecastOrders").alias("AverageDailyOrders"),
        F.max("ForecastOrders").cast("int").alias("PeakDailyOrders"),
        F.min("ForecastOrders").cast("int").alias("LowestDailyOrders"),
        F.count_if(F.col("DemandLevel") == "High").alias("HighDemandDays"))


def daily_totals(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("Date").agg(
        F.sum("ForecastOrders").cast("bigint").alias("TotalForecastOrders"))
