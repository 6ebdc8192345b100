"""Calendar and time-of-day expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English weekday names, Monday first (DayOfWeek 0 to 6).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Time-of-day periods in display order, with the hour each one ends before.
TIME_PERIODS = [("Early Morning", 7), ("Morning", 12), ("Lunch", 15), ("Afternoon", 18),
                ("Evening", 21), ("Night", 24)]


def day_of_week(c: Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(c)


def week_of_month(c: Column) -> Column:
    """(day of month - 1) div 7 + 1: days 1-7 give 1, 8-14 give 2, ..."""
    return (F.floor((F.dayofmonth(c) - 1) / 7) + 1).cast("int")


def is_weekend(c: Column) -> Column:
    return (F.weekday(c) >= 5).cast("int")


def month_name(c: Column) -> Column:
    return F.date_format(c, "MMMM")


def day_name(c: Column) -> Column:
    return F.date_format(c, "EEEE")


def time_period(hour: Column) -> Column:
    """Six-way time-of-day bucket by hour."""
    expr = None
    for label, end in TIME_PERIODS[:-1]:
        expr = (F.when(hour < end, F.lit(label)) if expr is None
                else expr.when(hour < end, F.lit(label)))
    return expr.otherwise(F.lit(TIME_PERIODS[-1][0]))


def date_calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar attributes of a date (or timestamp) column."""
    return {
        "Year": F.year(date),
        "Month": F.month(date),
        "MonthName": month_name(date),
        "Day": F.dayofmonth(date),
        "DayOfWeek": day_of_week(date),
        "DayName": day_name(date),
        "WeekOfYear": F.weekofyear(date),
        "WeekOfMonth": week_of_month(date),
        "IsWeekend": is_weekend(date),
        "Quarter": F.quarter(date),
    }


def weekday_dimension(spark: SparkSession) -> DataFrame:
    """Seven rows (DayOrder, DayName), Monday to Sunday."""
    return spark.createDataFrame(list(enumerate(WEEKDAYS)), "DayOrder int, DayName string")


def time_period_dimension(spark: SparkSession) -> DataFrame:
    """Six rows (PeriodOrder, TimePeriod) in display order."""
    rows = [(i + 1, label) for i, (label, _) in enumerate(TIME_PERIODS)]
    return spark.createDataFrame(rows, "PeriodOrder int, TimePeriod string")
