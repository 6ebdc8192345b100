"""Receipt cleaning, row enrichment and data-quality profiles.

All steps are narrow projections / filters (no shuffle) except the profile
aggregates, which reduce to one row per table or per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import calendar as cal
from tillcast.functions.numbers import parse_decimal, parse_int, parse_long, ratio
from tillcast.functions.text import clean_text, split_items
from tillcast.sources.schemas import RECEIPT_TEXT_COLUMNS, SALES_COLUMNS

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Cleaning rules, in the order they are applied.
REJECT_RULES = ["bad_datetime", "missing_number", "bad_value"]

#: Part of the key of every stored table: raise it when cleaning, matching or training rules change.
RULES_VERSION = 2


def datetime_is_valid(date: Column, time: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """True when Date and Time joined by one space read strictly as ``fmt``.

    ``try_to_timestamp`` never raises and rejects impossible values such as
    25:99 or February 30.
    """
    valid = F.try_to_timestamp(F.concat(date, F.lit(" "), time), F.lit(fmt)).isNotNull()
    if fmt == DATETIME_FORMAT:
        # the strict pattern fixes two-digit fields; the lengths pin the year
        # to four digits
        valid = valid & (F.length(date) == 10) & (F.length(time) == 8)
    return F.coalesce(valid, F.lit(False))


def parse_datetime(date: Column, time: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Date and Time as timestamp_ntz (no time-zone shift), NULL when invalid."""
    text = F.concat(date, F.lit(" "), time)
    return F.when(datetime_is_valid(date, time, fmt), F.to_timestamp_ntz(text, F.lit(fmt)))


def type_receipts(raw: DataFrame, fmt: str = DATETIME_FORMAT) -> DataFrame:
    """Typed receipt rows plus ``reject_reason`` (NULL for rows that are kept)."""
    typed = raw.select(
        *[clean_text(c).alias(c) for c in RECEIPT_TEXT_COLUMNS],
        parse_decimal("NetSales").alias("NetSales"),
        parse_decimal("Tax").alias("Tax"),
        parse_decimal("TotalAmount").alias("TotalAmount"),
        parse_long("TotalItem").alias("TotalItem"),
        parse_int("UseLoyaltyCard").alias("UseLoyaltyCard"),
        *[c for c in raw.columns if c not in SALES_COLUMNS],
    ).withColumn("_dt_ok", datetime_is_valid(F.col("Date"), F.col("Time"), fmt))
    typed = typed.withColumn("DateTime", F.when(F.col("_dt_ok"), F.to_timestamp_ntz(
        F.concat(F.col("Date"), F.lit(" "), F.col("Time")), F.lit(fmt))))
    # the rules test the validity flag, so a pushed-down filter parses once
    reason = (
        F.when(~F.col("_dt_ok"), F.lit("bad_datetime"))
        .when(F.col("NetSales").isNull() | F.col("TotalAmount").isNull()
              | F.col("TotalItem").isNull(), F.lit("missing_number"))
        .when((F.col("TotalItem") <= 0) | (F.col("TotalAmount") < 0), F.lit("bad_value")))
    return typed.withColumn("reject_reason", reason).drop("_dt_ok")


def clean_sales(raw: DataFrame, fmt: str = DATETIME_FORMAT) -> DataFrame:
    """The typed sales table: every raw row that passes all cleaning rules.

    Repeated rows stay repeated; columns carry the cleaned values.
    """
    extra = [c for c in raw.columns if c not in SALES_COLUMNS]
    return (type_receipts(raw, fmt).where(F.col("reject_reason").isNull())
            .select(*SALES_COLUMNS, *extra))


def reject_counts(raw: DataFrame, fmt: str = DATETIME_FORMAT) -> DataFrame:
    """Rows removed by each cleaning rule: (reason, rows), always three rows."""
    typed = type_receipts(raw, fmt)
    counts = typed.agg(*[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_RULES])
    return counts.unpivot([], REJECT_RULES, "reason", "rows")


def add_time_features(sales: DataFrame) -> DataFrame:
    """Calendar and time-of-day attributes of DateTime."""
    ts = F.col("DateTime")
    cols = {
        "Year": F.year(ts), "Month": F.month(ts), "Quarter": F.quarter(ts),
        "Day": F.dayofmonth(ts), "DayOfWeek": cal.day_of_week(ts),
        "WeekOfYear": F.weekofyear(ts), "WeekOfMonth": cal.week_of_month(ts),
        "IsWeekend": cal.is_weekend(ts), "Hour": F.hour(ts), "Minute": F.minute(ts),
        "MonthName": cal.month_name(ts), "DayName": cal.day_name(ts),
        "TimePeriod": cal.time_period(F.hour(ts)),
    }
    return sales.withColumns(cols)


def add_business_metrics(sales: DataFrame) -> DataFrame:
    """Revenue aliases, revenue per item and the loyalty label."""
    return sales.withColumns({
        "Revenue": F.col("TotalAmount"),
        "NetRevenue": F.col("NetSales"),
        "TaxAmount": F.col("Tax"),
        "RevenuePerItem": ratio(F.col("TotalAmount"), F.col("TotalItem")),
        "LoyaltyCustomer": F.when(F.col("UseLoyaltyCard") == 1, F.lit("Yes")).otherwise(F.lit("No")),
    })


def add_parsed_item_count(sales: DataFrame) -> DataFrame:
    """Number of non-empty comma-separated parts of Items (0 for NULL)."""
    return sales.withColumn("ParsedItemCount", F.size(split_items("Items")).cast("int"))


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with time, business and item-count columns added."""
    return add_parsed_item_count(add_business_metrics(add_time_features(sales)))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row ``duplicate_rows``: rows minus distinct rows, NULLs equal.

    Grouping on all columns compares NULLs as equal; the partial aggregate
    collapses copies map-side, so a heavily repeated row does not skew.
    """
    return (df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint")
                 .alias("duplicate_rows")))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark SQL type, NULL count, and the table's row count and
    repeated rows."""
    names = df.columns
    nulls = df.agg(F.count(F.lit(1)).alias("row_count"),
                   *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    types = F.create_map(*[x for i, f in enumerate(df.schema.fields)
                           for x in (F.lit(i), F.lit(f.dataType.simpleString()))])
    names_map = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(i), F.lit(c))])
    long = nulls.unpivot(["row_count"], [f"n{i}" for i in range(len(names))], "idx", "null_count")
    idx = F.substring(F.col("idx"), 2, 10).cast("int")
    per_col = long.select(
        F.lit(table_name).alias("table_name"),
        F.element_at(names_map, idx).alias("column_name"),
        F.element_at(types, idx).alias("data_type"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"))
    return per_col.crossJoin(F.broadcast(duplicate_rows(df)))


def preview(df: DataFrame, table_name: str, rows: int = 5) -> DataFrame:
    """The first rows that a reader meets, one output row per shown row and column.

    Only as much of the table is read as these few rows take."""
    shown = [(table_name, number, column, None if value is None else str(value))
             for number, row in enumerate(df.head(rows), 1) for column, value in row.asDict().items()]
    return df.sparkSession.createDataFrame(shown, "table_name string, sample_row int, column_name string, value string")


def missing_cells(df: DataFrame) -> Column:
    """Aggregate expression: NULL cells summed over all columns of ``df``."""
    return reduce(lambda a, b: a + b,
                  [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]).cast("bigint")


def validate_sales(enriched: DataFrame) -> DataFrame:
    """One-row check of the enriched sales table.

    Rows repeat where their source columns do: all others are computed from those.
    """
    stats = enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        missing_cells(enriched).alias("missing_cells"),
        F.min("DateTime").alias("first_datetime"),
        F.max("DateTime").alias("last_datetime"),
        F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("NetSales"), F.lit(0)).cast("double").alias("net_revenue"),
        F.count_distinct("ReceiptNumber").alias("orders"),
        F.coalesce(F.sum("TotalItem"), F.lit(0)).cast("bigint").alias("items"),
    ).withColumn("aov", ratio(F.col("revenue"), F.col("orders")))
    return stats.crossJoin(F.broadcast(duplicate_rows(enriched.select(*SALES_COLUMNS)))).select(
        "rows", "missing_cells", "duplicate_rows", "first_datetime", "last_datetime",
        "revenue", "net_revenue", "orders", "items", "aov")


def value_counts(enriched: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows) for each non-NULL value of each column.

    One pass: the columns are unpivoted to (column_name, value) pairs and
    counted together; the partial aggregate keeps the shuffle tiny.
    """
    pairs = enriched.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*")
    return (pairs.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
