"""Product, category, outlet and month reports over the item fact.

Each report is one grouped aggregate over item rows; shares of a total are
taken over the aggregated result, whose size is bounded by the catalog (and
by outlets / months), never over raw item rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import month_name
from tillcast.functions.numbers import percent, percent_or_zero

PRODUCT_KEYS = ["ProductId", "ProductName", "Variant", "Category"]


def _all() -> Window:
    return Window.partitionBy()


def _units() -> Column:
    # a missing quantity counts as one unit
    return F.coalesce(F.sum(F.coalesce(F.col("ItemQuantity"), F.lit(1))), F.lit(0)).cast("bigint")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def _non_null(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def _with_distinct(grouped: DataFrame, items: DataFrame, keys: list[str], **counts: str) -> DataFrame:
    """Add the number of different values of a column per group, for each of ``counts``.

    Each is an aggregate of its own, which reads two or three columns and combines
    before it shuffles. Several distinct counts in one aggregate would copy every
    item row once for each of them.
    """
    for name, column in counts.items():
        grouped = grouped.join(items.groupBy(*keys).agg(F.count_distinct(column).alias(name)), keys)
    return grouped


def with_month(items: DataFrame) -> DataFrame:
    return items.withColumns({"Year": F.year("DateTime"), "Month": F.month("DateTime"),
                              "MonthName": month_name(F.col("DateTime"))})


def product_performance(items: DataFrame) -> DataFrame:
    items = _non_null(items, PRODUCT_KEYS)
    grouped = items.groupBy(*PRODUCT_KEYS).agg(
        _units().alias("UnitsSold"),
        _sum0("Price").alias("CatalogRevenue"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"),
        _sum0("AllocatedNetRevenue").alias("AllocatedNetRevenue"),
        F.avg("Price").alias("AveragePrice"),
        F.count_distinct("ReceiptNumber").alias("Transactions"))
    return _with_distinct(grouped, items, PRODUCT_KEYS, Outlets="Outlet").withColumns({
        "UnitSharePercent": percent_or_zero(F.col("UnitsSold"), F.sum("UnitsSold").over(_all())),
        "RevenueSharePercent": percent_or_zero(F.col("AllocatedRevenue"),
                                               F.sum("AllocatedRevenue").over(_all())),
    })


def category_performance(items: DataFrame) -> DataFrame:
    items = items.where(F.col("Category").isNotNull())
    grouped = items.groupBy("Category").agg(
        _units().alias("UnitsSold"),
        _sum0("Price").alias("CatalogRevenue"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"),
        _sum0("AllocatedNetRevenue").alias("AllocatedNetRevenue"),
        F.count_distinct("ReceiptNumber").alias("Transactions"),
        F.avg("Price").alias("AverageItemPrice"))
    counted = _with_distinct(grouped, items, ["Category"], UniqueProducts="ProductId", Outlets="Outlet")
    return counted.select("Category", "UnitsSold", "CatalogRevenue", "AllocatedRevenue", "AllocatedNetRevenue",
                          "Transactions", "UniqueProducts", "Outlets", "AverageItemPrice").withColumns({
        "UnitSharePercent": percent(F.col("UnitsSold"), F.sum("UnitsSold").over(_all())),
        "RevenueSharePercent": percent(F.col("AllocatedRevenue"),
                                       F.sum("AllocatedRevenue").over(_all())),
    })


def outlet_category_performance(items: DataFrame) -> DataFrame:
    keys = ["Outlet", "Category"]
    items = _non_null(items, keys)
    grouped = items.groupBy(*keys).agg(
        _units().alias("UnitsSold"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"),
        F.count_distinct("ReceiptNumber").alias("Transactions"))
    return _with_distinct(grouped, items, keys, UniqueProducts="ProductId").withColumn("RevenueShareWithinOutlet", percent(
        F.col("AllocatedRevenue"), F.sum("AllocatedRevenue").over(Window.partitionBy("Outlet"))))


def monthly_category_performance(items: DataFrame) -> DataFrame:
    keys = ["Year", "Month", "MonthName", "Category"]
    return _non_null(with_month(items), keys).groupBy(*keys).agg(
        _units().alias("UnitsSold"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"),
        F.count_distinct("ReceiptNumber").alias("Transactions"))


def product_outlet_performance(items: DataFrame) -> DataFrame:
    keys = ["Outlet"] + PRODUCT_KEYS
    return _non_null(items, keys).groupBy(*keys).agg(
        _units().alias("UnitsSold"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"),
        F.count_distinct("ReceiptNumber").alias("Transactions"))


def product_monthly_performance(items: DataFrame) -> DataFrame:
    keys = ["Year", "Month", "MonthName"] + PRODUCT_KEYS
    return _non_null(with_month(items), keys).groupBy(*keys).agg(
        _units().alias("UnitsSold"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"))


def top10_concentration(products: DataFrame, n: int = 10) -> DataFrame:
    """Share of allocated revenue taken by the ``n`` highest-earning products."""
    ranked = products.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("AllocatedRevenue").desc(), *[F.col(k) for k in PRODUCT_KEYS])))
    out = ranked.agg(
        _sum0("AllocatedRevenue").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("_r") <= n, F.col("AllocatedRevenue"))), F.lit(0.0))
        .cast("double").alias("top10_revenue"))
    return out.withColumn("top10_share_percent", F.when(
        F.col("total_revenue") > 0, F.col("top10_revenue") / F.col("total_revenue") * 100.0))


def price_units_correlation(products: DataFrame) -> DataFrame:
    """Pearson correlation of AveragePrice and UnitsSold over products."""
    priced = products.where(F.col("AveragePrice").isNotNull())
    units = F.col("UnitsSold").cast("double")
    out = priced.agg(F.count(F.lit(1)).alias("products"),
                     F.covar_pop("AveragePrice", units).alias("together"),
                     (F.stddev_pop("AveragePrice") * F.stddev_pop(units)).alias("apart"))
    # no variance in either column gives NULL, as does a single product
    return out.select("products", F.when(F.col("products") >= 2, F.try_divide(
        "together", F.nullif("apart", F.lit(0.0)))).alias("correlation"))


def top_by(products: DataFrame, measure: str, n: int = 10) -> DataFrame:
    w = Window.orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in PRODUCT_KEYS])
    return products.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= n)


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` by units and top ``n`` by allocated revenue."""
    cols = ["ranking", "rank", *PRODUCT_KEYS, "UnitsSold", "AllocatedRevenue"]
    units = top_by(products, "UnitsSold", n).withColumn("ranking", F.lit("units"))
    revenue = top_by(products, "AllocatedRevenue", n).withColumn("ranking", F.lit("revenue"))
    return units.select(cols).unionByName(revenue.select(cols))


def approx_product_receipts(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product: exact units and revenue, approximate distinct receipts.

    HyperLogLog++ keeps a fixed-size register set per group, so no
    (product, receipt) pairs are shuffled."""
    return _non_null(items, PRODUCT_KEYS).groupBy(*PRODUCT_KEYS).agg(
        _units().alias("UnitsSold"),
        _sum0("AllocatedRevenue").alias("AllocatedRevenue"),
        F.approx_count_distinct("ReceiptNumber", rsd).alias("ApproxTransactions"))
