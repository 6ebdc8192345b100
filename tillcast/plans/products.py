"""Product analysis queries over the item fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import baskets
from tillcast.operators import items as it
from tillcast.operators import product_reports as pr
from tillcast.operators import report_lines as rl
from tillcast.plans import sql
from tillcast.plans.items import item_sales, prepared_catalog

_UNITS = "CAST(coalesce(sum(coalesce(ItemQuantity, 1)), 0) AS BIGINT) AS UnitsSold"
_REV = "CAST(coalesce(sum(AllocatedRevenue), 0) AS DOUBLE) AS AllocatedRevenue"
_KEYS = "ProductId, ProductName, Variant, Category"
_KEYS_NOT_NULL = ("ProductId IS NOT NULL AND ProductName IS NOT NULL AND Variant IS NOT NULL "
                  "AND Category IS NOT NULL")

_PRODUCT_BODY = f"""
SELECT {_KEYS}, UnitsSold, CatalogRevenue, AllocatedRevenue, AllocatedNetRevenue, AveragePrice,
  Transactions, Outlets,
  CASE WHEN sum(UnitsSold) OVER () > 0 THEN UnitsSold / sum(UnitsSold) OVER () * 100 ELSE 0.0 END
    AS UnitSharePercent,
  CASE WHEN sum(AllocatedRevenue) OVER () > 0
       THEN AllocatedRevenue / sum(AllocatedRevenue) OVER () * 100 ELSE 0.0 END
    AS RevenueSharePercent
FROM (SELECT {_KEYS}, {_UNITS}, CAST(coalesce(sum(Price), 0) AS DOUBLE) AS CatalogRevenue, {_REV},
        CAST(coalesce(sum(AllocatedNetRevenue), 0) AS DOUBLE) AS AllocatedNetRevenue,
        avg(Price) AS AveragePrice, count(DISTINCT ReceiptNumber) AS Transactions,
        count(DISTINCT Outlet) AS Outlets
      FROM items WHERE {_KEYS_NOT_NULL} GROUP BY ALL)"""


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: units, revenue, average price, receipts, outlets and shares."""
    return pr.product_performance(item_sales(spark, folder))


PRODUCT_PERFORMANCE_SQL = sql.with_items(_PRODUCT_BODY)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: units, revenue, receipts, products, outlets, price and shares."""
    return pr.category_performance(item_sales(spark, folder))


_CATEGORY_BODY = f"""
SELECT Category, UnitsSold, CatalogRevenue, AllocatedRevenue, AllocatedNetRevenue, Transactions,
  UniqueProducts, Outlets, AverageItemPrice,
  CAST(UnitsSold AS DOUBLE) / NULLIF(sum(UnitsSold) OVER (), 0) * 100 AS UnitSharePercent,
  AllocatedRevenue / NULLIF(sum(AllocatedRevenue) OVER (), 0) * 100 AS RevenueSharePercent
FROM (SELECT Category, {_UNITS}, CAST(coalesce(sum(Price), 0) AS DOUBLE) AS CatalogRevenue, {_REV},
        CAST(coalesce(sum(AllocatedNetRevenue), 0) AS DOUBLE) AS AllocatedNetRevenue,
        count(DISTINCT ReceiptNumber) AS Transactions, count(DISTINCT ProductId) AS UniqueProducts,
        count(DISTINCT Outlet) AS Outlets, avg(Price) AS AverageItemPrice
      FROM items WHERE Category IS NOT NULL GROUP BY Category)"""

CATEGORY_PERFORMANCE_SQL = sql.with_items(_CATEGORY_BODY)
CATEGORIES_CTE = f"categories AS ({_CATEGORY_BODY})"


def outlet_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and category, with the category's share within the outlet."""
    return pr.outlet_category_performance(item_sales(spark, folder))


OUTLET_CATEGORY_PERFORMANCE_SQL = sql.with_items(f"""
SELECT Outlet, Category, UnitsSold, AllocatedRevenue, Transactions, UniqueProducts,
  AllocatedRevenue / NULLIF(sum(AllocatedRevenue) OVER (PARTITION BY Outlet), 0) * 100
    AS RevenueShareWithinOutlet
FROM (SELECT Outlet, Category, {_UNITS}, {_REV}, count(DISTINCT ReceiptNumber) AS Transactions,
        count(DISTINCT ProductId) AS UniqueProducts
      FROM items WHERE Outlet IS NOT NULL AND Category IS NOT NULL GROUP BY ALL)""")


def monthly_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and category: units, revenue, receipts."""
    return pr.monthly_category_performance(item_sales(spark, folder))


MONTHLY_CATEGORY_PERFORMANCE_SQL = sql.with_items(f"""
SELECT CAST(year(DateTime) AS INTEGER) AS Year, CAST(month(DateTime) AS INTEGER) AS Month,
  monthname(DateTime) AS MonthName, Category, {_UNITS}, {_REV},
  count(DISTINCT ReceiptNumber) AS Transactions
FROM items WHERE Category IS NOT NULL GROUP BY ALL""")


def product_outlet_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and product: units, revenue, receipts."""
    return pr.product_outlet_performance(item_sales(spark, folder))


PRODUCT_OUTLET_PERFORMANCE_SQL = sql.with_items(f"""
SELECT Outlet, {_KEYS}, {_UNITS}, {_REV}, count(DISTINCT ReceiptNumber) AS Transactions
FROM items WHERE Outlet IS NOT NULL AND {_KEYS_NOT_NULL} GROUP BY ALL""")


def product_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and product: units and revenue."""
    return pr.product_monthly_performance(item_sales(spark, folder))


PRODUCT_MONTHLY_PERFORMANCE_SQL = sql.with_items(f"""
SELECT CAST(year(DateTime) AS INTEGER) AS Year, CAST(month(DateTime) AS INTEGER) AS Month,
  monthname(DateTime) AS MonthName, {_KEYS}, {_UNITS}, {_REV}
FROM items WHERE {_KEYS_NOT_NULL} GROUP BY ALL""")


def top10_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of allocated revenue taken by the ten highest-earning products."""
    return pr.top10_concentration(pr.product_performance(item_sales(spark, folder)))


PRODUCTS_CTE = f"products AS ({_PRODUCT_BODY})"

TOP10_REVENUE_CONCENTRATION_SQL = sql.with_items("""
SELECT total_revenue, top10_revenue,
  CASE WHEN total_revenue > 0 THEN top10_revenue / total_revenue * 100 END AS top10_share_percent
FROM (SELECT coalesce(sum(AllocatedRevenue), 0.0) AS total_revenue,
        (SELECT coalesce(sum(AllocatedRevenue), 0.0) FROM
          (SELECT AllocatedRevenue FROM products ORDER BY AllocatedRevenue DESC LIMIT 10))
          AS top10_revenue
      FROM products)""", PRODUCTS_CTE)


def price_units_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of a product's average price and its units sold."""
    return pr.price_units_correlation(pr.product_performance(item_sales(spark, folder)))


PRICE_UNITS_CORRELATION_SQL = sql.with_items("""
SELECT count(*) AS products, CASE WHEN count(*) >= 2 THEN corr(AveragePrice, UnitsSold) END
  AS correlation
FROM products WHERE AveragePrice IS NOT NULL""", PRODUCTS_CTE)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by units and by allocated revenue."""
    return pr.top_products(pr.product_performance(item_sales(spark, folder)))


TOP_PRODUCTS_SQL = sql.with_items(f"""
SELECT * FROM (
  SELECT 'units' AS ranking, CAST(row_number() OVER (ORDER BY UnitsSold DESC, {_KEYS}) AS INTEGER)
    AS rank, {_KEYS}, UnitsSold, AllocatedRevenue FROM products) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'revenue' AS ranking,
    CAST(row_number() OVER (ORDER BY AllocatedRevenue DESC, {_KEYS}) AS INTEGER) AS rank,
    {_KEYS}, UnitsSold, AllocatedRevenue FROM products) WHERE rank <= 10""", PRODUCTS_CTE)


def approx_product_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact units and revenue with approximate distinct receipts per product."""
    return pr.approx_product_receipts(item_sales(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products on common receipts, for bundles and menu placement."""
    return baskets.bought_together(item_sales(spark, folder), prepared_catalog(spark, folder))


PRODUCTS_BOUGHT_TOGETHER_SQL = sql.with_items("""
SELECT ProductA, ProductB, a.ProductLabel AS LabelA, b.ProductLabel AS LabelB, BasketsTogether, sa.n AS BasketsA, sb.n AS BasketsB,
  BasketsTogether / total.n AS Support, BasketsTogether / sa.n AS ConfidenceAB, BasketsTogether / sb.n AS ConfidenceBA,
  BasketsTogether * total.n / (sa.n * sb.n) AS Lift
FROM (SELECT x.ProductId AS ProductA, y.ProductId AS ProductB, count(*) AS BasketsTogether
      FROM held x JOIN held y ON x.basket = y.basket AND x.ProductId < y.ProductId GROUP BY ALL) pairs
JOIN single sa ON sa.ProductId = ProductA JOIN single sb ON sb.ProductId = ProductB
JOIN catalog a ON a.ProductId = ProductA JOIN catalog b ON b.ProductId = ProductB,
(SELECT count(DISTINCT basket) AS n FROM held) total""",
    """held AS (SELECT DISTINCT {'o': Outlet, 'r': ReceiptNumber, 'd': CAST(DateTime AS DATE)} AS basket, ProductId
         FROM items WHERE ReceiptNumber IS NOT NULL),
single AS (SELECT ProductId, count(*) AS n FROM held GROUP BY ProductId)""")


# ------------------------------------------------------------ insight text
def insight_lines(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product insight report: summary, top lists, categories,
    concentration and correlation."""
    spark = items.sparkSession
    summary = it.item_dataset_summary(items)
    conc = pr.top10_concentration(products)
    corr = pr.price_units_correlation(products)
    parts = [
        rl.text_lines(spark, 0, ["PRODUCT BUSINESS INSIGHTS", ""]),
        rl.formatted(summary, 1, F.format_string(
            "Item records: %d; products: %d; categories: %d; outlets: %d",
            "item_rows", "products", "categories", "outlets")),
        rl.text_lines(spark, 2, ["", "Top products by units sold:"]),
        rl.formatted(pr.top_by(products, "UnitsSold", 10), 3, F.format_string(
            "%2d. %s (%s) - %d units", "rank", "ProductName", "Variant", "UnitsSold"),
            [F.col("rank")]),
        rl.text_lines(spark, 4, ["", "Top products by allocated revenue:"]),
        rl.formatted(pr.top_by(products, "AllocatedRevenue", 10), 5, F.concat(
            F.format_string("%2d. %s (%s) - ", "rank", "ProductName", "Variant"),
            rl.num("AllocatedRevenue")), [F.col("rank")]),
        rl.text_lines(spark, 6, ["", "Categories by allocated revenue:"]),
        rl.formatted(categories, 7, F.concat(
            F.col("Category"), F.lit(": "), rl.num("AllocatedRevenue"), F.lit(" revenue, "),
            F.col("UnitsSold").cast("string"), F.lit(" units, share "),
            F.format_string("%.2f%%", F.coalesce("RevenueSharePercent", F.lit(0.0)))),
            [F.col("AllocatedRevenue").desc(), F.col("Category")]),
        rl.text_lines(spark, 8, [""]),
        rl.formatted(conc, 9, F.concat(
            F.lit("Top-10 products take "),
            F.coalesce(F.format_string("%.2f%%", "top10_share_percent"), F.lit("n/a")),
            F.lit(" of allocated revenue"))),
        rl.formatted(corr, 10, F.concat(
            F.lit("Correlation of average price and units sold: "),
            F.coalesce(F.format_string("%.4f", "correlation"), F.lit("n/a")),
            F.format_string(" over %d products", "products"))),
    ]
    return rl.combine(parts)


def product_insight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The product insight text report as ordered lines."""
    items = item_sales(spark, folder)
    products = pr.product_performance(items)
    return insight_lines(items, products, pr.category_performance(items))
