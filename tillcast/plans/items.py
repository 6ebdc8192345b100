"""Item fact queries: catalog keys, explosion, matching, allocation and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import catalog as cat
from tillcast.operators import catalog_review
from tillcast.operators import items as it
from tillcast.plans import sql, stages
from tillcast.plans.sales import can_store, cleaned_sales
from tillcast.sources.readers import read_products, read_table


def prepared_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.prepare_catalog(read_products(spark, folder))


def parsed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed item of every cleaned sales row, with its match."""
    if can_store(spark):
        return read_table(spark, stages.shared_parsed(spark, folder).table(stages.PARSED))
    return it.parse_and_match(cleaned_sales(spark, folder), prepared_catalog(spark, folder))


def item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The item fact, which all product reports read."""
    if can_store(spark):
        return read_table(spark, stages.shared_items(spark, folder).table(stages.ITEMS))
    return it.item_fact(parsed_items(spark, folder))


# ----------------------------------------------------------------- catalog
def catalog_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned catalog fields, display label and the two lookup keys."""
    return prepared_catalog(spark, folder)


CATALOG_LABELS_SQL = sql.CATALOG


def label_lookup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Usable and ambiguous keys of the label and name tiers."""
    return cat.lookup_stats(prepared_catalog(spark, folder))


LABEL_LOOKUP_STATS_SQL = f"""
WITH catalog AS ({sql.CATALOG})
SELECT 'label' AS tier, count(*) AS total_keys, count(*) FILTER (WHERE n = 1) AS usable_keys,
       count(*) FILTER (WHERE n > 1) AS ambiguous_keys
FROM (SELECT label_key, count(*) AS n FROM catalog WHERE label_key <> '' GROUP BY label_key)
UNION ALL
SELECT 'name', count(*), count(*) FILTER (WHERE n = 1), count(*) FILTER (WHERE n > 1)
FROM (SELECT name_key, count(*) AS n FROM catalog WHERE name_key <> '' GROUP BY name_key)"""


# ------------------------------------------------------------------- items
def item_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed item with its 1-based position."""
    return it.explode_items(cleaned_sales(spark, folder))


ITEM_EXPLODE_SQL = sql.with_items(
    "SELECT Outlet, ReceiptNumber, DateTime, ItemPosition, TransactionItem FROM exploded")


def item_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed item with its match tier and product (or NULLs)."""
    return parsed_items(spark, folder).select(
        "Outlet", "ReceiptNumber", "DateTime", "ItemPosition", "TransactionItem", "MatchTier",
        "product.ProductId")


ITEM_MATCH_SQL = sql.with_items(
    "SELECT Outlet, ReceiptNumber, DateTime, ItemPosition, TransactionItem, MatchTier, ProductId "
    "FROM matched")


def match_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of items matched by label, by name, and unmatched."""
    return it.match_tier_counts(parsed_items(spark, folder))


MATCH_TIER_COUNTS_SQL = sql.with_items("""
SELECT t.tier, coalesce(g.item_rows, 0) AS item_rows,
       CAST(coalesce(g.item_rows, 0) AS DOUBLE) / NULLIF(sum(coalesce(g.item_rows, 0)) OVER (), 0) * 100
         AS share_percent,
       coalesce(g.distinct_texts, 0) AS distinct_texts
FROM (VALUES ('label'), ('name'), ('unmatched')) t(tier)
LEFT JOIN (SELECT coalesce(MatchTier, 'unmatched') AS tier, count(*) AS item_rows,
                  count(DISTINCT TransactionItem) AS distinct_texts
           FROM matched GROUP BY 1) g USING (tier)""")


ITEM_SALES_BUILD_SQL = sql.with_items(f"SELECT {', '.join(it.ITEM_FACT_COLUMNS)} FROM items")


def unmatched_items(spark: SparkSession, folder: str) -> DataFrame:
    """Listed items that matched no product."""
    return it.unmatched_items(parsed_items(spark, folder))


UNMATCHED_ITEMS_SQL = sql.with_items(
    "SELECT ReceiptNumber, Outlet, TransactionItem, Items AS OriginalItemsField FROM matched "
    "WHERE MatchTier IS NULL")


def unmatched_item_review(spark: SparkSession, folder: str) -> DataFrame:
    """Work list for repairing the catalog: unmatched texts with their closest key."""
    return catalog_review.unmatched_review(parsed_items(spark, folder), prepared_catalog(spark, folder))


UNMATCHED_ITEM_REVIEW_SQL = sql.with_items("""
SELECT k AS item_key, count(*) AS Occurrences, count(DISTINCT ReceiptNumber) AS Receipts,
  (SELECT count(*) FROM catalog WHERE label_key = k OR name_key = k) AS CatalogProducts,
  any_value(c.closest.key) AS ClosestKey, any_value(c.closest.edits) AS EditDistance
FROM matched LEFT JOIN (
  SELECT text, min({'edits': CAST(levenshtein(text, key) AS INTEGER), 'key': key}) AS closest
  FROM (SELECT DISTINCT k AS text FROM matched WHERE MatchTier IS NULL), keys GROUP BY text) c ON k = c.text
WHERE MatchTier IS NULL GROUP BY k""",
    "keys AS (SELECT label_key AS key FROM catalog WHERE label_key <> '' UNION SELECT name_key FROM catalog WHERE name_key <> '')")


CATALOG_PRICE_CHECK_SQL = sql.with_items("""
SELECT ProductId, ProductLabel, Price, count(pid) AS SingleSales, median(CAST(NetSales AS DOUBLE)) AS MedianPaid,
  count(*) FILTER (WHERE NetSales = Price) AS SalesAtPrice,
  (median(CAST(NetSales AS DOUBLE)) - Price) / NULLIF(Price, 0) * 100 AS DifferencePercent
FROM (SELECT ProductId, ProductLabel, Price FROM catalog) c LEFT JOIN (
  SELECT NetSales, coalesce(l.pid, n.pid) AS pid FROM single s LEFT JOIN label_lookup l ON s.k = l.k LEFT JOIN name_lookup n ON s.k = n.k)
ON pid = ProductId GROUP BY ProductId, ProductLabel, Price""",
    f"single AS (SELECT DISTINCT {sql.SALES_COLUMNS}, {sql.norm_key(sql.split_items('Items') + '[1]')} AS k FROM sales WHERE TotalItem = 1 AND ParsedItemCount = 1)")


def item_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt rows whose TotalItem differs from the number of listed items."""
    return it.item_count_mismatches(cleaned_sales(spark, folder))


ITEM_COUNT_MISMATCHES_SQL = sql.with_sales(
    "SELECT ReceiptNumber, Items AS TransactionItems, TotalItem, ParsedItemCount FROM sales "
    "WHERE ParsedItemCount <> TotalItem")


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, items, side-table sizes and allocated revenue coverage."""
    return it.revenue_reconciliation(cleaned_sales(spark, folder), item_sales(spark, folder),
                                     unmatched_items(spark, folder), item_count_mismatches(spark, folder))


REVENUE_RECONCILIATION_SQL = sql.with_items("""
SELECT *, CASE WHEN transaction_revenue > 0 THEN allocated_revenue / transaction_revenue * 100 END
         AS coverage_percent
FROM (
SELECT (SELECT count(DISTINCT ReceiptNumber) FROM sales) AS total_receipts,
       (SELECT count(DISTINCT ReceiptNumber) FROM items) AS matched_receipts,
       (SELECT CAST(coalesce(sum(TotalItem), 0) AS BIGINT) FROM sales) AS transaction_items,
       (SELECT count(*) FROM items) AS matched_items,
       (SELECT count(*) FROM matched WHERE MatchTier IS NULL) AS unmatched_items,
       (SELECT count(*) FROM sales WHERE ParsedItemCount <> TotalItem) AS count_mismatches,
       (SELECT CAST(coalesce(sum(TotalAmount), 0) AS DOUBLE) FROM sales) AS transaction_revenue,
       (SELECT coalesce(sum(AllocatedRevenue), 0) FROM items) AS allocated_revenue)""")


def item_dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct products, categories and outlets of the item fact."""
    return it.item_dataset_summary(item_sales(spark, folder))


ITEM_DATASET_SUMMARY_SQL = sql.with_items(
    "SELECT count(*) AS item_rows, count(DISTINCT ProductId) AS products, "
    "count(DISTINCT Category) AS categories, count(DISTINCT Outlet) AS outlets FROM items")


def top_categories_by_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the most matched item rows."""
    return it.top_categories(item_sales(spark, folder), 10)


TOP_CATEGORIES_BY_ITEMS_SQL = sql.with_items("""
SELECT CAST(row_number() OVER (ORDER BY item_rows DESC, Category) AS INTEGER) AS rank, Category,
       item_rows
FROM (SELECT Category, count(*) AS item_rows FROM items WHERE Category IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10""")
