"""Receipt item explosion, two-tier catalog matching and revenue allocation.

Plan shape: explode is narrow; matching is two broadcast hash joins against
the (size-checked) catalog lookups, so item rows never shuffle for it. Only
the allocation needs the per-receipt catalog price total: a partial
aggregate by receipt number joined back, which AQE can split if one receipt
number is very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import percent
from tillcast.functions.text import norm_key, split_items
from tillcast.operators.catalog import unique_lookup

MATCHED = "MATCHED"


def explode_items(sales: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per listed item: ItemPosition (1-based among kept parts) and
    TransactionItem (stripped text, case kept). ``keep`` columns of the sales
    row are carried along."""
    keep = keep or ["Outlet", "ReceiptNumber", "DateTime"]
    # a plain posexplode would split every list a second time, to filter receipts without items
    return (sales.select(*keep, F.posexplode_outer(split_items("Items")).alias("pos", "TransactionItem"))
            .where(F.col("pos").isNotNull()).select(*keep, (F.col("pos") + 1).cast("int").alias("ItemPosition"),
                    "TransactionItem"))


def match_items(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add MatchTier ('label' / 'name' / NULL) and ``product`` (struct of
    ProductId, ProductName, Variant, Category, Price, or NULL)."""
    by_label = unique_lookup(catalog, "label_key")
    by_name = unique_lookup(catalog, "name_key")
    keyed = items.withColumn("_k", norm_key("TransactionItem"))
    joined = (keyed
              .join(by_label.select(F.col("key").alias("_lk"), F.col("product").alias("_lp")),
                    F.col("_k") == F.col("_lk"), "left")
              .join(by_name.select(F.col("key").alias("_nk"), F.col("product").alias("_np")),
                    F.col("_k") == F.col("_nk"), "left"))
    tier = (F.when(F.col("_lp").isNotNull(), F.lit("label"))
            .when(F.col("_np").isNotNull(), F.lit("name")))
    return (joined.withColumn("MatchTier", tier)
            .withColumn("product", F.coalesce("_lp", "_np"))
            .drop("_k", "_lk", "_lp", "_nk", "_np"))


def allocate_revenue(matched: DataFrame) -> DataFrame:
    """Split each receipt's amounts over its matched items by catalog price.

    Expects matched rows with Price, ReceiptNumber, ReceiptTotalAmount and
    ReceiptNetSales. The price total is taken over every matched row with
    the same receipt number (across outlets and repeated rows).
    """
    totals = (matched.groupBy("ReceiptNumber")
              .agg(F.sum("Price").alias("ReceiptCatalogPriceTotal")))
    joined = matched.join(
        totals.withColumnRenamed("ReceiptNumber", "_rn"),
        matched["ReceiptNumber"].eqNullSafe(F.col("_rn")), "left").drop("_rn")
    total = F.col("ReceiptCatalogPriceTotal").cast("double")
    share = F.when(F.col("Price").isNull(), F.lit(None).cast("double")).when(
        total > 0, F.col("Price").cast("double") / total).otherwise(F.lit(0.0))
    return (joined.withColumn("ReceiptCatalogPriceTotal", total)
            .withColumn("PriceShare", share)
            .withColumn("AllocatedRevenue", F.col("PriceShare") * F.col("ReceiptTotalAmount"))
            .withColumn("AllocatedNetRevenue", F.col("PriceShare") * F.col("ReceiptNetSales")))


ITEM_FACT_COLUMNS = ["Outlet", "ReceiptNumber", "DateTime", "ItemPosition", "TransactionItem",
                     "ProductId", "ProductName", "Variant", "Category", "Price", "MatchStatus",
                     "ItemQuantity", "ReceiptTotalAmount", "ReceiptNetSales",
                     "ReceiptCatalogPriceTotal", "PriceShare", "AllocatedRevenue",
                     "AllocatedNetRevenue"]


def parse_and_match(sales: DataFrame, catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Explode and match in one go; carries the receipt amounts and Items."""
    base = ["Outlet", "ReceiptNumber", "DateTime", "Items", "TotalAmount", "NetSales"]
    cols = base + [c for c in (keep or []) if c not in base]
    return match_items(explode_items(sales, cols), catalog)


def item_fact(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Matched item rows with catalog attributes and allocated revenue."""
    matched = parsed.where(F.col("product").isNotNull()).select(
        "*",
        F.col("product.ProductId").alias("ProductId"),
        F.col("product.ProductName").alias("ProductName"),
        F.col("product.Variant").alias("Variant"),
        F.col("product.Category").alias("Category"),
        F.col("product.Price").cast("double").alias("Price"),
        F.lit(MATCHED).alias("MatchStatus"),
        F.lit(1).alias("ItemQuantity"),
        F.col("TotalAmount").cast("double").alias("ReceiptTotalAmount"),
        F.col("NetSales").cast("double").alias("ReceiptNetSales"))
    return allocate_revenue(matched).select(*ITEM_FACT_COLUMNS, *(extra or []))


def unmatched_items(parsed: DataFrame) -> DataFrame:
    """Listed items that matched no product, with the original item list."""
    return parsed.where(F.col("product").isNull()).select(
        "ReceiptNumber", "Outlet", "TransactionItem", F.col("Items").alias("OriginalItemsField"))


def item_count_mismatches(enriched_or_sales: DataFrame) -> DataFrame:
    """Receipt rows whose keyed TotalItem differs from the number of listed items."""
    counted = enriched_or_sales
    if "ParsedItemCount" not in counted.columns:
        counted = counted.withColumn("ParsedItemCount", F.size(split_items("Items")).cast("int"))
    return counted.where(F.col("ParsedItemCount") != F.col("TotalItem")).select(
        "ReceiptNumber", F.col("Items").alias("TransactionItems"), "TotalItem", "ParsedItemCount")


def match_tier_counts(parsed: DataFrame) -> DataFrame:
    """Item rows, share and distinct texts per tier (label, name, unmatched)."""
    tier = F.coalesce(F.col("MatchTier"), F.lit("unmatched"))
    per_tier = parsed.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("TransactionItem").alias("distinct_texts"))
    tiers = parsed.sparkSession.createDataFrame([("label",), ("name",), ("unmatched",)], "tier string")
    full = F.broadcast(tiers).join(per_tier, "tier", "left").select(
        "tier", F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
        F.coalesce("distinct_texts", F.lit(0)).cast("bigint").alias("distinct_texts"))
    return full.select("tier", "item_rows",
                       percent(F.col("item_rows"), F.sum("item_rows").over(Window.partitionBy()))
                       .alias("share_percent"), "distinct_texts")


def revenue_reconciliation(sales: DataFrame, items: DataFrame, unmatched: DataFrame,
                           mismatches: DataFrame) -> DataFrame:
    """One row reconciling the item fact with the receipts it came from."""
    s = sales.agg(F.count_distinct("ReceiptNumber").alias("total_receipts"),
                  F.coalesce(F.sum("TotalItem"), F.lit(0)).cast("bigint").alias("transaction_items"),
                  F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("transaction_revenue"))
    i = items.agg(F.count_distinct("ReceiptNumber").alias("matched_receipts"),
                  F.count(F.lit(1)).alias("matched_items"),
                  F.coalesce(F.sum("AllocatedRevenue"), F.lit(0.0)).alias("allocated_revenue"))
    u = unmatched.agg(F.count(F.lit(1)).alias("unmatched_items"))
    m = mismatches.agg(F.count(F.lit(1)).alias("count_mismatches"))
    row = s.crossJoin(i).crossJoin(u).crossJoin(m)
    return row.select(
        "total_receipts", "matched_receipts", "transaction_items", "matched_items",
        "unmatched_items", "count_mismatches", "transaction_revenue", "allocated_revenue",
        F.when(F.col("transaction_revenue") > 0,
               F.col("allocated_revenue") / F.col("transaction_revenue") * 100.0)
        .alias("coverage_percent"))


def item_dataset_summary(items: DataFrame) -> DataFrame:
    """Rows and distinct products, categories and outlets of the item fact."""
    row = items.agg(F.count(F.lit(1)).alias("item_rows"))
    # one distinct count at a time: together they would copy every item row three times
    for name, column in (("products", "ProductId"), ("categories", "Category"), ("outlets", "Outlet")):
        row = row.crossJoin(items.agg(F.count_distinct(column).alias(name)))
    return row


def top_categories(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most item rows (ties by name)."""
    counts = items.where(F.col("Category").isNotNull()).groupBy("Category").agg(
        F.count(F.lit(1)).alias("item_rows"))
    w = Window.orderBy(F.col("item_rows").desc(), F.col("Category").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("rank").cast("int").alias("rank"), "Category", "item_rows"))
