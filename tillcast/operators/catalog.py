"""Product catalog preparation and the unique-key lookups used for matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import parse_decimal
from tillcast.functions.text import clean_text, norm_key, product_label


CATALOG_ATTRIBUTES = ["ProductId", "ProductName", "Variant", "Category", "Price"]


def prepare_catalog(products: DataFrame) -> DataFrame:
    """Cleaned catalog with display label and the two normalised keys."""
    cleaned = products.select(
        F.col("ProductId").cast("bigint").alias("ProductId"),
        clean_text("ProductName").alias("ProductName"),
        clean_text("Variant").alias("Variant"),  # "-" (no variant) is kept as is
        clean_text("Category").alias("Category"),
        parse_decimal("Price").alias("Price"),
    )
    labelled = cleaned.withColumn("ProductLabel", product_label("ProductName", "Variant"))
    return labelled.withColumns({"label_key": norm_key("ProductLabel"),
                                 "name_key": norm_key("ProductName")})


def key_counts(catalog: DataFrame, key: str) -> DataFrame:
    """(key, rows, product) per non-empty key; ``product`` is a struct of the
    catalog attributes when the key is held by exactly one row, else NULL."""
    return (catalog.where(F.col(key) != "")
            .groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(F.struct(*CATALOG_ATTRIBUTES)).alias("_first"))
            .select("key", "rows",
                    F.when(F.col("rows") == 1, F.col("_first")).alias("product")))


def unique_lookup(catalog: DataFrame, key: str) -> DataFrame:
    """(key, product) for keys held by exactly one catalog row.

    A key seen twice or more is unusable: an item with that key must not be
    matched by it."""
    return key_counts(catalog, key).where(F.col("rows") == 1).select("key", "product")


def lookup_stats(catalog: DataFrame) -> DataFrame:
    """Per tier: distinct non-empty keys, usable (unique) keys, ambiguous keys."""
    def tier(name: str, key: str) -> DataFrame:
        return key_counts(catalog, key).agg(
            F.lit(name).alias("tier"),
            F.count(F.lit(1)).alias("total_keys"),
            F.count_if(F.col("rows") == 1).alias("usable_keys"),
        ).withColumn("ambiguous_keys", F.col("total_keys") - F.col("usable_keys"))
    return tier("label", "label_key").unionByName(tier("name", "name_key"))
