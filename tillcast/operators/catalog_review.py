"""Repairing the catalog: which key an unmatched item text most resembles, and
which prices no longer hold.

A key within ``NEAR`` edits of a text, cut into ``NEAR + 1`` parts, has a part
that no edit touched, and edits move it only so far. So near keys are found by
looking up parts of the text. Only texts that are near no key at all are held
against the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import percent
from tillcast.functions.text import norm_key, split_items
from tillcast.operators.items import parse_and_match

#: Edits within which the nearest key is found by its parts.
NEAR = 3


def _part(text: Column, length: Column, i: Column, moved: Column) -> Column:
    """Part ``i`` of a key of ``length``, looked for ``moved`` characters further on in ``text``."""
    start = F.floor(i * length / (NEAR + 1))
    end = F.floor((i + 1) * length / (NEAR + 1))
    return F.struct(length.alias("length"), i.alias("i"), F.substring(text, (start + moved + 1).cast("int"), (end - start).cast("int")).alias("part"))


def _key_parts(key: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(NEAR)), lambda i: _part(key, F.length(key), i, F.lit(0)))


def _text_parts(text: Column) -> Column:
    """All places where parts of a near key can be.

    Before part ``i`` at most ``i`` edits can have moved it, if an earlier part
    would otherwise be whole, and the same holds from the end.
    """
    places = [(longer, i, moved) for longer in range(-NEAR, NEAR + 1) for i in range(NEAR + 1)
              for moved in range(max(-i, longer - NEAR + i), min(i, longer + NEAR - i) + 1)]
    listed = F.array(*[F.struct(*[F.lit(v).alias(name) for name, v in zip(("longer", "i", "moved"), place)]) for place in places])
    return F.array_distinct(F.transform(listed, lambda p: _part(text, F.length(text) - p["longer"], p["i"], p["moved"])))


def closest_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``text``, ``ClosestKey`` and ``EditDistance`` for each of ``texts``.

    Edits insert, delete or replace one character; ties go to the first key in
    binary order. ``texts`` has distinct values in ``text``, ``keys`` in
    ``key``. Without keys there is no row.
    """
    looked_up = texts.select("text", F.explode(_text_parts(F.col("text"))).alias("at"))
    placed = keys.select("key", F.explode(_key_parts(F.col("key"))).alias("at"))
    distance = F.levenshtein("text", "key", NEAR)  # -1 beyond
    near = (looked_up.join(placed, "at").withColumn("edits", distance).where("edits >= 0")
            .groupBy("text").agg(F.min(F.struct("edits", "key")).alias("best")))
    # the catalog fits in one row; so does its list of keys
    all_keys = keys.agg(F.collect_list("key").alias("keys")).where(F.size("keys") > 0)
    far = (texts.join(near, "text", "left_anti").crossJoin(F.broadcast(all_keys))
           .select("text", F.array_min(F.transform("keys", lambda k: F.struct(F.levenshtein(F.col("text"), k).alias("edits"), k.alias("key")))).alias("best")))
    return near.unionByName(far).select("text", F.col("best.key").alias("ClosestKey"), F.col("best.edits").alias("EditDistance"))


def unmatched_review(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct unmatched item text: how often it sells, how many
    products it could mean, and the catalog key it most resembles."""
    unmatched = (parsed.where(F.col("MatchTier").isNull()).groupBy(norm_key("TransactionItem").alias("item_key"))
                 .agg(F.count(F.lit(1)).alias("Occurrences"), F.count_distinct("ReceiptNumber").alias("Receipts")))
    keyed = catalog.select("ProductId", F.explode(F.array_distinct(F.array("label_key", "name_key"))).alias("key")).where("key <> ''")
    products = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("CatalogProducts"))
    closest = closest_keys(unmatched.select(F.col("item_key").alias("text")), products.select("key"))
    return (unmatched.join(products, F.col("item_key") == F.col("key"), "left").join(closest, F.col("item_key") == F.col("text"), "left")
            .select("item_key", "Occurrences", "Receipts", F.coalesce("CatalogProducts", F.lit(0)).cast("bigint").alias("CatalogProducts"),
                    "ClosestKey", "EditDistance"))


def price_check(deduplicated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each product's catalog price beside what customers paid for it alone.

    Only sales of a single listed item tell a product's price. The median is
    exact; its aggregate keeps one count per different amount.
    """
    single = deduplicated.where((F.col("TotalItem") == 1) & (F.size(split_items("Items")) == 1))
    paid = (parse_and_match(single, catalog).where(F.col("product").isNotNull())
            .select(F.col("product.ProductId").alias("ProductId"), "NetSales", (F.col("NetSales") == F.col("product.Price")).alias("_same"))
            .groupBy("ProductId").agg(F.count(F.lit(1)).alias("SingleSales"), F.median("NetSales").cast("double").alias("MedianPaid"),
                                      F.count_if("_same").alias("SalesAtPrice")))
    difference = percent(F.col("MedianPaid") - F.col("Price").cast("double"), F.col("Price"))
    return catalog.join(paid, "ProductId", "left").select(
        "ProductId", "ProductLabel", "Price", F.coalesce("SingleSales", F.lit(0)).cast("bigint").alias("SingleSales"), "MedianPaid",
        F.coalesce("SalesAtPrice", F.lit(0)).cast("bigint").alias("SalesAtPrice"), difference.alias("DifferencePercent"))
