"""Products that are bought together.

A basket is one receipt of one outlet and day. Its products are gathered once,
so a basket is never longer than the catalog, and its pairs are counted where
they are made: only one row per pair and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a basket that one task pairs with the rest of it; wide baskets are split over tasks.
SLICE = 64


def baskets(items: DataFrame) -> DataFrame:
    """One row per basket with its different ``products``, in ascending order."""
    day = F.to_date("DateTime").alias("Day")
    return (items.where(F.col("ReceiptNumber").isNotNull()).groupBy("Outlet", "ReceiptNumber", day)
            .agg(F.sort_array(F.collect_set("ProductId")).alias("products")))


def pair_counts(sets: DataFrame) -> DataFrame:
    """``ProductA``, ``ProductB`` (not smaller) and the ``n`` baskets that hold both.

    A product's own number of baskets is that of its pair with itself.
    """
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(SLICE))
    slices = sets.where(F.size("products") > 0).select("products", F.explode(starts).alias("start"))
    wide = F.size("products") > SLICE
    # a wide basket would keep one task busy; its slices are dealt out
    dealt = slices.where(wide).repartition("products", "start")
    return (slices.where(~wide).unionByName(dealt)
            .select("products", F.explode(F.slice("products", F.col("start"), F.lit(SLICE))).alias("ProductA"))
            .select("ProductA", F.explode(F.filter("products", lambda p: p >= F.col("ProductA"))).alias("ProductB"))
            .groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("n")))


def bought_together(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pair of different products that share a basket: how often, and how
    much more often than if customers picked products independently (``Lift``)."""
    sets = baskets(items)
    counts = pair_counts(sets)
    total = sets.agg(F.count(F.lit(1)).alias("_all"))
    single = counts.where("ProductA = ProductB").join(catalog, F.col("ProductA") == F.col("ProductId"), "left")
    a = single.select("ProductA", F.col("ProductLabel").alias("LabelA"), F.col("n").alias("BasketsA"))
    b = single.select("ProductB", F.col("ProductLabel").alias("LabelB"), F.col("n").alias("BasketsB"))
    together = F.col("BasketsTogether").cast("double")
    return (counts.where("ProductA < ProductB").withColumnRenamed("n", "BasketsTogether")
            .join(a, "ProductA").join(b, "ProductB").crossJoin(F.broadcast(total))
            .select("ProductA", "ProductB", "LabelA", "LabelB", "BasketsTogether", "BasketsA", "BasketsB",
                    (together / F.col("_all")).alias("Support"), (together / F.col("BasketsA")).alias("ConfidenceAB"),
                    (together / F.col("BasketsB")).alias("ConfidenceBA"),
                    (together * F.col("_all") / (F.col("BasketsA").cast("double") * F.col("BasketsB"))).alias("Lift")))
