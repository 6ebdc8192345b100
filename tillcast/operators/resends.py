"""Merging receipts re-sent by the tills into the cleaned sales table.

A receipt's identity is (Outlet, ReceiptNumber, sale date). The latest
valid re-send of an identity replaces every sales row of that identity;
identities not yet in the sales table are added. Re-sends are ~4% of the
receipts, so the merge is one anti join (sort-merge at scale, broadcast when
AQE sees a small side) plus a union; no full-table rewrite logic on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.text import clean_text
from tillcast.operators.cleaning import type_receipts
from tillcast.sources.schemas import SALES_COLUMNS

IDENTITY = ["Outlet", "ReceiptNumber", "SaleDate"]
COMPARED = ["Items", "PaymentMethod", "NetSales", "Tax", "TotalAmount", "TotalItem",
            "UseLoyaltyCard"]
MERGED_COLUMNS = SALES_COLUMNS + ["ResentAt"]


def typed_resends(raw_resends: DataFrame) -> DataFrame:
    """Resends typed by the ingest rules, with ``reject_reason`` (NULL = valid);
    a valid row without an outlet is rejected as ``missing_outlet``."""
    typed = type_receipts(raw_resends)
    reason = F.coalesce(F.col("reject_reason"),
                        F.when(F.col("Outlet").isNull(), F.lit("missing_outlet")))
    return typed.withColumn("reject_reason", reason)


def quarantined(raw_resends: DataFrame) -> DataFrame:
    """Resend rows that fail cleaning, with the rule that failed."""
    return typed_resends(raw_resends).where(F.col("reject_reason").isNotNull())


def _epoch():
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def winners(raw_resends: DataFrame) -> DataFrame:
    """One row per identity: latest ResentAt, then larger TotalAmount, larger
    NetSales, Items ascending (NULL last).

    The choice is a ``min`` over a struct whose leading fields encode that
    order, so it aggregates partially on the map side: an identity re-sent
    very many times is reduced before the shuffle instead of being sorted in
    one task.
    """
    valid = (typed_resends(raw_resends).where(F.col("reject_reason").isNull())
             .withColumn("SaleDate", F.to_date("DateTime")))
    payload = [c for c in MERGED_COLUMNS if c not in ("Outlet", "ReceiptNumber")]
    order = F.struct(
        F.coalesce(-F.timestamp_diff("MICROSECOND", _epoch(), F.col("ResentAt")),
                   F.lit(None).cast("bigint")).alias("k1"),
        F.isnull("TotalAmount").alias("k2"), (-F.col("TotalAmount")).alias("k3"),
        F.isnull("NetSales").alias("k4"), (-F.col("NetSales")).alias("k5"),
        F.isnull("Items").alias("k6"), F.col("Items").alias("k7"),
        *[F.col(c).alias(f"p_{c}") for c in payload])
    best = valid.groupBy(*IDENTITY).agg(F.min(order).alias("_w"))
    return best.select("Outlet", "ReceiptNumber", *[F.col(f"_w.p_{c}").alias(c) for c in payload],
                       "SaleDate").select(*MERGED_COLUMNS, "SaleDate")


def _with_identity(sales: DataFrame) -> DataFrame:
    if "ResentAt" not in sales.columns:
        sales = sales.withColumn("ResentAt", F.lit(None).cast("timestamp_ntz"))
    return sales.select(*MERGED_COLUMNS).withColumn("SaleDate", F.to_date("DateTime"))


def _by_identity(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the receipt's identity; NULL receipt numbers are equal."""
    own = {c: f"_i_{c}" for c in IDENTITY}
    same = [F.col(c).eqNullSafe(F.col(i)) for c, i in own.items()]
    return left.join(right.withColumnsRenamed(own), same, how).drop(*own.values())


def upsert(sales: DataFrame, raw_resends: DataFrame) -> DataFrame:
    """Sales rows without a winning resend, unchanged, plus one row per winner.

    ``raw_resends`` must hold all re-sends so far: one that was merged earlier is
    not compared with them. Re-applying the same resends to the result gives the
    same table."""
    win = winners(raw_resends)
    kept = _by_identity(_with_identity(sales), win.select(*IDENTITY), "left_anti")
    return kept.select(*MERGED_COLUMNS).unionByName(win.select(*MERGED_COLUMNS))


def changes(sales: DataFrame, raw_resends: DataFrame) -> DataFrame:
    """Per winning resend: insert / same / update and old vs new TotalAmount."""
    win = winners(raw_resends)
    w = win.select(*IDENTITY, *[F.col(c).alias(f"_w_{c}") for c in COMPARED])
    old = _by_identity(_with_identity(sales), w, "inner")
    differs = None
    for c in COMPARED:
        d = ~F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        differs = d if differs is None else differs | d
    per_identity = old.groupBy(*IDENTITY).agg(
        F.sum("TotalAmount").alias("old_total_amount"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(differs).alias("_diff"))
    out = _by_identity(win, per_identity, "left")
    change = (F.when(F.col("_rows").isNull(), F.lit("insert"))
              .when(F.col("_diff") == 0, F.lit("same")).otherwise(F.lit("update")))
    return out.select("Outlet", "ReceiptNumber", "SaleDate", "ResentAt",
                      change.alias("change_type"), "old_total_amount",
                      F.col("TotalAmount").alias("new_total_amount"))


# ------------------------------------------------------------- final figures
def _marked(deduplicated: DataFrame, win: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated rows and winners, each with ``_met``: whether the other side has the receipt."""
    sales = deduplicated.withColumn("SaleDate", F.to_date("DateTime"))
    met = F.coalesce("_met", F.lit(False))
    known = sales.select(*IDENTITY).distinct().withColumn("_met", F.lit(True))
    return (_by_identity(sales, win.select(*IDENTITY).withColumn("_met", F.lit(True)), "left").withColumn("_met", met),
            _by_identity(win, known, "left").withColumn("_met", met))


def final_sales(deduplicated: DataFrame, win: DataFrame) -> DataFrame:
    """Sales without exact copies, in which each winning re-send replaces its receipt."""
    sales, _ = _marked(deduplicated, win)
    return sales.where(~F.col("_met")).withColumn("ResentAt", F.lit(None).cast("timestamp_ntz")).select(*MERGED_COLUMNS).unionByName(
        win.select(*MERGED_COLUMNS))


def restatement(deduplicated: DataFrame, win: DataFrame) -> DataFrame:
    """Revenue per outlet and month as first reported, what removing copies and
    merging re-sends changed, and the final figure."""
    sales, sent = _marked(deduplicated, win)
    amount, copies, met = F.col("TotalAmount"), F.col("Copies"), F.col("_met")
    parts = {"ReportedRevenue": (amount * copies, None), "CopiesRevenue": (amount * (copies - 1), None),
             "CorrectedChange": (F.when(met, -amount), F.when(met, amount)), "AddedRevenue": (None, F.when(~met, amount))}
    month = ["Outlet", F.year("DateTime").alias("Year"), F.month("DateTime").alias("Month")]
    own, theirs = ([F.coalesce(F.lit(None) if p[side] is None else p[side], F.lit(0)).cast("decimal(28,2)").alias(name) for name, p in parts.items()] for side in (0, 1))
    sums = (sales.select(*month, *own).unionByName(sent.select(*month, *theirs)).where(F.col("Outlet").isNotNull())
            .groupBy("Outlet", "Year", "Month").agg(*[F.sum(name).cast("decimal(28,2)").alias(name) for name in parts]))
    final = F.col("ReportedRevenue") - F.col("CopiesRevenue") + F.col("CorrectedChange") + F.col("AddedRevenue")
    return sums.withColumn("FinalRevenue", final.cast("decimal(28,2)"))


def lateness(merged: DataFrame, arrivals: DataFrame, raw_resends: DataFrame) -> DataFrame:
    """How many days after the sale each outlet's receipts came in.

    A receipt arrived with its first copy, logged or re-sent. ``ArrivedPercent``
    says how complete a day's figures are so many days later; receipts without a
    known arrival have a row of their own.
    """
    receipt = ["Outlet", "ReceiptNumber", "SaleDate"]
    named = F.col("Outlet").isNotNull() & F.col("ReceiptNumber").isNotNull() & F.col("SaleDate").isNotNull()
    day = F.when(F.length("Date") == 10, F.to_date(F.try_to_timestamp("Date", F.lit("yyyy-MM-dd"))))
    logged = (arrivals.select(*[clean_text(c).alias(c) for c in ("Outlet", "ReceiptNumber", "Date")], F.col("ReceivedAt").alias("at"))
              .select("Outlet", "ReceiptNumber", day.alias("SaleDate"), "at"))
    sent = (typed_resends(raw_resends).where(F.col("reject_reason").isNull())
            .select("Outlet", "ReceiptNumber", F.to_date("DateTime").alias("SaleDate"), F.col("ResentAt").alias("at")))
    first = logged.unionByName(sent).where(named).groupBy(*receipt).agg(F.min("at").alias("at"))
    receipts = (merged.withColumn("SaleDate", F.to_date("DateTime")).where(named).groupBy(*receipt).agg(F.sum("TotalAmount").alias("amount")))
    counts = (receipts.join(first, receipt, "left").groupBy("Outlet", F.datediff(F.to_date("at"), "SaleDate").alias("DaysLate"))
              .agg(F.count(F.lit(1)).alias("Receipts"), F.sum("amount").cast("double").alias("Revenue")))
    known = F.when(F.col("DaysLate").isNotNull(), F.col("Receipts"))
    so_far = F.sum(known).over(Window.partitionBy("Outlet").orderBy("DaysLate"))
    return counts.withColumn("ArrivedPercent", F.when(F.col("DaysLate").isNotNull(), so_far * 100.0 / F.sum(known).over(Window.partitionBy("Outlet"))))
