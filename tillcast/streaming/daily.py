"""Daily demand kept current while receipts stream in.

Each micro-batch is cleaned and reduced to partial sums per (Date, Outlet,
ReceiptNumber), written under ``partials/batch_id=N/Month=m`` (overwrite:
replay-safe). Every month the batch touches, by late receipts too, is then
rebuilt from all its partials and replaces that month of the daily table. The
table itself is never read, so a stop while a month is replaced loses nothing:
the replayed batch rebuilds it. A receipt number seen in several batches counts
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.cleaning import clean_sales
from tillcast.session import ensure_checkpoint_dir
from tillcast.streaming.ingest import receipt_stream

#: Tasks that share the receipts of one month.
MONTH_SLICES = 32

PARTIAL_SCHEMA = ("Date date, Outlet string, ReceiptNumber string, rows long, ItemsSold long, "
                  "Revenue decimal(28,2), NetRevenue decimal(28,2), Tax decimal(28,2), "
                  "batch_id long, Month string")


def receipt_partials(batch: DataFrame) -> DataFrame:
    """Receipt-level partial sums of one batch."""
    sales = clean_sales(batch).where(F.col("Outlet").isNotNull())
    return sales.groupBy(F.to_date("DateTime").alias("Date"), "Outlet", "ReceiptNumber").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("TotalItem").alias("ItemsSold"), F.sum("TotalAmount").alias("Revenue"),
        F.sum("NetSales").alias("NetRevenue"), F.sum("Tax").alias("Tax"))


def daily_from_partials(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("Date", "Outlet").agg(
        F.count_distinct("ReceiptNumber").alias("Orders"),
        F.coalesce(F.sum("ItemsSold"), F.lit(0)).cast("bigint").alias("ItemsSold"),
        F.coalesce(F.sum("Revenue"), F.lit(0)).cast("double").alias("Revenue"),
        F.coalesce(F.sum("NetRevenue"), F.lit(0)).cast("double").alias("NetRevenue"),
        F.coalesce(F.sum("Tax"), F.lit(0)).cast("double").alias("Tax"))
    return g.withColumn("AOV", F.when(F.col("Orders") > 0, F.col("Revenue") / F.col("Orders"))
                        .otherwise(F.lit(0.0)))


def update_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store the batch's partial sums and rebuild the months it touches."""
    spark = batch.sparkSession
    slice_ = F.pmod(F.xxhash64("ReceiptNumber"), F.lit(MONTH_SLICES))
    (receipt_partials(batch).withColumn("Month", F.date_format("Date", "yyyy-MM")).repartition("Month", slice_)
     .write.mode("overwrite").partitionBy("Month").parquet(f"{out}/partials/batch_id={batch_id}"))
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{out}/partials")
    # months are bounded by the calendar
    months = [r["Month"] for r in partials.where(F.col("batch_id") == batch_id).select("Month").distinct().collect()]
    if months:
        (daily_from_partials(partials.where(F.col("Month").isin(months)))
         .withColumn("Month", F.date_format("Date", "yyyy-MM")).repartition("Month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Month").parquet(f"{out}/daily"))


def start_daily(spark: SparkSession, landing: str, out: str, pattern: str = "receipts*.parquet",
                files_per_batch: int | None = None, available_now: bool = True):
    ensure_checkpoint_dir(spark)
    stream = receipt_stream(spark, landing, pattern, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(lambda df, bid: update_batch(df, bid, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


DAILY_COLUMNS = ["Date", "Outlet", "Orders", "ItemsSold", "Revenue", "NetRevenue", "Tax", "AOV"]


def current_daily(spark: SparkSession, out: str) -> DataFrame:
    """The daily table as written so far (with its Month partition column)."""
    schema = ("Date date, Outlet string, Orders long, ItemsSold long, Revenue double, "
              "NetRevenue double, Tax double, AOV double, Month string")
    return spark.read.schema(schema).parquet(f"{out}/daily")
