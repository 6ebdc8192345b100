"""Continuous receipt ingest.

Exports landing in a folder are read as a file stream with the fixed raw
schema. Each micro-batch is cleaned with the batch rules and written to its
own ``batch_id=N`` folder with overwrite, together with that batch's reject
counts: a batch replayed after a stop rewrites exactly the same files, so the
sales table receives every batch once. Progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.cleaning import REJECT_RULES, type_receipts
from tillcast.sources.schemas import RAW_RECEIPTS, SALES, SALES_COLUMNS


def receipt_stream(spark: SparkSession, landing: str, pattern: str = "receipts*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Exports in ``landing`` whose name fits ``pattern``: single files or
    folders of part files."""
    reader = spark.readStream.schema(RAW_RECEIPTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing.rstrip('/')}/{pattern}")


def write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Clean one micro-batch; write its rows and reject counts idempotently."""
    typed = type_receipts(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (typed.where(F.col("reject_reason").isNull()).select(*SALES_COLUMNS)
         .write.mode("overwrite").parquet(f"{out}/sales/batch_id={batch_id}"))
        counts = typed.agg(*[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_RULES])
        (counts.unpivot([], REJECT_RULES, "reason", "rows").coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}"))
    finally:
        typed.unpersist()


def start_ingest(spark: SparkSession, landing: str, out: str, pattern: str = "receipts*.parquet",
                 files_per_batch: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    stream = receipt_stream(spark, landing, pattern, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(lambda df, bid: write_batch(df, bid, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def ingested_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sales table written by the stream (all batches so far)."""
    schema = T.StructType(SALES.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out}/sales").select(*SALES_COLUMNS)


def reject_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per-rule reject counts summed over all batches."""
    return (spark.read.schema("reason string, rows long, batch_id long").parquet(f"{out}/rejects")
            .groupBy("reason").agg(F.sum("rows").alias("rows")))
