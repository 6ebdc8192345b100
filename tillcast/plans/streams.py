"""Streaming queries run to completion over the exports in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import new_run_dir
from tillcast.streaming import daily, ingest


def stream_ingest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the receipt exports of ``folder`` as a stream; returns the sales
    table the stream wrote."""
    out = new_run_dir(spark, "stream_ingest_sales")
    ingest.start_ingest(spark, folder, out, pattern="receipts*.parquet").awaitTermination()
    return ingest.ingested_sales(spark, out)


def stream_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily demand table from the receipt stream of ``folder``."""
    out = new_run_dir(spark, "stream_daily_demand")
    daily.start_daily(spark, folder, out, pattern="receipts*.parquet").awaitTermination()
    return daily.current_daily(spark, out).select(*daily.DAILY_COLUMNS)
