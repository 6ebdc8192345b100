"""Writers for tables and text reports.

Every write replaces the earlier output of the same table, so a rerun of a
job leaves the same files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet, replacing the table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report_csv(df: DataFrame, path: str, one_file: bool = True) -> str:
    """Write a report table as CSV with a header.

    One file suits reports whose size is bounded by the number of products,
    categories, outlets or days; larger ones keep a file per task.
    """
    (df.coalesce(1) if one_file else df).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_text_report(lines: DataFrame, path: str) -> str:
    """Write report lines ``(section, seq, line)`` as one ordered text file.

    Report texts hold a bounded number of lines (a few per outlet, day or
    category), so one file written by one task is fine.
    """
    (lines.coalesce(1).sortWithinPartitions("section", "seq")
     .select(F.col("line").alias("value")).write.mode("overwrite").text(path))
    return path
