"""Readers that enforce a fixed schema and fail with the missing path."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.sources import schemas


class MissingInputError(FileNotFoundError):
    """An input table or model folder does not exist."""


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of an exported table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_parquet(spark: SparkSession, path: str, what: str = "input") -> DataFrame:
    """Read a parquet table, turning a missing path into a clear error."""
    return read_any(spark, path, what, "parquet")


def read_any(spark: SparkSession, path: str, what: str = "input", fmt: str = "parquet") -> DataFrame:
    """Read ``path`` as parquet or as CSV with a header row.

    CSV exports are read without type inference (every column is text, which
    is what the raw schemas expect) and with quoted fields, so item lists
    containing commas stay one value. Values hold no line breaks, so large files
    are read by many tasks.
    """
    try:
        if fmt == "csv":
            return (spark.read.option("header", True).option("inferSchema", False)
                    .option("escape", '"').csv(path))
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"{what} not found: {path}") from exc
        raise


def enforce_schema(df: DataFrame, schema: T.StructType, path: str = "") -> DataFrame:
    """Strip column names, then project and cast to ``schema``.

    Column names in exports sometimes carry stray blanks; the expected names
    are matched after stripping. A missing column is an error, extra columns
    are dropped (pruned from the scan by Catalyst).
    """
    stripped = {c.strip(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name not in stripped]
    if missing:
        raise ValueError(f"{path or 'input'} lacks columns {missing}")
    return df.select([
        F.col(f"`{stripped[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_raw(spark: SparkSession, path: str, schema: T.StructType, what: str,
             fmt: str = "parquet") -> DataFrame:
    return enforce_schema(read_any(spark, path, what, fmt), schema, path)


def read_receipts(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Raw receipt export: eleven text columns."""
    return read_raw(spark, table_path(folder, "receipts", fmt), schemas.RAW_RECEIPTS,
                    "receipts table", fmt)


def read_products(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Raw product catalog."""
    return read_raw(spark, table_path(folder, "products", fmt), schemas.RAW_PRODUCTS,
                    "products table", fmt)


def read_resends(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Receipts re-sent later by the tills, with their ``ResentAt`` time."""
    return read_raw(spark, table_path(folder, "receipt_resends", fmt), schemas.RAW_RESENDS,
                    "receipt_resends table", fmt)


def read_arrivals(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """When each copy of a receipt came in."""
    return read_raw(spark, table_path(folder, "receipt_arrivals", fmt), schemas.RAW_ARRIVALS,
                    "receipt_arrivals table", fmt)


def read_table(spark: SparkSession, path: str, what: str = "table") -> DataFrame:
    """Read a table written by one of the jobs (a parquet folder)."""
    return read_parquet(spark, path, what)
