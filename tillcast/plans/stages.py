"""The first stages of every chain, and where their tables lie.

A stage over the exports in a folder runs once per snapshot of its inputs and
is shared by all queries and jobs: it fills a folder of its own below
``spark.checkpoint.dir``, and only then a small file names that folder. So a
stopped stage leaves nothing half done, sessions never overwrite what another
reads, and results of earlier snapshots stay readable.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import cleaning
from tillcast.operators import demand as dm
from tillcast.operators import items as it
from tillcast.operators import resends as rs
from tillcast.operators.catalog import prepare_catalog
from tillcast.session import checkpoint_root
from tillcast.sources import fs
from tillcast.sources.readers import read_products, read_receipts, read_resends, read_table, table_path
from tillcast.sources.schemas import SALES_COLUMNS
from tillcast.sources.sinks import write_table

SALES = "sales_processed"
REJECTS = "clean_reject_counts"
PARSED = "parsed_items"
ITEMS = "item_sales"
UNMATCHED = "unmatched_items"
MISMATCHES = "item_count_mismatches"
RECONCILIATION = "revenue_reconciliation"
DAILY = "daily_demand_forecasting"
MERGED = "sales_merged"

#: Calendar columns of item rows, the same as those of their sales row.
ITEM_TIME_COLUMNS = ["Year", "Month", "Quarter", "Day", "DayOfWeek", "WeekOfYear", "WeekOfMonth",
                     "IsWeekend", "Hour", "Minute", "MonthName", "DayName", "TimePeriod"]


@dataclass
class Paths:
    """Where a stage reads its raw exports and writes its tables; ``known``
    names tables of earlier stages that lie elsewhere."""
    raw: str
    out: str
    known: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> str:
        return self.known.get(name) or f"{self.out.rstrip('/')}/{name}"

    def report(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/reports/{name}"


def published(spark: SparkSession, folder: str, name: str, inputs: list[str], fill: Callable[[str], object]) -> str:
    """The folder that ``fill`` wrote for this snapshot of ``inputs``; filled on first use.

    Its key covers the exports' files and the version of the rules."""
    snap = fs.fingerprint(spark, [table_path(folder, i) for i in inputs])
    digest = hashlib.sha1(f"{cleaning.RULES_VERSION}|{folder}|{snap}".encode()).hexdigest()[:20]
    base = f"{checkpoint_root(spark)}/tillcast/{name}"
    path = fs.read_text(spark, f"{base}/{digest}.table")
    if path is None:
        path = f"{base}/{uuid.uuid4().hex}"
        fill(path)
        fs.write_text(spark, f"{base}/{digest}.table", path)
    return path


# ------------------------------------------------------------------- stages
def ingest_stage(spark: SparkSession, paths: Paths) -> None:
    """Clean the raw receipts in one pass: write the enriched sales table, and
    how many rows each rule removed."""
    rejects = Observation("rejects")
    typed = cleaning.type_receipts(read_receipts(spark, paths.raw)).observe(
        rejects, *[F.count_if(F.col("reject_reason") == r).alias(r) for r in cleaning.REJECT_RULES])
    kept = typed.where(F.col("reject_reason").isNull()).select(*SALES_COLUMNS)
    write_table(cleaning.enrich_sales(kept), paths.table(SALES))
    counts = [(reason, rejects.get[reason]) for reason in cleaning.REJECT_RULES]
    write_table(spark.createDataFrame(counts, "reason string, rows long").coalesce(1), paths.table(REJECTS))


def validation_stage(spark: SparkSession, paths: Paths) -> None:
    """Check the written sales table for missing cells and repeated rows."""
    write_table(cleaning.validate_sales(read_table(spark, paths.table(SALES), "sales table")), paths.table("validate_sales"))


def parse_stage(spark: SparkSession, paths: Paths) -> None:
    """Parse and match all item lists; only unmatched items keep the whole list they stood in."""
    sales = read_table(spark, paths.table(SALES), "sales table").select(*SALES_COLUMNS)
    parsed = it.parse_and_match(sales, prepare_catalog(read_products(spark, paths.raw)))
    write_table(parsed.withColumn("Items", F.when(F.col("product").isNull(), F.col("Items"))), paths.table(PARSED))


def item_stage(spark: SparkSession, paths: Paths) -> None:
    """Write the item fact and side tables from item lists that are parsed once."""
    if PARSED not in paths.known:
        parse_stage(spark, paths)
    sales = read_table(spark, paths.table(SALES), "sales table")
    parsed = read_table(spark, paths.table(PARSED))
    # calendar columns follow from DateTime, so they are added after the shuffle by receipt
    write_table(cleaning.add_time_features(it.item_fact(parsed)).select(*it.ITEM_FACT_COLUMNS, *ITEM_TIME_COLUMNS), paths.table(ITEMS))
    write_table(it.unmatched_items(parsed), paths.table(UNMATCHED))
    write_table(it.item_count_mismatches(sales), paths.table(MISMATCHES))
    write_table(it.revenue_reconciliation(
        sales, read_table(spark, paths.table(ITEMS)), read_table(spark, paths.table(UNMATCHED)),
        read_table(spark, paths.table(MISMATCHES))), paths.table(RECONCILIATION))


def daily_stage(spark: SparkSession, paths: Paths) -> None:
    """Daily demand table plus its continuity and quality checks."""
    sales = read_table(spark, paths.table(SALES), "sales table")
    write_table(dm.build_daily_table(sales), paths.table(DAILY))
    daily = read_table(spark, paths.table(DAILY))
    write_table(dm.missing_dates(daily), paths.table("missing_dates"))
    write_table(dm.dataset_checks(daily), paths.table("daily_dataset_checks"))
    write_table(dm.outlet_date_coverage(daily), paths.table("outlet_date_coverage"))


def resend_stage(spark: SparkSession, paths: Paths, merged: str) -> None:
    """Merge all re-sent receipts into the ingested sales and write the result to
    ``merged``; those that fail cleaning are set aside with the rule they failed."""
    raw = read_resends(spark, paths.raw)
    write_table(rs.quarantined(raw), paths.table("resend_quarantine"))
    sales = read_table(spark, paths.table(SALES), "sales table").select(*SALES_COLUMNS)
    write_table(cleaning.enrich_sales(rs.upsert(sales, raw)), merged)


# ------------------------------------------------- shared by all queries
def shared_sales(spark: SparkSession, folder: str) -> Paths:
    """The sales table of the exports in ``folder``."""
    return Paths(folder, published(spark, folder, "sales", ["receipts"], lambda out: ingest_stage(spark, Paths(folder, out))))


def shared_parsed(spark: SparkSession, folder: str) -> Paths:
    """The parsed and matched items, beside the sales table."""
    known = {SALES: shared_sales(spark, folder).table(SALES)}
    return Paths(folder, published(spark, folder, "parsed", ["receipts", "products"], lambda out: parse_stage(spark, Paths(folder, out, known))), known)


def shared_items(spark: SparkSession, folder: str) -> Paths:
    """The item fact and side tables, beside the parsed items and the sales table."""
    parsed = shared_parsed(spark, folder)
    known = {name: parsed.table(name) for name in (SALES, PARSED)}
    return Paths(folder, published(spark, folder, "items", ["receipts", "products"], lambda out: item_stage(spark, Paths(folder, out, known))), known)


def shared_daily(spark: SparkSession, folder: str) -> Paths:
    """The daily demand table with its checks."""
    known = {SALES: shared_sales(spark, folder).table(SALES)}
    return Paths(folder, published(spark, folder, "daily", ["receipts"], lambda out: daily_stage(spark, Paths(folder, out, known))), known)


def shared_merged_sales(spark: SparkSession, folder: str) -> str:
    """Where the sales table lies with all re-sent receipts merged in."""
    known = {SALES: shared_sales(spark, folder).table(SALES)}
    return published(spark, folder, "merged_sales", ["receipts", "receipt_resends"],
                     lambda out: resend_stage(spark, Paths(folder, out, known), f"{out}/{MERGED}")) + f"/{MERGED}"
