"""Jobs that write tables: each stage of the sales history and forecast chains.

The chains write into a folder of the caller's. Every stage reads the previous
one's written table, writes its own outputs (replacing earlier ones) and records
a stage marker holding the fingerprint of its inputs. With ``resume=True`` a
chain restarted after a stop skips the stages whose marker matches the current
inputs and continues after the last completed one.

The ``(spark, folder)`` functions at the bottom run a job over the raw exports
in ``folder`` and return its headline table. They share their stages below the
checkpoint root, as ``stages`` describes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import catalog_review, cleaning
from tillcast.operators import demand as dm
from tillcast.operators import forecast as fc
from tillcast.operators import insights as ins
from tillcast.operators import items as it
from tillcast.operators import models as ml
from tillcast.operators import product_reports as pr
from tillcast.operators import resends as rs
from tillcast.operators import sales_reports as sr
from tillcast.plans import forecasting, products, training
from tillcast.plans.items import prepared_catalog
from tillcast.plans.sales import cleaned_sales
from tillcast.plans.stages import (DAILY, ITEMS, MERGED, SALES, Paths, daily_stage, ingest_stage, item_stage, published, resend_stage,
                                   shared_daily, shared_items, shared_merged_sales, shared_sales, validation_stage)
from tillcast.session import new_run_dir
from tillcast.sources import fs
from tillcast.sources.readers import read_resends, read_table, table_path
from tillcast.sources.schemas import SALES_COLUMNS
from tillcast.sources.sinks import write_report_csv, write_table, write_text_report

# Output table names inside a job's output folder.
PRODUCT_REPORTS = ["product_performance", "category_performance", "outlet_category_performance",
                   "monthly_category_performance", "product_outlet_performance",
                   "product_monthly_performance"]
#: Sort keys of the product reports; a minus sorts downwards.
_ORDER = {"product_performance": ["-UnitsSold"], "category_performance": ["-AllocatedRevenue"],
          "outlet_category_performance": ["Outlet", "-AllocatedRevenue"],
          "monthly_category_performance": ["Year", "Month", "-AllocatedRevenue"],
          "product_outlet_performance": ["-AllocatedRevenue"],
          "product_monthly_performance": ["Year", "Month", "-AllocatedRevenue"]}
LARGE_REPORTS = {"product_outlet_performance", "product_monthly_performance"}
EDA_REPORTS = ["executive_kpis", "outlet_sales", "monthly_sales", "weekday_sales", "hourly_sales",
               "time_period_sales", "payment_sales", "loyalty_sales"]
DEDUPLICATED = "sales_deduplicated"
MODELS = "models"
COMPARISON = "forecast_model_comparison"
PREDICTIONS = "forecast_test_predictions"
FORECAST = "future_demand_forecast"
INSIGHTS = ["outlet_forecast_insights", "daily_forecast_insights", "top_product_signals",
            "category_signals"]


def _in_order(report: DataFrame, name: str) -> DataFrame:
    return report.orderBy(*[F.desc(c[1:]) if c[0] == "-" else F.asc(c) for c in _ORDER[name]])


def _csv_copy(spark: SparkSession, paths: Paths, name: str) -> None:
    """CSV copy of a written report table, in the report's order; one file
    unless the report grows with outlets or months times products."""
    report = read_table(spark, paths.table(name))
    if name in _ORDER:
        report = _in_order(report, name)
    write_report_csv(report, paths.report(f"{name}_csv"), one_file=name not in LARGE_REPORTS)


# ------------------------------------------------------------ stage markers
def _marker(paths: Paths, stage: str) -> str:
    return f"{paths.out.rstrip('/')}/_stages/{stage}.done"


def _inputs(spark: SparkSession, paths: Paths) -> str:
    files = fs.fingerprint(spark, [table_path(paths.raw, "receipts"), table_path(paths.raw, "products")])
    return f"rules {cleaning.RULES_VERSION}|{files}"


def _done(spark: SparkSession, paths: Paths, stage: str, snapshot: str) -> bool:
    return fs.read_text(spark, _marker(paths, stage)) == snapshot


def _run_stage(spark: SparkSession, paths: Paths, stage: str, fn, resume: bool,
               snapshot: str | None = None) -> None:
    snapshot = snapshot if snapshot is not None else _inputs(spark, paths)
    if resume and _done(spark, paths, stage, snapshot):
        return
    fn(spark, paths)
    fs.write_text(spark, _marker(paths, stage), snapshot)


# ------------------------------------------------------------------- stages
def checked_ingest_stage(spark: SparkSession, paths: Paths) -> None:
    """Ingest the receipts, then check the written table."""
    ingest_stage(spark, paths)
    validation_stage(spark, paths)


def _item_reports(items: DataFrame) -> dict[str, DataFrame]:
    return {
        "product_performance": pr.product_performance(items),
        "category_performance": pr.category_performance(items),
        "outlet_category_performance": pr.outlet_category_performance(items),
        "monthly_category_performance": pr.monthly_category_performance(items),
        "product_outlet_performance": pr.product_outlet_performance(items),
        "product_monthly_performance": pr.product_monthly_performance(items),
    }


def product_stage(spark: SparkSession, paths: Paths) -> None:
    """Six product reports plus the insight text."""
    items = read_table(spark, paths.table(ITEMS), "item table")
    for name, df in _item_reports(items).items():
        write_table(_in_order(df, name), paths.table(name))
        _csv_copy(spark, paths, name)
    prod = read_table(spark, paths.table("product_performance"))
    cats = read_table(spark, paths.table("category_performance"))
    write_text_report(products.insight_lines(items, prod, cats),
                      paths.report("product_business_insights"))


def eda_stage(spark: SparkSession, paths: Paths) -> None:
    """The eight sales KPI reports."""
    sales = read_table(spark, paths.table(SALES), "sales table")
    reports = {
        "executive_kpis": sr.executive_kpis(sales), "outlet_sales": sr.outlet_sales(sales),
        "monthly_sales": sr.monthly_sales(sales), "weekday_sales": sr.weekday_sales(sales),
        "hourly_sales": sr.hourly_sales(sales), "time_period_sales": sr.time_period_sales(sales),
        "payment_sales": sr.payment_sales(sales), "loyalty_sales": sr.loyalty_sales(sales),
    }
    for name, df in reports.items():
        write_table(df, paths.table(name))
        _csv_copy(spark, paths, name)


def training_stage(spark: SparkSession, paths: Paths,
                   settings: ml.ModelSettings | None = None) -> None:
    """Train, compare, save the models; write comparison, predictions, summary."""
    daily = read_table(spark, paths.table(DAILY), "daily demand table")
    run = training.train(spark, daily.select(*dm.DAILY_COLUMNS, *dm.CALENDAR_COLUMNS,
                                             *dm.lag_columns(), *dm.rolling_columns()),
                         paths.table(MODELS), settings)
    write_table(run.comparison, paths.table(COMPARISON))
    write_table(ml.predictions_wide(run.split.where(F.col("split") == "test"), run.models),
                paths.table(PREDICTIONS))
    for name in (COMPARISON, PREDICTIONS):
        _csv_copy(spark, paths, name)
    write_text_report(training.summary_lines(run), paths.report("forecast_model_summary"))


def forecast_stage(spark: SparkSession, paths: Paths) -> None:
    """Recursive 14-day forecast with the saved best model."""
    daily = read_table(spark, paths.table(DAILY), "daily demand table")
    forecast = training.model_forecast(spark, daily, paths.table(MODELS))
    write_table(forecast.orderBy("Date", "Outlet"), paths.table(FORECAST))
    levels = read_table(spark, paths.table(FORECAST))
    write_report_csv(levels.orderBy("Date", "Outlet"), paths.report(f"{FORECAST}_csv"))
    write_table(fc.outlet_summary(levels), paths.table("forecast_outlet_summary"))
    write_table(fc.daily_totals(levels), paths.table("forecast_daily_totals"))
    write_text_report(forecasting.summary_lines(levels), paths.report("future_demand_forecast_summary"))


def insights_stage(spark: SparkSession, paths: Paths, forecast_table: str = FORECAST) -> None:
    """Outlet, daily, product and category insight tables plus recommendations."""
    levels = read_table(spark, paths.table(forecast_table), "forecast table")
    prod = read_table(spark, paths.table("product_performance"), "product report")
    cats = read_table(spark, paths.table("category_performance"), "category report")
    write_table(ins.outlet_insights(levels), paths.table("outlet_forecast_insights"))
    write_table(ins.daily_insights(levels), paths.table("daily_forecast_insights"))
    write_table(ins.product_signals(prod), paths.table("top_product_signals"))
    write_table(ins.category_signals(cats), paths.table("category_signals"))
    for name in INSIGHTS:
        _csv_copy(spark, paths, name)
    write_text_report(forecasting.recommendation_text(levels, prod, cats),
                      paths.report("business_recommendations"))


def naive_forecast_stage(spark: SparkSession, paths: Paths) -> None:
    """Weekly-naive stand-in forecast with demand levels (no model needed)."""
    daily = read_table(spark, paths.table(DAILY), "daily demand table")
    write_table(fc.demand_levels(forecasting.naive_forecast_from_daily(
        daily.select(*dm.DAILY_COLUMNS))), paths.table("naive_demand_forecast"))


def _with_resends(spark: SparkSession, paths: Paths, snapshot: str, merge: bool = False) -> tuple[Paths, str]:
    """Let later stages read the sales table with re-sent receipts merged in.

    That holds from the first merge on (``merge``). The merged table is written
    anew from the ingested sales whenever receipts or re-sends change, into a
    folder of its own, and the marker names the one to read: earlier results stay
    readable, and a stop in between changes nothing.
    """
    done = (fs.read_text(spark, _marker(paths, "apply_resends")) or "").split("\n")
    if not merge and len(done) < 2:
        return paths, snapshot
    snapshot = f"{snapshot}|{fs.fingerprint(spark, [table_path(paths.raw, 'receipt_resends')])}"
    if done[0] != snapshot:
        done = [snapshot, f"{paths.table(MERGED)}/{uuid.uuid4().hex}"]
        resend_stage(spark, paths, done[1])
        fs.write_text(spark, _marker(paths, "apply_resends"), "\n".join(done))
    return Paths(paths.raw, paths.out, {SALES: done[1]}), snapshot


def apply_resends(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Merge the resends in ``raw`` into the sales table of ``out``; returns the
    merged table. Ingests first when there is no sales table of these exports
    yet. The next run of a chain builds its later stages from the merged sales."""
    paths = Paths(raw, out)
    snapshot = _inputs(spark, paths)
    _run_stage(spark, paths, "ingest_sales", checked_ingest_stage, True, snapshot)
    return read_table(spark, _with_resends(spark, paths, snapshot, merge=True)[0].table(SALES))


# ------------------------------------------------------------------- chains
def _history(spark: SparkSession, raw: str, out: str, resume: bool) -> tuple[Paths, str]:
    paths = Paths(raw, out)
    snapshot = _inputs(spark, paths)
    _run_stage(spark, paths, "ingest_sales", checked_ingest_stage, resume, snapshot)
    paths, snapshot = _with_resends(spark, paths, snapshot)
    _run_stage(spark, paths, "item_sales_build", item_stage, resume, snapshot)
    _run_stage(spark, paths, "product_analysis_run", product_stage, resume, snapshot)
    return paths, snapshot


def run_sales_history(spark: SparkSession, raw: str, out: str, resume: bool = True) -> DataFrame:
    """ingest -> item fact -> product reports; returns product_performance."""
    return read_table(spark, _history(spark, raw, out, resume)[0].table("product_performance"))


def run_forecast_chain(spark: SparkSession, raw: str, out: str, resume: bool = True,
                       settings: ml.ModelSettings | None = None) -> DataFrame:
    """daily demand -> training -> model forecast -> insights; returns the forecast.

    The product and category reports the insights need come from the sales
    history chain, run first (and skipped when already complete)."""
    paths, snap = _history(spark, raw, out, resume)
    stages = [("daily_demand_build", daily_stage),
              ("model_training_run", lambda s, p: training_stage(s, p, settings)),
              ("future_forecast_run", forecast_stage),
              ("business_insights_run", insights_stage)]
    for stage, fn in stages:
        made_from = snap if stage == "daily_demand_build" else f"{snap}|{settings or ml.ModelSettings()}"
        _run_stage(spark, paths, stage, fn, resume, made_from)
    return read_table(spark, paths.table(FORECAST))


# ------------------------------------------------- (spark, folder) queries
def _shared(spark: SparkSession, folder: str, name: str, inputs: list[str], stage, *before: Paths, also: tuple[str, ...] = ()) -> Paths:
    """Run ``stage`` once per snapshot; it finds the tables ``also`` in the stages ``before`` it."""
    known = {table: paths.table(table) for table, paths in zip(also, before)}
    return Paths(folder, published(spark, folder, name, inputs, lambda out: stage(spark, Paths(folder, out, known))), known)


def ingest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the exports, count what is dropped, enrich, write and validate the
    sales table; returns its typed columns (repeated rows kept)."""
    sales = shared_sales(spark, folder)
    _shared(spark, folder, "sales_checks", ["receipts"], validation_stage, sales, also=(SALES,))
    return read_table(spark, sales.table(SALES)).select(*SALES_COLUMNS)


def deduplicated_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales table without exact copies, and the removed copies
    beside it for audit; returns the rows with their number of ``Copies``."""
    def build(spark: SparkSession, paths: Paths) -> None:
        counted = cleaned_sales(spark, folder).groupBy(*SALES_COLUMNS).agg(F.count("*").alias("Copies"))
        write_table(counted, paths.table(DEDUPLICATED))
        again = F.explode(F.sequence(F.lit(2).cast("long"), "Copies"))
        write_table(read_table(spark, paths.table(DEDUPLICATED)).where("Copies > 1").withColumn("Copy", again).drop("Copies"),
                    paths.table("removed_copies"))

    return read_table(spark, _shared(spark, folder, "deduplicated", ["receipts"], build).table(DEDUPLICATED))


def upsert_receipt_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the re-sent receipts into the written sales table, and set failing
    ones aside; returns the merged table."""
    return read_table(spark, shared_merged_sales(spark, folder)).select(*rs.MERGED_COLUMNS)


def revenue_restatement_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the final sales table, without copies and with re-sends merged in,
    and the monthly restatement that explains it; returns the restatement."""
    def build(spark: SparkSession, paths: Paths) -> None:
        sales = deduplicated_sales_build(spark, folder)
        write_table(rs.winners(read_resends(spark, folder)), paths.table("winning_resends"))
        win = read_table(spark, paths.table("winning_resends"))
        write_table(rs.final_sales(sales, win), paths.table("sales_final"))
        write_table(rs.restatement(sales, win), paths.table("revenue_restatement"))

    return read_table(spark, _shared(spark, folder, "restatement", ["receipts", "receipt_resends"], build).table("revenue_restatement"))


def catalog_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and outdated catalog prices, judged by single sales."""
    return catalog_review.price_check(deduplicated_sales_build(spark, folder), prepared_catalog(spark, folder))


def eda_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The eight KPI reports over the sales table; returns executive_kpis."""
    reports = _shared(spark, folder, "eda_reports", ["receipts"], eda_stage, shared_sales(spark, folder), also=(SALES,))
    return read_table(spark, reports.table("executive_kpis"))


def item_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the item fact and side tables; returns the fact's item columns."""
    return read_table(spark, shared_items(spark, folder).table(ITEMS)).select(*it.ITEM_FACT_COLUMNS)


def _product_reports(spark: SparkSession, folder: str) -> Paths:
    return _shared(spark, folder, "product_reports", ["receipts", "products"], product_stage, shared_items(spark, folder), also=(ITEMS,))


def product_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The six product reports and their insight text; returns product_performance."""
    return read_table(spark, _product_reports(spark, folder).table("product_performance"))


def sales_history_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point of the sales history chain: sales, item fact, product reports."""
    return product_analysis_run(spark, folder)


def daily_demand_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily demand table with its checks."""
    return read_table(spark, shared_daily(spark, folder).table(DAILY))


def model_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train and compare the models (shared per input snapshot); writes the
    model comparison, predictions and summary into a fresh folder."""
    run = training.training_run(spark, folder)
    out = new_run_dir(spark, "model_training_run")
    write_table(run.comparison, f"{out}/{COMPARISON}")
    write_table(ml.predictions_wide(run.split.where(F.col("split") == "test"), run.models),
                f"{out}/{PREDICTIONS}")
    write_text_report(training.summary_lines(run), f"{out}/reports/forecast_model_summary")
    return read_table(spark, f"{out}/{COMPARISON}")


def future_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """14-day forecast with the saved best model, written sorted by Date, Outlet."""
    out = new_run_dir(spark, "future_forecast_run")
    write_table(training.stored_forecast(spark, folder).orderBy("Date", "Outlet"), f"{out}/{FORECAST}")
    levels = read_table(spark, f"{out}/{FORECAST}")
    write_text_report(forecasting.summary_lines(levels),
                      f"{out}/reports/future_demand_forecast_summary")
    return levels


def business_insights_run(spark: SparkSession, folder: str) -> DataFrame:
    """Insight tables from the weekly-naive stand-in forecast and the product
    reports; returns the outlet insights."""
    def build(spark: SparkSession, paths: Paths) -> None:
        naive_forecast_stage(spark, paths)
        insights_stage(spark, paths, "naive_demand_forecast")

    reports = _product_reports(spark, folder)
    insights = _shared(spark, folder, "business_insights", ["receipts", "products"], build, shared_daily(spark, folder), reports, reports,
                       also=(DAILY, "product_performance", "category_performance"))
    return read_table(spark, insights.table("outlet_forecast_insights"))


def forecast_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point of the forecast chain: daily demand, models, forecast and the
    insights from it; returns the model forecast."""
    model_training_run(spark, folder)
    forecast = future_forecast_run(spark, folder)

    def build(spark: SparkSession, paths: Paths) -> None:
        write_table(forecast, paths.table(FORECAST))
        insights_stage(spark, paths)

    reports = _product_reports(spark, folder)
    _shared(spark, folder, "model_insights", ["receipts", "products"], build, reports, reports, also=("product_performance", "category_performance"))
    return forecast
