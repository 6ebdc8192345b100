"""Approximate queries checked against exact recomputation."""

import math
import random
import statistics

from pyspark.sql import functions as F

from tillcast.operators import demand as dm
from tillcast.plans import demand
from tillcast.plans.sales import cleaned_sales


def test_approx_daily_orders_within_bounds(spark, small_dir):
    exact = {(r["Date"], r["Outlet"]): r for r in demand.daily_demand(spark, small_dir).collect()}
    approx = demand.approx_daily_orders(spark, small_dir).collect()
    assert len(approx) == len(exact)
    close = 0
    for r in approx:
        e = exact[(r["Date"], r["Outlet"])]
        err = abs(r["ApproxOrders"] - e["Orders"])
        assert err <= 0.15 * e["Orders"] + 1
        close += err <= max(1, 0.05 * e["Orders"])
        assert abs(r["Revenue"] - e["Revenue"]) < 1e-6
    assert close >= 0.95 * len(approx)


def test_orders_of_any_days_from_stored_summaries(spark, small_dir):
    sales = cleaned_sales(spark, small_dir).withColumn("Date", F.to_date("DateTime"))
    summaries = demand.order_summaries(spark, small_dir)
    for first, last in (("2024-03-05", "2024-03-20"), ("2024-01-01", "2025-12-31")):
        inside = F.col("Date").between(first, last)
        found = dm.orders_of(summaries.where(inside)).first()
        exact = sales.where(inside).agg(F.count_distinct("ReceiptNumber"), F.sum("TotalAmount").cast("double")).first()
        assert abs(found.ApproxOrders - exact[0]) <= 0.05 * exact[0] + 1 and found.Revenue == exact[1]


def test_period_orders_within_bounds(spark, small_dir):
    sales = cleaned_sales(spark, small_dir)
    rows = {(r.PeriodType, r.PeriodStart, r.Outlet): r for r in demand.approx_period_orders(spark, small_dir).collect()}
    exact = {}
    for r in sales.select("Outlet", "ReceiptNumber", F.to_date("DateTime").alias("d")).collect():
        for outlet in {r.Outlet, None}:
            for key in (("month", r.d.replace(day=1)), ("quarter", r.d.replace(month=(r.d.month - 1) // 3 * 3 + 1, day=1)), ("year", r.d.replace(month=1, day=1)), ("all", None)):
                exact.setdefault((*key, outlet), set()).add(r.ReceiptNumber)
    first = sales.agg(F.min(F.to_date("DateTime"))).first()[0]
    exact = {(kind, start or first, outlet): len(numbers - {None}) for (kind, start, outlet), numbers in exact.items()}
    assert rows.keys() == exact.keys()
    misses = [abs(rows[k].ApproxOrders - n) / max(1, 0.05 * n) for k, n in exact.items()]
    assert max(misses) <= 3 and sum(m <= 1 for m in misses) >= 0.95 * len(misses)
