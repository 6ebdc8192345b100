"""Reports over a few made-up rows, with expected values worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillcast.operators import demand, product_reports, resends, sales_reports
from tillcast.plans import jobs, streams
from tillcast.plans.sales import cleaned_sales
from tillcast.sources.schemas import RAW_RESENDS, SALES


def _sales(spark, rows):
    """Sales rows from (outlet, receipt, day, method, amount)."""
    full = []
    for outlet, receipt, day, method, amount in rows:
        row = dict.fromkeys(SALES.fieldNames()) | {"Outlet": outlet, "ReceiptNumber": receipt, "PaymentMethod": method, "TotalItem": 1}
        full.append(row | {"DateTime": dt.datetime.fromisoformat(f"{day}T10:00:00"), "TotalAmount": Decimal(amount)})
    return spark.createDataFrame([tuple(r[f] for f in SALES.fieldNames()) for r in full], SALES)


def test_payment_methods_count_together_however_typed(spark):
    sales = _sales(spark, [("A", "1", "2024-01-01", "Cash", 60), ("A", "1", "2024-01-01", "\u00a0cash\t", 20), ("A", "2", "2024-01-01", "Card", 20),
                           ("A", "3", "2024-01-01", " None ", 99), ("A", "4", "2024-01-01", None, 99)])
    rows = sales_reports.payment_method_normalised(sales).orderBy("PaymentMethod").collect()
    assert [tuple(r) for r in rows] == [("card", 20.0, 1, 20.0, 50.0), ("cash", 80.0, 1, 80.0, 50.0)]


def test_like_for_like_leaves_out_new_outlets(spark):
    sales = _sales(spark, [("A", "1", "2024-03-01", "x", 100), ("A", "2", "2025-03-09", "x", 150), ("new", "3", "2025-03-09", "x", 900), ("A", "4", "2025-04-01", "x", 5)])
    assert [tuple(r) for r in sales_reports.like_for_like_sales(sales).collect()] == [(2025, 3, 1, 150.0, 100.0, 50.0)]


def test_days_without_sales_become_zeros(spark):
    sales = _sales(spark, [("A", str(i), "2024-05-01", "x", 10) for i in range(4)] + [("A", "9", "2024-05-03", "x", 10), ("B", "8", "2024-05-02", "x", 10)])
    rows = {(r.Outlet, r.Date.day): r for r in demand.densified(demand.daily_demand(sales)).collect()}
    assert sorted(rows) == [("A", 1), ("A", 2), ("A", 3), ("B", 2), ("B", 3)]
    last = rows["A", 3]
    assert (rows["A", 2].Orders, last.Orders_Lag_1, last.Orders_RollingMean_7, rows["B", 2].Orders_RollingMean_7) == (0, 0, 2.0, None)


def test_weekday_profile_counts_observed_days(spark):
    sales = _sales(spark, [("A", f"{day}-{i}", day, "x", 10) for day, n in (("2024-01-01", 10), ("2024-01-15", 20)) for i in range(n)])
    rows = demand.weekday_profile(demand.daily_demand(sales)).orderBy("DayOrder").collect()
    assert tuple(rows[0]) == ("A", 0, "Monday", 2, 15.0, 150.0) and tuple(rows[6]) == ("A", 6, "Sunday", 0, None, None) and len(rows) == 7


@pytest.mark.parametrize("prices,expected", [([5.0, 5.0, 5.0], None), ([1.0, 2.0, 3.0], 1.0)])
def test_correlation_without_variance_is_null(spark, prices, expected):
    products = spark.createDataFrame([(p, 10 * (i + 1)) for i, p in enumerate(prices)], "AveragePrice double, UnitsSold long")
    found = product_reports.price_units_correlation(products).first()["correlation"]
    assert found == (None if expected is None else pytest.approx(expected))


def test_resend_without_receipt_number_replaces_once(spark):
    sales = _sales(spark, [("A", None, "2024-01-01", "Cash", 50)])
    raw = {f: None for f in RAW_RESENDS.fieldNames()} | {"Outlet": "A", "Date": "2024-01-01", "Time": "10:00:00", "ReceiptNumber": "nan", "NetSales": "40",
           "TotalAmount": "44", "TotalItem": "1", "UseLoyaltyCard": "0", "Items": "Tea", "PaymentMethod": "Cash", "ResentAt": dt.datetime(2024, 2, 1)}
    sent = spark.createDataFrame([tuple(raw[f] for f in RAW_RESENDS.fieldNames())], RAW_RESENDS)
    once = resends.upsert(sales, sent)
    assert [r["TotalAmount"] for r in once.collect()] == [Decimal(44)] == [r["TotalAmount"] for r in resends.upsert(once, sent).collect()]
    assert [(r.change_type, r.old_total_amount, r.new_total_amount) for r in resends.changes(sales, sent).collect()] == [("update", 50, 44)]


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "receipts.parquet"))
    os.makedirs(tmp_path / "receipts.parquet")
    for i in range(3):
        pq.write_table(table.slice(i * 1500, 1500), tmp_path / "receipts.parquet" / f"part-{i}.parquet")
    expected = cleaned_sales(spark, small_dir)
    found = streams.stream_ingest_sales(spark, str(tmp_path))
    assert table.num_rows <= 4500 and found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    assert streams.stream_daily_demand(spark, str(tmp_path)).exceptAll(demand.daily_demand(expected)).isEmpty()


def test_reports_follow_merged_resends(spark, small_dir, tmp_path):
    before = jobs.run_sales_history(spark, small_dir, str(tmp_path / "out")).agg(F.sum("AllocatedRevenue")).first()[0]
    jobs.apply_resends(spark, small_dir, str(tmp_path / "out"))
    after = jobs.run_sales_history(spark, small_dir, str(tmp_path / "out")).agg(F.sum("AllocatedRevenue")).first()[0]
    assert before != after


def test_removed_copies_are_kept_for_audit(spark, small_dir):
    rows = jobs.deduplicated_sales_build(spark, small_dir)
    assert rows.agg(F.sum("Copies")).first()[0] == cleaned_sales(spark, small_dir).count() > rows.count()


def _winner(spark, *rows):
    """Winning re-sends from (outlet, receipt, day, amount)."""
    sent = _sales(spark, [(outlet, receipt, day, "Cash", amount) for outlet, receipt, day, amount in rows])
    return sent.withColumns({"ResentAt": F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"), "SaleDate": F.to_date("DateTime")})


def test_restatement_explains_the_final_revenue(spark):
    # receipt 1 was exported twice and corrected from 100 to 90, receipt 3 came only as a re-send
    sales = _sales(spark, [("A", "1", "2024-01-05", "Cash", 100), ("A", "2", "2024-01-06", "Cash", 7), (None, "9", "2024-01-06", "Cash", 1)])
    known = sales.withColumn("Copies", F.when(F.col("ReceiptNumber") == "1", 2).otherwise(1).cast("long"))
    win = _winner(spark, ("A", "1", "2024-01-05", 90), ("A", "3", "2024-02-01", 5))
    found = sorted(tuple(map(str, r)) for r in resends.restatement(known, win).collect())
    assert found == [("A", "2024", "1", "207.00", "100.00", "-10.00", "0.00", "97.00"), ("A", "2024", "2", "0.00", "0.00", "0.00", "5.00", "5.00")]
    assert sorted(int(r.TotalAmount) for r in resends.final_sales(known, win).collect()) == [1, 5, 7, 90]
