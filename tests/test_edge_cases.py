"""Operator behaviour on small hand-built rows (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.operators import catalog as cat
from tillcast.operators import cleaning, demand as dm
from tillcast.operators import forecast as fc, items as it
from tillcast.operators import sales_reports as sr
from tillcast.sources.schemas import RAW_PRODUCTS, RAW_RECEIPTS


def receipts(spark, rows):
    """Raw receipt rows from dicts; missing keys are NULL."""
    cols = [f.name for f in RAW_RECEIPTS.fields]
    base = {"Outlet": "SHOP00001", "Date": "2025-01-06", "Time": "10:00:00",
            "ReceiptNumber": "R1", "Items": "A", "PaymentMethod": "Cash", "NetSales": "100",
            "Tax": "10", "TotalAmount": "110", "TotalItem": "1", "UseLoyaltyCard": "0"}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in cols) for r in rows],
                                 RAW_RECEIPTS)


def products(spark, rows):
    return spark.createDataFrame(rows, RAW_PRODUCTS)


# ------------------------------------------------------------------ cleaning
def test_drop_rules_and_reject_counts(spark):
    raw = receipts(spark, [
        {"ReceiptNumber": "ok"},
        {"ReceiptNumber": "bad time", "Time": "25:99"},
        {"ReceiptNumber": "bad minute", "Time": "12:61:00"},
        {"ReceiptNumber": "day first", "Date": "11/11/2025"},
        {"ReceiptNumber": "abc amount", "TotalAmount": "abc"},
        {"ReceiptNumber": "zero items", "TotalItem": "0"},
        {"ReceiptNumber": "negative", "TotalAmount": "-1"},
        {"ReceiptNumber": "zero amount", "TotalAmount": "0", "NetSales": "0"},
        {"ReceiptNumber": "no tax", "Tax": None, "UseLoyaltyCard": None},
        {"ReceiptNumber": "padded", "TotalAmount": " 110.00 ", "TotalItem": " 2"},
    ])
    kept = {r["ReceiptNumber"] for r in cleaning.clean_sales(raw).collect()}
    assert kept == {"ok", "zero amount", "no tax", "padded"}
    counts = {r["reason"]: r["rows"] for r in cleaning.reject_counts(raw).collect()}
    assert counts == {"bad_datetime": 3, "missing_number": 1, "bad_value": 2}
    row = cleaning.add_business_metrics(cleaning.clean_sales(raw)).where(
        "ReceiptNumber = 'no tax'").first()
    assert row["Tax"] is None and row["LoyaltyCustomer"] == "No"


def test_text_cleaning_and_null_tokens(spark):
    raw = receipts(spark, [{"Outlet": "\tSHOP00001 ", "ReceiptNumber": "a"},
                           {"Outlet": "nan", "ReceiptNumber": "b"},
                           {"Outlet": "None", "ReceiptNumber": "c"},
                           {"Outlet": "NA", "ReceiptNumber": "d"},
                           {"Outlet": "", "ReceiptNumber": "e"},
                           {"Outlet": " SHOP00002 ", "ReceiptNumber": "f",
                            "PaymentMethod": " cash"}])
    rows = {r["ReceiptNumber"]: r for r in cleaning.clean_sales(raw).collect()}
    assert rows["a"]["Outlet"] == "SHOP00001"
    assert all(rows[k]["Outlet"] is None for k in "bcde")
    assert rows["f"]["Outlet"] == "SHOP00002" and rows["f"]["PaymentMethod"] == "cash"
    outlets = {r["Outlet"] for r in sr.outlet_sales(cleaning.clean_sales(raw)).collect()}
    assert outlets == {"SHOP00001", "SHOP00002"}


@pytest.mark.parametrize("hour,period", [(6, "Early Morning"), (7, "Morning"), (11, "Morning"),
                                         (12, "Lunch"), (14, "Lunch"), (15, "Afternoon"),
                                         (17, "Afternoon"), (18, "Evening"), (20, "Evening"),
                                         (21, "Night")])
def test_time_periods(spark, hour, period):
    raw = receipts(spark, [{"Time": f"{hour:02d}:30:00"}])
    row = cleaning.enrich_sales(cleaning.clean_sales(raw)).first()
    assert row["TimePeriod"] == period


def test_week_edges(spark):
    raw = receipts(spark, [{"Date": "2027-01-01", "ReceiptNumber": "a"},
                           {"Date": "2025-03-07", "ReceiptNumber": "b"},
                           {"Date": "2025-03-08", "ReceiptNumber": "c"}])
    rows = {r["ReceiptNumber"]: r for r in cleaning.enrich_sales(cleaning.clean_sales(raw)).collect()}
    assert rows["a"]["WeekOfYear"] == 53 and rows["a"]["DayOfWeek"] == 4
    assert rows["b"]["WeekOfMonth"] == 1 and rows["c"]["WeekOfMonth"] == 2
    assert rows["c"]["IsWeekend"] == 1 and rows["c"]["DayName"] == "Saturday"


def test_item_split_positions(spark):
    raw = receipts(spark, [{"ReceiptNumber": "a", "Items": "a, b,, c "},
                           {"ReceiptNumber": "b", "Items": None}])
    sales = cleaning.clean_sales(raw)
    counts = {r["ReceiptNumber"]: r["ParsedItemCount"]
              for r in cleaning.add_parsed_item_count(sales).collect()}
    assert counts == {"a": 3, "b": 0}
    parts = [(r["ItemPosition"], r["TransactionItem"])
             for r in it.explode_items(sales).orderBy("ItemPosition").collect()]
    assert parts == [(1, "a"), (2, "b"), (3, "c")]
    mism = {r["ReceiptNumber"] for r in it.item_count_mismatches(sales).collect()}
    assert mism == {"a", "b"}


# ------------------------------------------------------------------ catalog
def test_keys_and_labels(spark):
    cat_df = cat.prepare_catalog(products(spark, [
        (1, "AMERICANO ", "Hot  Arabica", "Coffee", None, "28500"),
        (2, "Croffle\t", "-", "Pastry", None, "20000.00"),
        (3, "Tea", "", None, None, "n/a")]))
    rows = {r["ProductId"]: r for r in cat_df.collect()}
    assert rows[1]["ProductLabel"] == "AMERICANO (Hot  Arabica)"
    assert rows[1]["label_key"] == "americano(hot arabica)"
    assert rows[2]["ProductLabel"] == "Croffle" and rows[2]["Variant"] == "-"
    assert rows[3]["Variant"] is None and rows[3]["Price"] is None
    assert float(rows[2]["Price"]) == 20000.0


def test_two_tier_matching(spark):
    catalog = cat.prepare_catalog(products(spark, [
        (1, "Latte", "Hot", "Coffee", None, "10"),
        (2, "Latte", "Iced", "Coffee", None, "12"),
        (3, "Mocha", "Hot", "Coffee", None, "11"),
        (4, "Mocha (Hot)", "-", "Coffee", None, "11"),   # label clash with product 3
        (5, "Scone", "-", "Pastry", None, "5"),
        (6, "Mocha", "Hot", "Coffee", None, "11"),        # third holder of 'mocha(hot)'
    ]))
    raw = receipts(spark, [{"Items": "LATTE  (  HOT ), Latte, Mocha (Hot), scone, Muffin"}])
    parsed = it.parse_and_match(cleaning.clean_sales(raw), catalog)
    got = {r["TransactionItem"]: (r["MatchTier"], r["product"]["ProductId"] if r["product"] else None)
           for r in parsed.collect()}
    assert got["LATTE  (  HOT )"] == ("label", 1)
    assert got["Latte"] == (None, None)            # name held by two variants
    assert got["Mocha (Hot)"] == ("name", 4)       # ambiguous label, unique name of 4
    assert got["scone"] == ("label", 5)
    assert got["Muffin"] == (None, None)
    stats = {r["tier"]: (r["total_keys"], r["usable_keys"], r["ambiguous_keys"])
             for r in cat.lookup_stats(catalog).collect()}
    assert stats["label"] == (4, 3, 1)


def test_ambiguous_label_falls_to_name_tier(spark):
    catalog = cat.prepare_catalog(products(spark, [
        (1, "Bagel", "Plain", "Pastry", None, "8"),
        (2, "Bagel", "Plain", "Pastry", None, "8"),
        (3, "Bagel (Plain)", "Seeded", "Pastry", None, "9"),
    ]))
    raw = receipts(spark, [{"Items": "bagel (plain)"}])
    row = it.parse_and_match(cleaning.clean_sales(raw), catalog).first()
    assert row["MatchTier"] == "name" and row["product"]["ProductId"] == 3


def test_revenue_allocation(spark):
    catalog = cat.prepare_catalog(products(spark, [
        (1, "A", "-", "X", None, "20"), (2, "B", "-", "X", None, "30"),
        (3, "Z", "-", "X", None, "0")]))
    raw = receipts(spark, [
        {"ReceiptNumber": "R1", "Items": "A, B", "TotalAmount": "45", "NetSales": "40"},
        {"ReceiptNumber": "R2", "Items": "Z, Z", "TotalAmount": "45", "NetSales": "40"},
        {"ReceiptNumber": "R3", "Outlet": "SHOP00001", "Items": "A", "TotalAmount": "10"},
        {"ReceiptNumber": "R3", "Outlet": "SHOP00002", "Items": "B", "TotalAmount": "20"},
    ])
    fact = it.item_fact(it.parse_and_match(cleaning.clean_sales(raw), catalog))
    r1 = {r["ProductId"]: r for r in fact.where("ReceiptNumber = 'R1'").collect()}
    assert r1[1]["PriceShare"] == pytest.approx(0.4) and r1[2]["PriceShare"] == pytest.approx(0.6)
    assert r1[1]["AllocatedRevenue"] == pytest.approx(18) and r1[2]["AllocatedRevenue"] == pytest.approx(27)
    assert r1[1]["AllocatedNetRevenue"] == pytest.approx(16)
    assert r1[2]["AllocatedNetRevenue"] == pytest.approx(24)
    assert {r["PriceShare"] for r in fact.where("ReceiptNumber = 'R2'").collect()} == {0.0}
    r3 = {r["Outlet"]: r for r in fact.where("ReceiptNumber = 'R3'").collect()}
    assert r3["SHOP00001"]["ReceiptCatalogPriceTotal"] == 50.0
    assert r3["SHOP00001"]["AllocatedRevenue"] == pytest.approx(4.0)


# ------------------------------------------------------------ daily demand
def _daily(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), o, n, n * 10, float(n * 100)) for d, o, n in rows],
        "Date date, Outlet string, Orders long, ItemsSold long, Revenue double")


def test_lags_count_rows_not_days(spark):
    daily = _daily(spark, [("2025-01-01", "S", 5), ("2025-01-03", "S", 7), ("2025-01-04", "S", 9)])
    rows = dm.add_rolling(dm.add_lags(daily)).orderBy("Date").collect()
    assert rows[0]["Orders_Lag_1"] is None and rows[0]["Orders_RollingMean_7"] is None
    assert rows[1]["Orders_Lag_1"] == 5
    assert rows[2]["Orders_RollingMean_7"] == pytest.approx(6.0)


def test_rolling_mean_ignores_current_day(spark):
    a = _daily(spark, [("2025-01-01", "S", 5), ("2025-01-02", "S", 7)])
    b = _daily(spark, [("2025-01-01", "S", 5), ("2025-01-02", "S", 700)])
    ra = dm.add_rolling(a).where("Date = '2025-01-02'").first()
    rb = dm.add_rolling(b).where("Date = '2025-01-02'").first()
    assert ra["Orders_RollingMean_7"] == rb["Orders_RollingMean_7"] == 5.0


def test_growth_is_null_after_zero_and_first_month(spark):
    sales = spark.createDataFrame(
        [(2025, 1, "January", "R1", 0.0, 1), (2025, 2, "February", "R2", 50.0, 1),
         (2025, 4, "April", "R3", 100.0, 1)],
        "Year int, Month int, MonthName string, ReceiptNumber string, TotalAmount double, "
        "TotalItem long")
    rows = {r["Month"]: r["RevenueGrowth"] for r in sr.monthly_sales(sales).collect()}
    assert rows[1] is None and rows[2] is None and rows[4] == pytest.approx(100.0)


# ----------------------------------------------------------------- forecast
def test_demand_level_boundaries(spark):
    fc_rows = spark.createDataFrame(
        [(dt.date(2025, 10, 1), "A", 115), (dt.date(2025, 10, 2), "A", 85),
         (dt.date(2025, 10, 3), "A", 100), (dt.date(2025, 10, 1), "B", 0),
         (dt.date(2025, 10, 2), "B", 0)],
        "Date date, Outlet string, ForecastOrders int")
    levels = {(r["Outlet"], r["Date"].day): (r["DemandIndex"], r["DemandLevel"])
              for r in fc.demand_levels(fc_rows).collect()}
    assert levels[("A", 1)] == (115.0, "High")
    assert levels[("A", 2)] == (85.0, "Low")
    assert levels[("A", 3)][1] == "Normal"
    assert levels[("B", 1)] == (0.0, "Low")


def test_half_even_rounding_and_clip(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-1.2,)], "v double")
    assert [r[0] for r in df.select(fc.clip_round(F.col("v"))).collect()] == [2.0, 4.0, 0.0]


def test_short_history_names_outlet(spark):
    daily = _daily(spark, [(str(dt.date(2025, 1, 1) + dt.timedelta(days=i)), "SHOP00042", 3)
                           for i in range(27)])
    with pytest.raises(Exception, match="SHOP00042"):
        fc.recursive_naive(fc.history_state(daily)).collect()


def test_recursive_naive_repeats_last_week(spark):
    values = list(range(1, 31))
    daily = _daily(spark, [(str(dt.date(2025, 1, 1) + dt.timedelta(days=i)), "S", v)
                           for i, v in enumerate(values)])
    got = [r["ForecastOrders"] for r in
           fc.recursive_naive(fc.history_state(daily)).orderBy("step").collect()]
    n = len(values)
    assert got == [values[n - 7 + (t - 1) % 7] for t in range(1, 15)]
