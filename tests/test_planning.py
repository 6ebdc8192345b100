"""Preparation and staffing plans, previews and closures, worked out by hand."""

import datetime as dt

from tillcast.operators import cleaning, demand

FORECAST = "Date date, Outlet string, ForecastOrders int"


def test_closures_by_hand(spark):
    day = lambda d: dt.date(2025, 1, d)
    daily = spark.createDataFrame([("A", day(d)) for d in (1, 2, 6)] + [("B", day(d)) for d in (3, 5, 6, 7)], "Outlet string, Date date")
    found = demand.closures(daily).orderBy("Outlet", "ClosedFrom").collect()
    assert [tuple(r) for r in found] == [("A", day(3), day(5), 3, 1, False), ("A", day(7), day(7), 1, 0, True), ("B", day(4), day(4), 1, 1, False)]


def test_preview_shows_whole_rows(spark):
    table = spark.createDataFrame([(1, " a\t"), (2, None)], "id long, text string")
    found = sorted(map(tuple, cleaning.preview(table, "t").collect()))
    assert found == [("t", 1, "id", "1"), ("t", 1, "text", " a\t"), ("t", 2, "id", "2"), ("t", 2, "text", None)]
    assert cleaning.preview(table.limit(0), "t").count() == 0
