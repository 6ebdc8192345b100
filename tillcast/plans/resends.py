"""Re-sent receipt queries: merged sales, change audit and corrected demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand as dm
from tillcast.operators import resends as rs
from tillcast.plans import sql, stages
from tillcast.plans.demand import _DAILY_SQL
from tillcast.plans.sales import can_store, cleaned_sales
from tillcast.sources.readers import read_arrivals, read_resends, read_table


def upsert_receipt_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with the latest valid re-send of each receipt merged in.

    The merged table is written anew whenever receipts or re-sends change."""
    if can_store(spark):
        return read_table(spark, stages.shared_merged_sales(spark, folder)).select(*rs.MERGED_COLUMNS)
    return rs.upsert(cleaned_sales(spark, folder), read_resends(spark, folder))


_RESEND_CTES = f"""
clean_sales AS ({sql.clean_sales()}),
resends AS (SELECT * FROM ({sql.typed_receipts('receipt_resends', ', ResentAt')})
            WHERE {sql.KEEP_RULES} AND Outlet IS NOT NULL),
winners AS (SELECT *, CAST(DateTime AS DATE) AS SaleDate FROM resends
            QUALIFY row_number() OVER (PARTITION BY Outlet, ReceiptNumber, CAST(DateTime AS DATE)
              ORDER BY ResentAt DESC NULLS LAST, TotalAmount DESC NULLS LAST,
                       NetSales DESC NULLS LAST, Items ASC NULLS LAST) = 1),
merged AS (
  SELECT {sql.SALES_COLUMNS}, CAST(NULL AS TIMESTAMP) AS ResentAt FROM clean_sales s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.Outlet = s.Outlet
                    AND w.ReceiptNumber IS NOT DISTINCT FROM s.ReceiptNumber AND w.SaleDate = CAST(s.DateTime AS DATE))
  UNION ALL
  SELECT {sql.SALES_COLUMNS}, ResentAt FROM winners)"""

UPSERT_RECEIPT_RESENDS_SQL = f"WITH {_RESEND_CTES}\nSELECT * FROM merged"


def resend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the winning re-sends: inserted, corrected or unchanged receipts."""
    return rs.changes(cleaned_sales(spark, folder), read_resends(spark, folder))


_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM w.{c}" for c in rs.COMPARED)

RESEND_CHANGES_SQL = f"""WITH {_RESEND_CTES},
old AS (SELECT w.Outlet, w.ReceiptNumber, w.SaleDate, sum(s.TotalAmount) AS old_total_amount,
          count(*) AS n, count(*) FILTER (WHERE {_DIFFERS}) AS diff
        FROM winners w JOIN clean_sales s ON w.Outlet = s.Outlet
          AND w.ReceiptNumber IS NOT DISTINCT FROM s.ReceiptNumber AND w.SaleDate = CAST(s.DateTime AS DATE)
        GROUP BY 1, 2, 3)
SELECT w.Outlet, w.ReceiptNumber, w.SaleDate, w.ResentAt,
  CASE WHEN o.n IS NULL THEN 'insert' WHEN o.diff = 0 THEN 'same' ELSE 'update' END AS change_type,
  o.old_total_amount, w.TotalAmount AS new_total_amount
FROM winners w LEFT JOIN old o USING (Outlet, ReceiptNumber, SaleDate)"""


def corrected_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand recomputed over the merged sales."""
    return dm.daily_demand(upsert_receipt_resends(spark, folder))


CORRECTED_DAILY_DEMAND_SQL = (f"WITH {_RESEND_CTES},\nsales AS (SELECT * FROM merged)\n"
                              f"{_DAILY_SQL}")


REVENUE_RESTATEMENT_SQL = f"""WITH {_RESEND_CTES},
known AS (SELECT *, CAST(DateTime AS DATE) AS SaleDate, count(*) AS Copies FROM clean_sales GROUP BY ALL),
parts AS (
  SELECT Outlet, DateTime, TotalAmount * Copies AS r, TotalAmount * (Copies - 1) AS c,
    CASE WHEN EXISTS (SELECT 1 FROM winners w WHERE w.Outlet = k.Outlet AND w.SaleDate = k.SaleDate
                      AND w.ReceiptNumber IS NOT DISTINCT FROM k.ReceiptNumber) THEN -TotalAmount ELSE 0 END AS x, 0 AS a FROM known k
  UNION ALL
  SELECT Outlet, DateTime, 0, 0, CASE WHEN old THEN TotalAmount ELSE 0 END, CASE WHEN old THEN 0 ELSE TotalAmount END
  FROM (SELECT *, EXISTS (SELECT 1 FROM known k WHERE w.Outlet = k.Outlet AND w.SaleDate = k.SaleDate
                          AND w.ReceiptNumber IS NOT DISTINCT FROM k.ReceiptNumber) AS old FROM winners w))
SELECT Outlet, CAST(year(DateTime) AS INTEGER) AS Year, CAST(month(DateTime) AS INTEGER) AS Month, sum(r) AS ReportedRevenue,
  sum(c) AS CopiesRevenue, sum(x) AS CorrectedChange, sum(a) AS AddedRevenue, sum(r) - sum(c) + sum(x) + sum(a) AS FinalRevenue
FROM parts WHERE Outlet IS NOT NULL GROUP BY ALL"""


def late_receipt_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many days late each outlet's receipts arrive."""
    return rs.lateness(upsert_receipt_resends(spark, folder), read_arrivals(spark, folder), read_resends(spark, folder))


LATE_RECEIPT_REPORT_SQL = f"""WITH {_RESEND_CTES},
arrived AS (
  SELECT Outlet, ReceiptNumber, Day, min(came) AS came FROM (
    SELECT {sql.clean_text('Outlet')} AS Outlet, {sql.clean_text('ReceiptNumber')} AS ReceiptNumber,
      CASE WHEN regexp_full_match({sql.strip('Date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({sql.strip('Date')} AS DATE) END AS Day, ReceivedAt AS came
    FROM receipt_arrivals
    UNION ALL SELECT Outlet, ReceiptNumber, CAST(DateTime AS DATE), ResentAt FROM resends)
  GROUP BY ALL),
counts AS (
  SELECT Outlet, CAST(date_diff('day', Day, CAST(came AS DATE)) AS INTEGER) AS DaysLate, count(*) AS Receipts, CAST(sum(amount) AS DOUBLE) AS Revenue
  FROM (SELECT Outlet, ReceiptNumber, CAST(DateTime AS DATE) AS Day, sum(TotalAmount) AS amount FROM merged
        WHERE Outlet IS NOT NULL AND ReceiptNumber IS NOT NULL GROUP BY ALL)
  LEFT JOIN arrived USING (Outlet, ReceiptNumber, Day) GROUP BY ALL)
SELECT *, CASE WHEN DaysLate IS NOT NULL THEN
    sum(Receipts) FILTER (WHERE DaysLate IS NOT NULL) OVER (PARTITION BY Outlet ORDER BY DaysLate NULLS FIRST) * 100.0
    / sum(Receipts) FILTER (WHERE DaysLate IS NOT NULL) OVER (PARTITION BY Outlet) END AS ArrivedPercent
FROM counts"""
