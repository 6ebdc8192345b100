"""Shared fragments for the DuckDB reference SQL that tests compare queries with.

The fragments restate the cleaning rules in DuckDB's dialect so that every
reference query starts from the same cleaned sales rows as the Spark code.
"""

NULL_TOKENS_SQL = "('', 'nan', 'None', 'NA', 'null')"


def strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def clean_text(c: str) -> str:
    return f"CASE WHEN {strip(c)} IN {NULL_TOKENS_SQL} THEN NULL ELSE {strip(c)} END"


def parse_decimal(c: str) -> str:
    return f"try_cast({strip(c)} AS DECIMAL(18,2))"


def parse_integer(c: str, sql_type: str) -> str:
    return (f"CASE WHEN regexp_full_match({strip(c)}, '[+-]?[0-9]+') "
            f"THEN try_cast({strip(c)} AS {sql_type}) END")


def norm_key(c: str) -> str:
    s = f"lower(coalesce({c}, ''))"
    s = rf"regexp_replace({s}, '\s+', ' ', 'g')"
    s = rf"regexp_replace({s}, '\s*\(\s*', '(', 'g')"
    s = rf"regexp_replace({s}, '\s*\)\s*', ')', 'g')"
    return strip(s)


def split_items(c: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({c}, ''), ','), "
            f"lambda x: {strip('x')}), lambda x: x <> '')")


def typed_receipts(table: str = "receipts", extra: str = "") -> str:
    """Typed receipt rows with DateTime, before the drop rules."""
    return f"""
SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND regexp_full_match(Time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
               THEN try_strptime(Date || ' ' || Time, '%Y-%m-%d %H:%M:%S') END AS DateTime
FROM (
  SELECT {clean_text('Outlet')} AS Outlet, {clean_text('Date')} AS Date,
         {clean_text('Time')} AS Time, {clean_text('ReceiptNumber')} AS ReceiptNumber,
         {clean_text('Items')} AS Items, {clean_text('PaymentMethod')} AS PaymentMethod,
         {parse_decimal('NetSales')} AS NetSales, {parse_decimal('Tax')} AS Tax,
         {parse_decimal('TotalAmount')} AS TotalAmount,
         {parse_integer('TotalItem', 'BIGINT')} AS TotalItem,
         {parse_integer('UseLoyaltyCard', 'INTEGER')} AS UseLoyaltyCard{extra}
  FROM {table}
)"""


KEEP_RULES = """DateTime IS NOT NULL AND NetSales IS NOT NULL AND TotalAmount IS NOT NULL
  AND TotalItem IS NOT NULL AND TotalItem > 0 AND TotalAmount >= 0"""

SALES_COLUMNS = ("Outlet, Date, Time, ReceiptNumber, Items, PaymentMethod, NetSales, Tax, "
                 "TotalAmount, TotalItem, UseLoyaltyCard, DateTime")


def clean_sales(table: str = "receipts") -> str:
    return f"SELECT {SALES_COLUMNS} FROM ({typed_receipts(table)}) WHERE {KEEP_RULES}"


def calendar_columns(ts: str) -> str:
    return f"""CAST(year({ts}) AS INTEGER) AS Year, CAST(month({ts}) AS INTEGER) AS Month,
  CAST(quarter({ts}) AS INTEGER) AS Quarter, CAST(day({ts}) AS INTEGER) AS Day,
  CAST(isodow({ts}) - 1 AS INTEGER) AS DayOfWeek, CAST(weekofyear({ts}) AS INTEGER) AS WeekOfYear,
  CAST((day({ts}) - 1) // 7 + 1 AS INTEGER) AS WeekOfMonth,
  CAST(CASE WHEN isodow({ts}) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS IsWeekend,
  monthname({ts}) AS MonthName, dayname({ts}) AS DayName"""


def time_period(hour: str) -> str:
    return (f"CASE WHEN {hour} < 7 THEN 'Early Morning' WHEN {hour} < 12 THEN 'Morning' "
            f"WHEN {hour} < 15 THEN 'Lunch' WHEN {hour} < 18 THEN 'Afternoon' "
            f"WHEN {hour} < 21 THEN 'Evening' ELSE 'Night' END")


def enriched_sales(table: str = "receipts") -> str:
    """Cleaned sales with time, business and item-count columns."""
    return f"""
SELECT *, {calendar_columns('DateTime')},
  CAST(hour(DateTime) AS INTEGER) AS Hour, CAST(minute(DateTime) AS INTEGER) AS Minute,
  {time_period('hour(DateTime)')} AS TimePeriod,
  TotalAmount AS Revenue, NetSales AS NetRevenue, Tax AS TaxAmount,
  CAST(TotalAmount AS DOUBLE) / NULLIF(TotalItem, 0) AS RevenuePerItem,
  CASE WHEN UseLoyaltyCard = 1 THEN 'Yes' ELSE 'No' END AS LoyaltyCustomer,
  CAST(len({split_items('Items')}) AS INTEGER) AS ParsedItemCount
FROM ({clean_sales(table)})"""


def with_sales(body: str, table: str = "receipts") -> str:
    """``body`` with CTE ``sales`` = enriched cleaned sales."""
    return f"WITH sales AS ({enriched_sales(table)})\n{body}"


CATALOG = f"""
SELECT *, {norm_key('ProductLabel')} AS label_key, {norm_key('ProductName')} AS name_key
FROM (
  SELECT *, CASE WHEN Variant IS NULL OR Variant = '-' THEN ProductName
                 ELSE ProductName || ' (' || Variant || ')' END AS ProductLabel
  FROM (SELECT CAST(ProductId AS BIGINT) AS ProductId, {clean_text('ProductName')} AS ProductName,
          {clean_text('Variant')} AS Variant, {clean_text('Category')} AS Category,
          {parse_decimal('Price')} AS Price
        FROM products))"""

# Cleaned sales -> exploded items -> two-tier match -> item fact.
ITEM_CTES = f"""
catalog AS ({CATALOG}),
exploded AS (
  SELECT Outlet, ReceiptNumber, DateTime, Items, TotalAmount, NetSales,
         CAST(ItemPosition AS INTEGER) AS ItemPosition, TransactionItem
  FROM (SELECT *, unnest(parts) AS TransactionItem, generate_subscripts(parts, 1) AS ItemPosition
        FROM (SELECT *, {split_items('Items')} AS parts FROM sales))),
label_lookup AS (SELECT label_key AS k, min(ProductId) AS pid FROM catalog
                 WHERE label_key <> '' GROUP BY label_key HAVING count(*) = 1),
name_lookup AS (SELECT name_key AS k, min(ProductId) AS pid FROM catalog
                WHERE name_key <> '' GROUP BY name_key HAVING count(*) = 1),
matched AS (
  SELECT e.*, CASE WHEN l.pid IS NOT NULL THEN 'label' WHEN n.pid IS NOT NULL THEN 'name' END
           AS MatchTier, coalesce(l.pid, n.pid) AS ProductId
  FROM (SELECT *, {norm_key('TransactionItem')} AS k FROM exploded) e
  LEFT JOIN label_lookup l ON e.k = l.k LEFT JOIN name_lookup n ON e.k = n.k),
priced AS (
  SELECT m.Outlet, m.ReceiptNumber, m.DateTime, m.ItemPosition, m.TransactionItem, c.ProductId,
         c.ProductName, c.Variant, c.Category, CAST(c.Price AS DOUBLE) AS Price,
         'MATCHED' AS MatchStatus, 1 AS ItemQuantity,
         CAST(m.TotalAmount AS DOUBLE) AS ReceiptTotalAmount,
         CAST(m.NetSales AS DOUBLE) AS ReceiptNetSales,
         CAST(sum(c.Price) OVER (PARTITION BY m.ReceiptNumber) AS DOUBLE) AS ReceiptCatalogPriceTotal
  FROM matched m JOIN catalog c ON m.ProductId = c.ProductId),
shared AS (
  SELECT *, CASE WHEN Price IS NULL THEN NULL WHEN ReceiptCatalogPriceTotal > 0
                 THEN Price / ReceiptCatalogPriceTotal ELSE 0.0 END AS PriceShare
  FROM priced),
items AS (
  SELECT *, PriceShare * ReceiptTotalAmount AS AllocatedRevenue,
         PriceShare * ReceiptNetSales AS AllocatedNetRevenue
  FROM shared)"""


def with_items(body: str, more_ctes: str = "") -> str:
    """``body`` with CTEs sales, catalog, exploded, matched, items and ``more_ctes``."""
    extra = f",\n{more_ctes}" if more_ctes else ""
    return f"WITH sales AS ({enriched_sales()}),\n{ITEM_CTES}{extra}\n{body}"
