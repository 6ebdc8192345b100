"""Fixed schemas of the raw exports and of the typed tables built from them.

The raw exports are all text: numbers, dates and flags are typed by the
cleaning step, never inferred from the files.
"""

from pyspark.sql import types as T

RECEIPT_TEXT_COLUMNS = ["Outlet", "Date", "Time", "ReceiptNumber", "Items", "PaymentMethod"]
RECEIPT_NUMBER_COLUMNS = ["NetSales", "Tax", "TotalAmount", "TotalItem", "UseLoyaltyCard"]
RECEIPT_COLUMNS = RECEIPT_TEXT_COLUMNS + RECEIPT_NUMBER_COLUMNS

RAW_RECEIPTS = T.StructType([T.StructField(c, T.StringType(), True) for c in RECEIPT_COLUMNS])

RAW_RESENDS = T.StructType(
    RAW_RECEIPTS.fields + [T.StructField("ResentAt", T.TimestampNTZType(), True)])

RAW_ARRIVALS = T.StructType([
    T.StructField("Outlet", T.StringType(), True),
    T.StructField("Date", T.StringType(), True),
    T.StructField("ReceiptNumber", T.StringType(), True),
    T.StructField("ReceivedAt", T.TimestampNTZType(), True),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("ProductId", T.LongType(), True),
    T.StructField("ProductName", T.StringType(), True),
    T.StructField("Variant", T.StringType(), True),
    T.StructField("Category", T.StringType(), True),
    T.StructField("Description", T.StringType(), True),
    T.StructField("Price", T.StringType(), True),
])

MONEY = T.DecimalType(18, 2)

SALES = T.StructType([
    T.StructField("Outlet", T.StringType(), True),
    T.StructField("Date", T.StringType(), True),
    T.StructField("Time", T.StringType(), True),
    T.StructField("ReceiptNumber", T.StringType(), True),
    T.StructField("Items", T.StringType(), True),
    T.StructField("PaymentMethod", T.StringType(), True),
    T.StructField("NetSales", MONEY, True),
    T.StructField("Tax", MONEY, True),
    T.StructField("TotalAmount", MONEY, True),
    T.StructField("TotalItem", T.LongType(), True),
    T.StructField("UseLoyaltyCard", T.IntegerType(), True),
    T.StructField("DateTime", T.TimestampNTZType(), True),
])
SALES_COLUMNS = [f.name for f in SALES.fields]
