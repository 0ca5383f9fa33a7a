"""Declared schemas of the lake's inputs and layers.

Reading with a declared schema skips the inference pass over landed files and
pins the types the cleaning rules rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "SourceFile", "ReceivedAt",
]
BUSINESS_COLUMNS = INVOICE_LINE_COLUMNS[:8]

INVOICE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("SourceFile", T.StringType()),
    T.StructField("ReceivedAt", T.TimestampType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Workbook", T.StringType()),
])
SHEET_NUMERIC_COLUMNS = ["Quantity", "UnitPrice", "CustomerID"]
SHEET_TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Country", "Workbook"]

SILVER_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "TotalAmount",
]

COLUMN_REQUIREMENTS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

SALES_SUMMARY = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("Month", T.TimestampType()),
    T.StructField("TotalOrders", T.LongType()),
    T.StructField("Revenue", T.DoubleType()),
    T.StructField("AverageOrderValue", T.DoubleType()),
])

STAR_TABLES = ["dim_customer", "dim_product", "dim_date", "dim_invoice", "fact_sales"]

# Columns of every table the lake writes, in table order.
TABLE_COLUMNS = {
    "silver": SILVER_COLUMNS,
    "sales_summary": ["Country", "Month", "TotalOrders", "Revenue", "AverageOrderValue"],
    "customer_metrics": ["CustomerID", "Country", "PurchaseFrequency", "TotalSpend", "AvgOrderValue",
                         "LastPurchaseDate"],
    "dim_customer": ["CustomerID", "Country", "created_date"],
    "dim_product": ["stock_code", "description", "unit_price", "created_date"],
    "dim_date": ["full_date", "date_id", "day_of_week", "day_name", "day_of_month", "day_of_year", "week_of_year",
                 "month", "month_name", "quarter", "year", "created_date"],
    "dim_invoice": ["invoice_id", "invoice_type", "created_date"],
    "fact_sales": ["invoice_id", "customer_id", "stock_code", "date_id", "quantity", "unit_price", "total_amount",
                   "created_date"],
}
