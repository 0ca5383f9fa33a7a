"""The gold star schema: four dimensions and the sales fact table.

All five are built from the stored silver table.  The fact's date key is a
function of the invoice date, so it is computed on each line instead of being
looked up by a join with the date dimension; every fact date_id still occurs in
the dimension because both come from the same silver dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.dates import calendar_columns, date_key
from ledgerlake.operators.cleaning import SILVER_SQL


def _audit(run_ts: _dt.datetime):
    return F.lit(run_ts).cast("timestamp").alias("created_date")


def dim_customer(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Distinct (CustomerID, Country) pairs; a customer may have several countries."""
    return silver.select("CustomerID", "Country").distinct().select("*", _audit(run_ts))


def dim_product(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Distinct (stock_code, description, unit_price) triples."""
    return (silver.select(F.col("StockCode").alias("stock_code"), F.col("Description").alias("description"),
                          F.col("UnitPrice").alias("unit_price"))
            .distinct().select("*", _audit(run_ts)))


def dim_date(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Every calendar day with sales, plus an all-null row if a date is unknown."""
    days = silver.select(F.to_date("InvoiceDate").alias("d")).distinct()
    return days.select(*calendar_columns("d"), _audit(run_ts))


def invoice_type(invoice_id) -> F.Column:
    """'Return' for an id starting with upper-case C (no trimming), else 'Regular'."""
    return F.when(F.col(invoice_id).startswith("C"), F.lit("Return")).otherwise(F.lit("Regular"))


def dim_invoice(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Distinct invoice numbers typed as returns or regular sales."""
    return (silver.select(F.col("InvoiceNo").alias("invoice_id")).distinct()
            .select("invoice_id", invoice_type("invoice_id").alias("invoice_type"), _audit(run_ts)))


def project_rename(silver: DataFrame) -> DataFrame:
    """Silver columns under the warehouse's lower-case names."""
    return silver.select(
        F.col("InvoiceNo").alias("invoice_id"), F.col("CustomerID").alias("customer_id"),
        F.col("StockCode").alias("stock_code"), F.col("Quantity").alias("quantity"),
        F.col("UnitPrice").alias("unit_price"), F.col("TotalAmount").alias("total_amount"),
    )


def fact_sales(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One row per silver line with a known invoice date, keyed by date_id."""
    return silver.where(F.col("InvoiceDate").isNotNull()).select(
        F.col("InvoiceNo").alias("invoice_id"), F.col("CustomerID").alias("customer_id"),
        F.col("StockCode").alias("stock_code"), date_key(F.to_date("InvoiceDate")).alias("date_id"),
        F.col("Quantity").alias("quantity"), F.col("UnitPrice").alias("unit_price"),
        F.col("TotalAmount").alias("total_amount"), _audit(run_ts),
    )


def star_schema(silver: DataFrame, run_ts: _dt.datetime) -> dict[str, DataFrame]:
    """The five star tables, sharing one audit timestamp."""
    return {
        "dim_customer": dim_customer(silver, run_ts),
        "dim_product": dim_product(silver, run_ts),
        "dim_date": dim_date(silver, run_ts),
        "dim_invoice": dim_invoice(silver, run_ts),
        "fact_sales": fact_sales(silver, run_ts),
    }


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

_DAY = "CAST(InvoiceDate AS DATE)"
PROJECT_RENAME_SQL = f"""
SELECT InvoiceNo AS invoice_id, CustomerID AS customer_id, StockCode AS stock_code, Quantity AS quantity,
       UnitPrice AS unit_price, TotalAmount AS total_amount FROM ({SILVER_SQL})
"""
DIM_CUSTOMER_SQL = f"SELECT DISTINCT CustomerID, Country, CAST(NULL AS TIMESTAMP) AS created_date FROM ({SILVER_SQL})"
DIM_PRODUCT_SQL = f"""
SELECT DISTINCT StockCode AS stock_code, Description AS description, UnitPrice AS unit_price,
       CAST(NULL AS TIMESTAMP) AS created_date FROM ({SILVER_SQL})
"""
DIM_DATE_SQL = f"""
SELECT d AS full_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CAST(NULL AS TIMESTAMP) AS created_date
FROM (SELECT DISTINCT {_DAY} AS d FROM ({SILVER_SQL}))
"""
DIM_INVOICE_SQL = f"""
SELECT invoice_id, CASE WHEN starts_with(invoice_id, 'C') THEN 'Return' ELSE 'Regular' END AS invoice_type,
       CAST(NULL AS TIMESTAMP) AS created_date
FROM (SELECT DISTINCT InvoiceNo AS invoice_id FROM ({SILVER_SQL}))
"""
FACT_SALES_SQL = f"""
SELECT InvoiceNo AS invoice_id, CustomerID AS customer_id, StockCode AS stock_code,
       CAST(year({_DAY}) * 10000 + month({_DAY}) * 100 + day({_DAY}) AS INTEGER) AS date_id,
       Quantity AS quantity, UnitPrice AS unit_price, TotalAmount AS total_amount,
       CAST(NULL AS TIMESTAMP) AS created_date
FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL
"""
STAR_COUNTS_SQL = f"""
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'dim_invoice', count(*) FROM ({DIM_INVOICE_SQL})
UNION ALL SELECT 'fact_sales', count(*) FROM ({FACT_SALES_SQL})
"""
LAYER_ROW_COUNTS_SQL = f"SELECT 'silver' AS table_name, count(*) AS rows FROM ({SILVER_SQL}) UNION ALL {STAR_COUNTS_SQL}"
LAKE_BUILD_COUNTS_SQL = f"SELECT 'bronze' AS table_name, count(*) AS rows FROM invoice_lines UNION ALL {LAYER_ROW_COUNTS_SQL}"
