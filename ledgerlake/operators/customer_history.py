"""Customer dimension with history: one row per period under one country.

A customer's sales are first reduced to the points where the country may have
changed, month by month, so that a customer with a large share of all sales is
handled by many tasks; only those few points are then ordered together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.cleaning import SILVER_SQL

# Country texts that say nothing.
UNKNOWN_COUNTRIES = ["", "Unspecified"]


def _turning_points(silver: DataFrame) -> DataFrame:
    """Per customer and month: the first sale's time, and each time the known country differs from the one before."""
    country = F.trim("Country")
    known = F.when(~country.isin(UNKNOWN_COUNTRIES), F.struct("InvoiceNo", "StockCode", country.alias("country")))
    times = silver.where(F.col("InvoiceDate").isNotNull()).groupBy("CustomerID", "InvoiceDate").agg(
        F.max(known)["country"].alias("country"))
    month = Window.partitionBy("CustomerID", month_start("InvoiceDate")).orderBy("InvoiceDate")
    before = F.last("country", ignorenulls=True).over(month.rowsBetween(Window.unboundedPreceding, -1))
    turns = F.col("country").isNotNull() & ~F.col("country").eqNullSafe(F.col("before"))
    return times.withColumns({"before": before, "nth": F.row_number().over(month)}).where(
        turns | (F.col("nth") == 1)).select("CustomerID", "InvoiceDate", "country")


def dim_customer_history(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One row per CustomerID and unbroken run in time of the same known country.

    Countries are compared without padding spaces; null, empty and
    'Unspecified' are unknown and end no run.  If a customer has several known
    countries at one time, the row with the greatest invoice number, then stock
    code, decides.  ``valid_from`` is the time at which the run begins, and for
    version 1 the customer's first sale; ``valid_to`` is the next version's
    ``valid_from``.  A customer without a known country has one version with a
    null country.  Sales without a known time are left out.
    """
    customer = Window.partitionBy("CustomerID")
    in_time = customer.orderBy("InvoiceDate")
    before = F.last("country", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    points = _turning_points(silver).withColumns({
        "before": before, "first_sale": F.min("InvoiceDate").over(customer),
        "unknown": F.max("country").over(customer).isNull(), "nth": F.row_number().over(in_time)})
    begins = F.col("country").isNotNull() & ~F.col("country").eqNullSafe(F.col("before"))
    runs = points.where(begins | (F.col("unknown") & (F.col("nth") == 1)))
    version = F.row_number().over(in_time)
    valid_to = F.lead("InvoiceDate").over(in_time)
    return runs.select(
        "CustomerID", version.alias("version"), "country",
        F.when(version == 1, F.col("first_sale")).otherwise(F.col("InvoiceDate")).alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
        F.lit(run_ts).cast("timestamp").alias("created_date"))


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

DIM_CUSTOMER_HISTORY_SQL = f"""
WITH sales AS (SELECT *, trim(Country, ' ') AS place FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL),
firsts AS (SELECT CustomerID, min(InvoiceDate) AS first_sale FROM sales GROUP BY 1),
known AS (
  SELECT CustomerID, InvoiceDate, place FROM sales WHERE place NOT IN ('', 'Unspecified')
  QUALIFY row_number() OVER (PARTITION BY CustomerID, InvoiceDate ORDER BY InvoiceNo DESC, StockCode DESC) = 1),
runs AS (
  SELECT * FROM known
  QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate)),
versions AS (
  SELECT f.CustomerID, CAST(row_number() OVER w AS INTEGER) AS version, place AS country, first_sale, InvoiceDate,
         lead(InvoiceDate) OVER w AS valid_to
  FROM firsts f LEFT JOIN runs r ON r.CustomerID = f.CustomerID
  WINDOW w AS (PARTITION BY f.CustomerID ORDER BY InvoiceDate))
SELECT CustomerID, version, country, CASE WHEN version = 1 THEN first_sale ELSE InvoiceDate END AS valid_from, valid_to,
       valid_to IS NULL AS is_current, now() AS created_date
FROM versions
"""
