"""Returned items beside the purchase they most likely undo.

A return is matched with the customer's last earlier purchase of the same
product.  Returns and purchases are merged in time order; so that one customer
who trades a product all the time never fills a task, each month of such a pair
is ordered on its own, and the last purchase of the months before it is carried
in from one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import month_start, parse_invoice_time
from ledgerlake.operators.cleaning import INVOICE_TIME_SQL, SILVER_SQL

RETURN_COLUMNS = ["return_invoice", "stock_code", "customer_id", "returned_at", "units", "refund_price"]
PAIR = ["customer_id", "stock_code"]


def returned_items(raw: DataFrame) -> DataFrame:
    """Distinct returned items of raw lines: credit notes (``C...``) with a negative quantity and a readable time.

    Invoice numbers and stock codes lose their padding spaces; a missing or NaN
    refund price stays as it is.
    """
    lines = raw.select(F.trim("InvoiceNo").alias("return_invoice"), F.trim("StockCode").alias("stock_code"),
                       F.col("CustomerID").alias("customer_id"), parse_invoice_time("InvoiceDate").alias("returned_at"),
                       (-F.col("Quantity").cast("bigint")).alias("units"), F.col("UnitPrice").alias("refund_price"))
    return lines.where(F.col("return_invoice").startswith("C") & (F.col("units") > 0) & F.col("stock_code").isNotNull()
                       & F.col("customer_id").isNotNull() & F.col("returned_at").isNotNull()).distinct()


def return_purchase_match(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Every returned item with the last purchase at or before its time, or nulls if there is none.

    Among purchases at the same time the greatest invoice number wins, then the
    highest price.  One purchase may serve several returns.
    """
    bought = silver.select(F.col("CustomerID").alias("customer_id"), F.trim("StockCode").alias("stock_code"),
                           F.col("InvoiceDate").alias("at"), F.trim("InvoiceNo").alias("invoice"),
                           F.col("UnitPrice").alias("price"))
    # structs compare field by field, so the greatest one is the last purchase
    purchases = bought.where(F.col("at").isNotNull() & ~F.col("invoice").startswith("C")).select(
        *PAIR, "at", F.struct("at", "invoice", "price").alias("purchase"))
    returns = returned_items(raw).select(
        *PAIR, F.col("returned_at").alias("at"), F.struct("return_invoice", "units", "refund_price").alias("returned"))
    events = purchases.unionByName(returns, allowMissingColumns=True).withColumn("month", month_start("at"))

    so_far = Window.partitionBy(*PAIR, "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    months_before = Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*PAIR, "month").agg(F.max("purchase").alias("last")).select(
        *PAIR, "month", F.max("last").over(months_before).alias("carried")).where(F.col("carried").isNotNull())
    matched = events.withColumn("in_month", F.max("purchase").over(so_far)).where(F.col("returned").isNotNull())
    found = matched.join(carried, [*PAIR, "month"], "left").withColumn("found", F.coalesce("in_month", "carried"))
    return found.select("returned.return_invoice", "stock_code", "customer_id", F.col("at").alias("returned_at"),
                        "returned.units", "returned.refund_price", F.col("found.invoice").alias("purchase_invoice"),
                        F.col("found.at").alias("purchased_at"), F.col("found.price").alias("purchase_price"))


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

RETURN_PURCHASE_MATCH_SQL = f"""
WITH returned AS (
  SELECT DISTINCT trim(InvoiceNo, ' ') AS return_invoice, trim(StockCode, ' ') AS stock_code,
         CustomerID AS customer_id, {INVOICE_TIME_SQL} AS returned_at, -CAST(Quantity AS BIGINT) AS units,
         UnitPrice AS refund_price
  FROM invoice_lines
  WHERE starts_with(trim(InvoiceNo, ' '), 'C') AND Quantity < 0 AND StockCode IS NOT NULL
        AND CustomerID IS NOT NULL AND {INVOICE_TIME_SQL} IS NOT NULL),
bought AS (
  SELECT CustomerID AS customer_id, trim(StockCode, ' ') AS stock_code, trim(InvoiceNo, ' ') AS purchase_invoice,
         InvoiceDate AS purchased_at, UnitPrice AS purchase_price
  FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL AND NOT starts_with(trim(InvoiceNo, ' '), 'C')),
numbered AS (SELECT *, row_number() OVER () AS n FROM returned)
SELECT return_invoice, r.stock_code, r.customer_id, returned_at, units, refund_price, purchase_invoice, purchased_at,
       purchase_price
FROM numbered r LEFT JOIN bought b
  ON b.customer_id = r.customer_id AND b.stock_code = r.stock_code AND b.purchased_at <= r.returned_at
QUALIFY row_number() OVER (PARTITION BY n ORDER BY purchased_at DESC, purchase_invoice DESC, purchase_price DESC) = 1
"""
