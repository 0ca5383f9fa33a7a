"""Business marts over silver: monthly country sales and customer metrics.

Money totals are exact decimal sums rounded once to double (see
``exact_sum``), so a customer's segment never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.numbers import EXACT_MONEY, exact_sum
from ledgerlake.operators.cleaning import SILVER_SQL

# Spend thresholds of the customer segments (strictly greater than).
HIGH_VALUE_SPEND = 1000
MEDIUM_VALUE_SPEND = 500


def sales_summary(silver: DataFrame, basis: str = "line") -> DataFrame:
    """Orders, revenue and average value per (Country, Month).

    ``basis="line"`` averages per silver line; ``basis="order"`` divides the
    revenue by the number of distinct invoices.
    """
    grouped = (silver.groupBy("Country", month_start("InvoiceDate").alias("Month"))
               .agg(F.count_distinct("InvoiceNo").alias("TotalOrders"),
                    exact_sum("TotalAmount").alias("Revenue"),
                    F.count(F.lit(1)).alias("_lines")))
    divisor = F.col("_lines") if basis == "line" else F.col("TotalOrders")
    if basis not in ("line", "order"):
        raise ValueError("basis must be 'line' or 'order'")
    return grouped.select("Country", "Month", "TotalOrders", "Revenue",
                          (F.col("Revenue") / divisor).alias("AverageOrderValue"))


def invoice_totals(silver: DataFrame) -> DataFrame:
    """Exact amount and number of lines per (Country, Month, InvoiceNo).

    Totals of separate parts of silver can be put together and summarised by
    ``sales_summary_of_totals``, also when an invoice has lines in several parts.
    """
    return (silver.groupBy("Country", month_start("InvoiceDate").alias("Month"), "InvoiceNo")
            .agg(F.sum(F.col("TotalAmount").cast(EXACT_MONEY)).alias("amount"), F.count(F.lit(1)).alias("lines")))


def sales_summary_of_totals(totals: DataFrame) -> DataFrame:
    """``sales_summary`` of the silver lines behind ``totals``."""
    grouped = totals.groupBy("Country", "Month").agg(
        F.count_distinct("InvoiceNo").alias("TotalOrders"), exact_sum("amount").alias("Revenue"),
        F.sum("lines").alias("_lines"))
    return grouped.select("Country", "Month", "TotalOrders", "Revenue",
                          (F.col("Revenue") / F.col("_lines")).alias("AverageOrderValue"))


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Orders, spend, average line value and last purchase per (CustomerID, Country)."""
    grouped = (silver.groupBy("CustomerID", "Country")
               .agg(F.count_distinct("InvoiceNo").alias("PurchaseFrequency"),
                    exact_sum("TotalAmount").alias("TotalSpend"),
                    F.count(F.lit(1)).alias("_lines"),
                    F.max("InvoiceDate").alias("LastPurchaseDate")))
    return grouped.select("CustomerID", "Country", "PurchaseFrequency", "TotalSpend",
                          (F.col("TotalSpend") / F.col("_lines")).alias("AvgOrderValue"), "LastPurchaseDate")


def segment(spend) -> F.Column:
    """High / Medium / Low Value by strict spend thresholds; null is Low."""
    spend = F.col(spend) if isinstance(spend, str) else spend
    return (F.when(spend > HIGH_VALUE_SPEND, F.lit("High Value"))
            .when(spend > MEDIUM_VALUE_SPEND, F.lit("Medium Value"))
            .otherwise(F.lit("Low Value")))


def customer_segments(metrics: DataFrame) -> DataFrame:
    """Each customer-country pair labelled by its total spend."""
    return metrics.select("CustomerID", "TotalSpend", segment("TotalSpend").alias("CustomerSegment"))


# The segment rule as SQL, for the catalog view over a published metrics table.
SEGMENT_CASE_SQL = (
    f"CASE WHEN TotalSpend > {HIGH_VALUE_SPEND} THEN 'High Value' "
    f"WHEN TotalSpend > {MEDIUM_VALUE_SPEND} THEN 'Medium Value' ELSE 'Low Value' END"
)


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

MONEY_SUM_SQL = "CAST(sum(CAST({} AS DECIMAL(38, 18))) AS DOUBLE)"
SALES_SUMMARY_SQL = f"""
SELECT Country, date_trunc('month', InvoiceDate) AS Month, count(DISTINCT InvoiceNo) AS TotalOrders,
       {MONEY_SUM_SQL.format('TotalAmount')} AS Revenue,
       {MONEY_SUM_SQL.format('TotalAmount')} / count(*) AS AverageOrderValue
FROM ({SILVER_SQL}) GROUP BY 1, 2
"""
SALES_SUMMARY_ORDER_BASIS_SQL = f"""
SELECT Country, date_trunc('month', InvoiceDate) AS Month, count(DISTINCT InvoiceNo) AS TotalOrders,
       {MONEY_SUM_SQL.format('TotalAmount')} AS Revenue,
       {MONEY_SUM_SQL.format('TotalAmount')} / count(DISTINCT InvoiceNo) AS AverageOrderValue
FROM ({SILVER_SQL}) GROUP BY 1, 2
"""
CUSTOMER_METRICS_SQL = f"""
SELECT CustomerID, Country, count(DISTINCT InvoiceNo) AS PurchaseFrequency,
       {MONEY_SUM_SQL.format('TotalAmount')} AS TotalSpend,
       {MONEY_SUM_SQL.format('TotalAmount')} / count(*) AS AvgOrderValue, max(InvoiceDate) AS LastPurchaseDate
FROM ({SILVER_SQL}) GROUP BY 1, 2
"""
CUSTOMER_SEGMENTS_SQL = f"""
SELECT CustomerID, TotalSpend, {SEGMENT_CASE_SQL} AS CustomerSegment FROM ({CUSTOMER_METRICS_SQL})
"""
