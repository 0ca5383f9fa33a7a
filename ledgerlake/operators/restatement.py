"""What the lake said at earlier times, when fewer lines had landed.

The survivor of an invoice line can change whenever more of its lines land.
One pass keeps every survivor with the time it stood: lines are first reduced to
one per (invoice, product, landing period), then a running best over those few
rows tells which line stood at the end of each period.  No period is rebuilt on
its own.  Two reports read this history: how months changed after they closed,
and what each landing day changes in the sales fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import date_key, month_start, parse_invoice_time
from ledgerlake.functions.numbers import EXACT_MONEY
from ledgerlake.functions.ordering import first_per_key, first_row
from ledgerlake.operators.cleaning import (FILLED_SQL, HAS_KEYS_SQL, INVOICE_TIME_SQL, LINE_KEY, SURVIVOR_ORDER,
                                           SURVIVOR_ORDER_SQL, drop_null_keys, fill_defaults, filter_positive, line_amount)
from ledgerlake.operators.marts import MONEY_SUM_SQL, SALES_SUMMARY_SQL
from ledgerlake.schemas import BUSINESS_COLUMNS

# Lines without a landing time are taken to land after every close.
NEVER = "9999-12-01"


def standing_lines(raw: DataFrame, period: str) -> DataFrame:
    """Surviving lines with the periods in which they stood: from ``landed`` until before ``replaced``.

    ``period`` is 'day' or 'month'; ``replaced`` is null for lines that still
    stand.  The positive lines that stand at one time are the silver layer as it
    was at the end of that period.
    """
    landed = F.coalesce(F.date_trunc(period, "ReceivedAt"), F.lit(NEVER).cast("timestamp"))
    lines = fill_defaults(drop_null_keys(raw.select(*BUSINESS_COLUMNS, landed.alias("landed"))))
    monthly = first_per_key(lines, [*LINE_KEY, "landed"], SURVIVOR_ORDER)
    so_far = Window.partitionBy(*LINE_KEY).orderBy("landed")
    best = first_row(monthly, SURVIVOR_ORDER, [c for c in BUSINESS_COLUMNS if c not in LINE_KEY])
    standing = monthly.select(*LINE_KEY, "landed", F.lead("landed").over(so_far).alias("replaced"),
                              best.over(so_far).alias("best")).select(*LINE_KEY, "landed", "replaced", "best._row.*")
    return line_amount(standing.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate")))


def month_close_restatement(raw: DataFrame) -> DataFrame:
    """Orders and revenue per (Country, Month) at the month's close and now.

    A month closes when the next one begins; its closing figures come from the
    lines that had landed by then.  A figure is 0 where there were no sales, and
    lines without a known time are left out.
    """
    month = month_start("InvoiceDate")
    at_close = (F.col("landed") <= month) & (F.col("replaced").isNull() | (F.col("replaced") > month))
    amount = F.col("TotalAmount").cast(EXACT_MONEY)
    lines = filter_positive(standing_lines(raw, "month")).where(F.col("InvoiceDate").isNotNull()).select(
        "Country", month.alias("Month"), "InvoiceNo", amount.alias("amount"), at_close.alias("closing"),
        F.col("replaced").isNull().alias("final")).where("closing or final")
    invoices = lines.groupBy("Country", "Month", "InvoiceNo").agg(
        *[F.bool_or(mart).alias(mart) for mart in ("closing", "final")],
        *[F.sum(F.when(F.col(mart), F.col("amount"))).alias(f"{mart}_amount") for mart in ("closing", "final")])
    figures = [column for mart in ("closing", "final") for column in (
        F.count_if(F.col(mart)).alias(f"{mart}_orders"),
        F.coalesce(F.sum(f"{mart}_amount").cast("double"), F.lit(0.0)).alias(f"{mart}_revenue"))]
    return invoices.groupBy("Country", "Month").agg(*figures)


FACT_VALUES = ["customer_id", "date_id", "quantity", "unit_price", "total_amount"]


def fact_sales_changes(raw: DataFrame) -> DataFrame:
    """What each landing day inserts, updates and deletes in the sales fact table.

    One row per day and (invoice_id, stock_code) whose fact row differs from the
    day before; a delete has null values.  A line that lands again unchanged
    brings no row.  Applied in day order to an empty table, the changes give the
    fact table over all lines.
    """
    fact = F.when((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & F.col("InvoiceDate").isNotNull(), F.struct(
        F.col("CustomerID").alias("customer_id"), date_key("InvoiceDate").alias("date_id"),
        F.col("Quantity").alias("quantity"), F.col("UnitPrice").alias("unit_price"), F.col("TotalAmount").alias("total_amount")))
    in_time = Window.partitionBy(*LINE_KEY).orderBy("landed")
    states = standing_lines(raw, "day").select(*LINE_KEY, "landed", fact.alias("fact"))
    changes = states.withColumn("before", F.lag("fact").over(in_time)).where(~F.col("fact").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("fact").isNull(), "delete").otherwise("update")
    return changes.select(F.to_date("landed").alias("feed_date"), change.alias("change"), F.col("InvoiceNo").alias("invoice_id"),
                          F.col("StockCode").alias("stock_code"), *[f"fact.{c}" for c in FACT_VALUES])


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``: every closing mart is rebuilt on its own.

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', {INVOICE_TIME_SQL}) AS mart FROM invoice_lines),
landed AS (
  SELECT mart, f.*, row_number() OVER (PARTITION BY mart, InvoiceNo, StockCode ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
  FROM months JOIN ({FILLED_SQL}) f ON f.ReceivedAt < mart + INTERVAL 1 MONTH WHERE {HAS_KEYS_SQL}),
closing AS (
  SELECT Country, mart AS Month, count(DISTINCT InvoiceNo) AS orders,
         {MONEY_SUM_SQL.format('Quantity * UnitPrice')} AS revenue
  FROM landed WHERE rn = 1 AND Quantity > 0 AND UnitPrice > 0 AND date_trunc('month', {INVOICE_TIME_SQL}) = mart
  GROUP BY 1, 2),
final AS (SELECT * FROM ({SALES_SUMMARY_SQL}) WHERE Month IS NOT NULL)
SELECT coalesce(f.Country, c.Country) AS Country, coalesce(f.Month, c.Month) AS Month,
       coalesce(c.orders, 0) AS closing_orders, coalesce(c.revenue, 0.0) AS closing_revenue,
       coalesce(f.TotalOrders, 0) AS final_orders, coalesce(f.Revenue, 0.0) AS final_revenue
FROM final f FULL JOIN closing c ON f.Country IS NOT DISTINCT FROM c.Country AND f.Month = c.Month
"""

# Every invoice line's survivor is looked up again on each day on which the line landed.
FACT_SALES_CHANGES_SQL = f"""
WITH filled AS (SELECT *, CAST(ReceivedAt AS DATE) AS landed FROM ({FILLED_SQL}) WHERE {HAS_KEYS_SQL}),
days AS (SELECT DISTINCT InvoiceNo, StockCode, landed AS feed_date FROM filled),
standing AS (
  SELECT d.feed_date, f.* FROM days d JOIN filled f
    ON f.InvoiceNo = d.InvoiceNo AND f.StockCode = d.StockCode AND f.landed <= d.feed_date
  QUALIFY row_number() OVER (PARTITION BY f.InvoiceNo, f.StockCode, d.feed_date ORDER BY {SURVIVOR_ORDER_SQL}) = 1),
facts AS (
  SELECT feed_date, InvoiceNo, StockCode,
         CASE WHEN Quantity > 0 AND UnitPrice > 0 AND {INVOICE_TIME_SQL} IS NOT NULL THEN
           {{'customer_id': CustomerID, 'date_id': CAST(strftime({INVOICE_TIME_SQL}, '%Y%m%d') AS INTEGER),
             'quantity': Quantity, 'unit_price': UnitPrice, 'total_amount': Quantity * UnitPrice}} END AS fact
  FROM standing),
changes AS (SELECT *, lag(fact) OVER (PARTITION BY InvoiceNo, StockCode ORDER BY feed_date) AS before FROM facts)
SELECT feed_date, CASE WHEN before IS NULL THEN 'insert' WHEN fact IS NULL THEN 'delete' ELSE 'update' END AS change,
       InvoiceNo AS invoice_id, StockCode AS stock_code, fact.customer_id, fact.date_id, fact.quantity, fact.unit_price,
       fact.total_amount
FROM changes WHERE fact IS DISTINCT FROM before
"""
