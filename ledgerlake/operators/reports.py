"""Analytic reports over silver, the star schema and raw lines.

Facts are aggregated to the grain of the dimension before they are joined, so
the joins only ever see one row per day, invoice or date key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import month_start, parse_invoice_time
from ledgerlake.functions.numbers import EXACT_MONEY, exact_sum
from ledgerlake.operators.cleaning import INVOICE_TIME_SQL, SILVER_SQL
from ledgerlake.operators.marts import CUSTOMER_METRICS_SQL, MONEY_SUM_SQL, SEGMENT_CASE_SQL, segment
from ledgerlake.operators.star import DIM_DATE_SQL, DIM_INVOICE_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL
from ledgerlake.operators.quantiles import describe, exact_quantiles
from ledgerlake.session import ensure_checkpoint_dir


def _money(c: str) -> F.Column:
    return F.sum(F.col(c).cast(EXACT_MONEY))


def daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, invoices, units and revenue per sales day."""
    per_day = fact.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_id").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"), exact_sum("total_amount").alias("revenue"))
    days = dates.select("date_id", "full_date", "day_name")
    return per_day.join(days, "date_id", "inner").select(
        "date_id", "full_date", "day_name", "lines", "invoices", "units", "revenue")


def revenue_by_quarter_and_type(fact: DataFrame, dates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices, lines and revenue per (year, quarter, invoice_type)."""
    per_invoice_day = fact.groupBy("invoice_id", "date_id").agg(
        F.count(F.lit(1)).alias("_lines"), _money("total_amount").alias("_revenue"))
    typed = (per_invoice_day
             .join(invoices.select("invoice_id", "invoice_type"), "invoice_id", "inner")
             .join(dates.select("date_id", "year", "quarter"), "date_id", "inner"))
    return (typed.groupBy("year", "quarter", "invoice_type")
            .agg(F.count_distinct("invoice_id").alias("invoices"), F.sum("_lines").cast("bigint").alias("lines"),
                 F.sum("_revenue").cast("double").alias("revenue")))


def weekday_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales days, lines and revenue per day of the week, and revenue per day."""
    per_day = fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("_lines"), _money("total_amount").alias("_rev"))
    joined = per_day.join(dates.select("date_id", "full_date", "day_of_week", "day_name"), "date_id", "inner")
    out = joined.groupBy("day_of_week", "day_name").agg(
        F.count_distinct("full_date").alias("sales_days"), F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_rev").cast("double").alias("revenue"))
    return out.select("day_of_week", "day_name", "sales_days", "lines", "revenue",
                      (F.col("revenue") / F.col("sales_days")).alias("revenue_per_day"))


def _ranked_top(df: DataFrame, order: list[F.Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans as a per-partition top-n merged once, so
    only n rows per partition move; the rank is numbered over those n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_customers_by_spend(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer-country pairs with the highest total spend."""
    order = [F.col("TotalSpend").desc_nulls_last(), F.col("CustomerID").asc_nulls_last(),
             F.col("Country").asc_nulls_last()]
    ranked = _ranked_top(metrics.select("CustomerID", "Country", "TotalSpend", "PurchaseFrequency"), order, n)
    return ranked.select("rank", "CustomerID", "Country", "TotalSpend", "PurchaseFrequency")


def top_products_by_revenue(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stock codes with the highest revenue."""
    per_code = fact.groupBy("stock_code").agg(
        exact_sum("total_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("invoice_id").alias("invoices"))
    order = [F.col("revenue").desc_nulls_last(), F.col("stock_code").asc_nulls_last()]
    return _ranked_top(per_code, order, n).select("rank", "stock_code", "revenue", "units", "invoices")


def country_segment_mix(metrics: DataFrame) -> DataFrame:
    """Customers and their spend per (Country, CustomerSegment)."""
    return (metrics.select("Country", segment("TotalSpend").alias("CustomerSegment"), "TotalSpend")
            .groupBy("Country", "CustomerSegment")
            .agg(F.count(F.lit(1)).alias("customers"), exact_sum("TotalSpend").alias("spend")))


def product_variants(products: DataFrame) -> DataFrame:
    """Stock codes held under more than one description or price."""
    return (products.groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("variants"), F.count_distinct("description").alias("descriptions"),
                 F.count_distinct("unit_price").alias("prices"))
            .where(F.col("variants") > 1))


def customer_country_conflicts(silver: DataFrame) -> DataFrame:
    """Customers seen under two or more distinct non-null countries."""
    pairs = silver.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("_lines"))
    per_customer = pairs.groupBy("CustomerID").agg(
        F.sort_array(F.collect_list("Country")).alias("countries"), F.sum("_lines").cast("bigint").alias("lines"))
    return per_customer.where(F.size("countries") >= 2).select("CustomerID", "countries", "lines")


HOUR_MICROS = 3_600_000_000


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per landing day: lines, lines landing over 24 hours late, and the largest lag."""
    lag = (F.unix_micros("ReceivedAt") - F.unix_micros("_t"))
    timed = raw.select("ReceivedAt", parse_invoice_time("InvoiceDate").alias("_t")).where(F.col("_t").isNotNull())
    return (timed.select(F.to_date("ReceivedAt").alias("landing_date"), lag.alias("_lag"))
            .groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_lag") > 24 * HOUR_MICROS).alias("late_lines"),
                 (F.max("_lag") / F.lit(float(HOUR_MICROS))).alias("max_lag_hours")))


def returns_by_country_month(raw: DataFrame) -> DataFrame:
    """Returned units and value per (Country, Month) from raw credit-note lines."""
    t = parse_invoice_time("InvoiceDate")
    returns = raw.where(F.col("InvoiceNo").startswith("C") & t.isNotNull() & F.col("Quantity").isNotNull()
                        & F.col("UnitPrice").isNotNull() & ~F.isnan("UnitPrice"))
    return (returns.select("Country", month_start(t).alias("Month"), "InvoiceNo", "Quantity",
                           (F.col("Quantity") * F.col("UnitPrice")).alias("_amount"))
            .groupBy("Country", "Month")
            .agg(F.count_distinct("InvoiceNo").alias("return_invoices"), F.count(F.lit(1)).alias("return_lines"),
                 (-F.sum("Quantity")).cast("bigint").alias("units_returned"),
                 (-exact_sum("_amount")).alias("value_returned")))


def describe_by_country(silver: DataFrame) -> DataFrame:
    """Distribution of line amounts per Country."""
    return describe(silver, ["Country"], "TotalAmount")


def price_outliers(silver: DataFrame) -> DataFrame:
    """Silver lines priced outside the 1.5-IQR fences of their own stock code.

    The three needed silver columns are stored once by a checkpoint, so the
    cleaning runs once for both the fences and the lines.  The fences are one
    row per stock code; adaptive execution broadcasts them when their measured
    size allows and otherwise splits hot codes.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    lines = silver.select("InvoiceNo", "StockCode", "UnitPrice").checkpoint(eager=True)
    q = exact_quantiles(lines, ["StockCode"], "UnitPrice", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("StockCode", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    joined = lines.join(fences, "StockCode", "inner")
    return joined.where((F.col("UnitPrice") < F.col("lower_fence")) | (F.col("UnitPrice") > F.col("upper_fence"))
                        ).select("InvoiceNo", "StockCode", "UnitPrice", "q1", "q3", "lower_fence", "upper_fence")


def preview_rows(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` silver rows by InvoiceNo, then StockCode (code point order)."""
    return silver.orderBy(F.col("InvoiceNo").asc_nulls_last(), F.col("StockCode").asc_nulls_last()).limit(n)


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

DAILY_SALES_SQL = f"""
SELECT f.date_id, d.full_date, d.day_name, count(*) AS lines, count(DISTINCT f.invoice_id) AS invoices,
       CAST(sum(f.quantity) AS BIGINT) AS units, {MONEY_SUM_SQL.format('f.total_amount')} AS revenue
FROM ({FACT_SALES_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.date_id = d.date_id
GROUP BY 1, 2, 3
"""
REVENUE_BY_QUARTER_AND_TYPE_SQL = f"""
SELECT d.year, d.quarter, i.invoice_type, count(DISTINCT f.invoice_id) AS invoices, count(*) AS lines,
       {MONEY_SUM_SQL.format('f.total_amount')} AS revenue
FROM ({FACT_SALES_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.date_id = d.date_id
JOIN ({DIM_INVOICE_SQL}) i ON f.invoice_id = i.invoice_id
GROUP BY 1, 2, 3
"""
WEEKDAY_REVENUE_SQL = f"""
SELECT d.day_of_week, d.day_name, count(DISTINCT d.full_date) AS sales_days, count(*) AS lines,
       {MONEY_SUM_SQL.format('f.total_amount')} AS revenue,
       {MONEY_SUM_SQL.format('f.total_amount')} / count(DISTINCT d.full_date) AS revenue_per_day
FROM ({FACT_SALES_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.date_id = d.date_id
GROUP BY 1, 2
"""
TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSpend DESC, CustomerID ASC NULLS LAST, Country ASC NULLS LAST) AS INTEGER)
       AS rank, CustomerID, Country, TotalSpend, PurchaseFrequency
FROM ({CUSTOMER_METRICS_SQL}) ORDER BY rank LIMIT 10
"""
TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC) AS INTEGER) AS rank, stock_code, revenue,
       units, invoices
FROM (SELECT stock_code, {MONEY_SUM_SQL.format('total_amount')} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
             count(DISTINCT invoice_id) AS invoices FROM ({FACT_SALES_SQL}) GROUP BY 1)
ORDER BY rank LIMIT 20
"""
COUNTRY_SEGMENT_MIX_SQL = f"""
SELECT Country, {SEGMENT_CASE_SQL} AS CustomerSegment, count(*) AS customers,
       {MONEY_SUM_SQL.format('TotalSpend')} AS spend
FROM ({CUSTOMER_METRICS_SQL}) GROUP BY 1, 2
"""
PRODUCT_VARIANTS_SQL = f"""
SELECT stock_code, count(*) AS variants, count(DISTINCT description) AS descriptions,
       count(DISTINCT unit_price) AS prices
FROM ({DIM_PRODUCT_SQL}) GROUP BY 1 HAVING count(*) > 1
"""
CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
SELECT CustomerID, list_sort(list(DISTINCT Country) FILTER (WHERE Country IS NOT NULL)) AS countries,
       count(*) AS lines
FROM ({SILVER_SQL}) GROUP BY 1 HAVING count(DISTINCT Country) >= 2
"""
LATE_ARRIVALS_SQL = f"""
SELECT CAST(ReceivedAt AT TIME ZONE 'UTC' AS DATE) AS landing_date, count(*) AS lines,
       count(*) FILTER (WHERE lag_us > 86400000000) AS late_lines, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM (SELECT ReceivedAt, epoch_us(ReceivedAt) - epoch_us(CAST({INVOICE_TIME_SQL} AS TIMESTAMP)) AS lag_us
      FROM invoice_lines WHERE {INVOICE_TIME_SQL} IS NOT NULL)
GROUP BY 1
"""
RETURNS_BY_COUNTRY_MONTH_SQL = f"""
SELECT Country, date_trunc('month', t) AS Month, count(DISTINCT InvoiceNo) AS return_invoices,
       count(*) AS return_lines, CAST(-sum(Quantity) AS BIGINT) AS units_returned,
       -{MONEY_SUM_SQL.format('Quantity * UnitPrice')} AS value_returned
FROM (SELECT *, {INVOICE_TIME_SQL} AS t FROM invoice_lines)
WHERE starts_with(InvoiceNo, 'C') AND t IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
      AND NOT isnan(UnitPrice)
GROUP BY 1, 2
"""
DESCRIBE_BY_COUNTRY_SQL = f"""
SELECT Country, count(TotalAmount) AS count, avg(TotalAmount) AS mean, stddev_samp(TotalAmount) AS std,
       min(TotalAmount) AS min, quantile_cont(TotalAmount, 0.25) AS p25, quantile_cont(TotalAmount, 0.5) AS p50,
       quantile_cont(TotalAmount, 0.75) AS p75, max(TotalAmount) AS max
FROM ({SILVER_SQL}) GROUP BY 1
"""
PRICE_OUTLIERS_SQL = f"""
WITH s AS ({SILVER_SQL}),
q AS (SELECT StockCode, quantile_cont(UnitPrice, 0.25) AS q1, quantile_cont(UnitPrice, 0.75) AS q3
      FROM s GROUP BY 1)
SELECT s.InvoiceNo, s.StockCode, s.UnitPrice, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence,
       q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM s JOIN q ON s.StockCode = q.StockCode
WHERE s.UnitPrice < q.q1 - 1.5 * (q.q3 - q.q1) OR s.UnitPrice > q.q3 + 1.5 * (q.q3 - q.q1)
"""
PREVIEW_ROWS_SQL = f"SELECT * FROM ({SILVER_SQL}) ORDER BY InvoiceNo, StockCode LIMIT 5"
