"""Jobs for the cleaning steps, the star tables, the marts and the reports.

These jobs build their inputs as plans from the landed lines and return the
result without storing it; Spark reuses the one cleaning shuffle across the
branches of a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleaning, marts, reports, star
from ledgerlake.plans.lake import invoice_lines, silver_of
from ledgerlake.session import run_timestamp, use_lake_settings


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_lake_settings(spark)
    return invoice_lines(spark, tables_dir)


# Single cleaning steps over raw lines.

def drop_null_keys_job(spark, tables_dir):
    """Raw lines that have an invoice number, a stock code and a customer."""
    return cleaning.drop_null_keys(_raw(spark, tables_dir))


def fill_defaults_job(spark, tables_dir):
    """Raw lines with default description, quantity and price filled in."""
    return cleaning.fill_defaults(_raw(spark, tables_dir))


def dedup_by_key_job(spark, tables_dir):
    """One raw line per (InvoiceNo, StockCode) under the fixed survivor order."""
    return cleaning.dedup_by_key(_raw(spark, tables_dir))


def parse_timestamp_job(spark, tables_dir):
    """Invoice-date text beside its parsed timestamp."""
    return cleaning.parse_timestamp(_raw(spark, tables_dir)).select("InvoiceNo", "StockCode", "InvoiceDate",
                                                                    "InvoiceTime")


def line_amount_job(spark, tables_dir):
    """Quantity, price and their product per raw line."""
    return cleaning.line_amount(_raw(spark, tables_dir)).select("InvoiceNo", "StockCode", "Quantity", "UnitPrice",
                                                                "TotalAmount")


def filter_positive_job(spark, tables_dir):
    """Raw lines with a positive quantity and price."""
    return cleaning.filter_positive(_raw(spark, tables_dir))


def cleaning_funnel_job(spark, tables_dir):
    """Raw, kept and dropped line counts per cleaning rule."""
    return cleaning.cleaning_funnel(_raw(spark, tables_dir))


def project_rename_job(spark, tables_dir):
    """Silver under warehouse column names."""
    return star.project_rename(silver_of(spark, tables_dir))


def preview_rows_job(spark, tables_dir):
    """First five silver rows by key."""
    return reports.preview_rows(silver_of(spark, tables_dir), 5)


# Star tables.

def dim_customer_job(spark, tables_dir):
    """Customer dimension: distinct (CustomerID, Country) pairs of silver."""
    return star.dim_customer(silver_of(spark, tables_dir), run_timestamp())


def dim_product_job(spark, tables_dir):
    """Product dimension: distinct (stock_code, description, unit_price) triples of silver."""
    return star.dim_product(silver_of(spark, tables_dir), run_timestamp())


def dim_date_job(spark, tables_dir):
    """Date dimension: the calendar days of silver with their attributes."""
    return star.dim_date(silver_of(spark, tables_dir), run_timestamp())


def dim_invoice_job(spark, tables_dir):
    """Invoice dimension: distinct invoice numbers typed Return or Regular."""
    return star.dim_invoice(silver_of(spark, tables_dir), run_timestamp())


def fact_sales_job(spark, tables_dir):
    """Sales fact: silver lines with a known date, keyed by date_id."""
    return star.fact_sales(silver_of(spark, tables_dir), run_timestamp())


def _star(spark, tables_dir):
    return star.star_schema(silver_of(spark, tables_dir), run_timestamp())


# Marts.

def sales_summary_job(spark, tables_dir):
    """Monthly orders, revenue and average line value per country."""
    return marts.sales_summary(silver_of(spark, tables_dir))


def sales_summary_order_basis_job(spark, tables_dir):
    """Monthly country sales with the average value per order."""
    return marts.sales_summary(silver_of(spark, tables_dir), basis="order")


def customer_metrics_job(spark, tables_dir):
    """Orders, spend, average line value and last purchase per customer and country."""
    return marts.customer_metrics(silver_of(spark, tables_dir))


def customer_segments_job(spark, tables_dir):
    """Each customer-country pair labelled High, Medium or Low Value."""
    return marts.customer_segments(marts.customer_metrics(silver_of(spark, tables_dir)))


# Reports.

def daily_sales_job(spark, tables_dir):
    """Lines, invoices, units and revenue per sales day of the star schema."""
    s = _star(spark, tables_dir)
    return reports.daily_sales(s["fact_sales"], s["dim_date"])


def revenue_by_quarter_and_type_job(spark, tables_dir):
    """Invoices, lines and revenue per year, quarter and invoice type."""
    s = _star(spark, tables_dir)
    return reports.revenue_by_quarter_and_type(s["fact_sales"], s["dim_date"], s["dim_invoice"])


def weekday_revenue_job(spark, tables_dir):
    """Sales days, lines, revenue and revenue per day for each day of the week."""
    s = _star(spark, tables_dir)
    return reports.weekday_revenue(s["fact_sales"], s["dim_date"])


def top_customers_by_spend_job(spark, tables_dir):
    """The ten customer-country pairs with the highest spend."""
    return reports.top_customers_by_spend(marts.customer_metrics(silver_of(spark, tables_dir)), 10)


def top_products_by_revenue_job(spark, tables_dir):
    """The twenty stock codes with the highest revenue."""
    return reports.top_products_by_revenue(_star(spark, tables_dir)["fact_sales"], 20)


def country_segment_mix_job(spark, tables_dir):
    """Customers and spend per country and value segment."""
    return reports.country_segment_mix(marts.customer_metrics(silver_of(spark, tables_dir)))


def product_variants_job(spark, tables_dir):
    """Stock codes held under more than one description or price."""
    return reports.product_variants(_star(spark, tables_dir)["dim_product"])


def customer_country_conflicts_job(spark, tables_dir):
    """Customers seen under two or more countries in silver."""
    return reports.customer_country_conflicts(silver_of(spark, tables_dir))


def describe_by_country_job(spark, tables_dir):
    """Distribution of silver line amounts per country."""
    return reports.describe_by_country(silver_of(spark, tables_dir))


def price_outliers_job(spark, tables_dir):
    """Silver lines priced outside their stock code's 1.5-IQR fences."""
    return reports.price_outliers(silver_of(spark, tables_dir))


def late_arrivals_job(spark, tables_dir):
    """Per landing day, lines and lines landing over a day after their invoice time."""
    return reports.late_arrivals(_raw(spark, tables_dir))


def returns_by_country_month_job(spark, tables_dir):
    """Returned units and value per country and month from raw credit notes."""
    return reports.returns_by_country_month(_raw(spark, tables_dir))


# Customer and product behaviour.

def cohort_retention_job(spark, tables_dir):
    """Monthly cohorts of first purchase and their activity in later months."""
    from ledgerlake.operators.customers import cohort_retention
    return cohort_retention(silver_of(spark, tables_dir))


def rfm_scores_job(spark, tables_dir):
    """Recency, frequency and monetary scores per customer-country pair."""
    from ledgerlake.operators.customers import rfm_scores
    return rfm_scores(silver_of(spark, tables_dir))


def product_return_rate_job(spark, tables_dir):
    """Returned over sold units per stock code, from raw lines."""
    from ledgerlake.operators.customers import product_return_rate
    return product_return_rate(_raw(spark, tables_dir))


def basket_size_distribution_job(spark, tables_dir):
    """Invoices and revenue per basket size."""
    from ledgerlake.operators.customers import basket_size_distribution
    return basket_size_distribution(silver_of(spark, tables_dir))


def country_month_growth_job(spark, tables_dir):
    """Month-over-month revenue change per country."""
    from ledgerlake.operators.customers import country_month_growth
    return country_month_growth(marts.sales_summary(silver_of(spark, tables_dir)))
