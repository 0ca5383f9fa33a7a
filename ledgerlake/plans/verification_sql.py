"""Equivalent SQL (DuckDB dialect) of the lake checks, publishing and exports,
over views ``invoice_lines`` and ``column_requirements``.
"""

from __future__ import annotations

from ledgerlake.operators.cleaning import SILVER_SQL
from ledgerlake.operators.marts import CUSTOMER_METRICS_SQL, CUSTOMER_SEGMENTS_SQL, SALES_SUMMARY_SQL
from ledgerlake.operators.star import (DIM_CUSTOMER_SQL, DIM_DATE_SQL, DIM_INVOICE_SQL, DIM_PRODUCT_SQL,
                                       FACT_SALES_SQL)
from ledgerlake.schemas import TABLE_COLUMNS

_SILVER_TYPES = [("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"), ("Quantity", "int"),
                 ("InvoiceDate", "timestamp"), ("UnitPrice", "double"), ("CustomerID", "bigint"),
                 ("Country", "string"), ("TotalAmount", "double")]
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count, count(*) > 0 AS passed FROM ({SILVER_SQL})" for c, t in _SILVER_TYPES)

_PRESENT = "(VALUES " + ", ".join(f"('{t}', '{c}')" for t, cols in TABLE_COLUMNS.items() for c in cols) + \
    ") AS p(table_name, column_name)"
_LAYERED = ("SELECT layer, column_name, position, CASE WHEN starts_with(layer, 'gold_') THEN substring(layer, 6) "
            "ELSE layer END AS table_name FROM column_requirements")
_MISSING = f"""
SELECT r.layer, r.table_name,
       coalesce(list(r.column_name ORDER BY r.position) FILTER (WHERE p.column_name IS NULL), []) AS missing_columns
FROM ({_LAYERED}) r LEFT JOIN {_PRESENT} ON p.table_name = r.table_name AND p.column_name = r.column_name
GROUP BY r.layer, r.table_name
"""
REQUIRED_COLUMNS_SQL = f"SELECT layer, missing_columns, len(missing_columns) = 0 AS passed FROM ({_MISSING})"

_TABLE_ROWS = f"""
SELECT 'silver' AS table_name, count(*) AS rows FROM ({SILVER_SQL})
UNION ALL SELECT 'sales_summary', count(*) FROM ({SALES_SUMMARY_SQL})
UNION ALL SELECT 'customer_metrics', count(*) FROM ({CUSTOMER_METRICS_SQL})
UNION ALL SELECT 'dim_customer', count(*) FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'dim_invoice', count(*) FROM ({DIM_INVOICE_SQL})
UNION ALL SELECT 'fact_sales', count(*) FROM ({FACT_SALES_SQL})
"""
LAKE_VERIFICATION_SQL = f"""
SELECT t.table_name,
       CASE WHEN t.rows = 0 THEN 'Invalid (Empty)' WHEN len(coalesce(m.missing_columns, [])) > 0
            THEN 'Invalid (Columns)' ELSE 'Valid' END AS status,
       t.rows, coalesce(m.missing_columns, []) AS missing_columns
FROM ({_TABLE_ROWS}) t LEFT JOIN ({_MISSING}) m ON m.table_name = t.table_name
"""
LAKE_VERDICT_SQL = f"""
SELECT coalesce(bool_and(status = 'Valid'), true) AS passed,
       coalesce(list(table_name ORDER BY table_name) FILTER (WHERE status <> 'Valid'), []) AS failing_tables
FROM ({LAKE_VERIFICATION_SQL})
"""
PUBLISH_TABLES_SQL = f"""
SELECT 'retail_views.sales_summary_table_view' AS object_name, count(*) AS rows FROM ({SALES_SUMMARY_SQL})
UNION ALL SELECT 'retail_views.customer_metrics_table_view', count(*) FROM ({CUSTOMER_METRICS_SQL})
"""
MARTS_PUBLISH_SQL = f"""
SELECT 'retail_views.sales_summary_table_view' AS object_name, 'table' AS kind, count(*) AS rows FROM ({SALES_SUMMARY_SQL})
UNION ALL SELECT 'retail_views.customer_metrics_table_view', 'table', count(*) FROM ({CUSTOMER_METRICS_SQL})
UNION ALL SELECT 'retail_views.customer_segments_table_view', 'view', count(*) FROM ({CUSTOMER_METRICS_SQL})
"""
PUBLISH_VIEW_SQL = CUSTOMER_SEGMENTS_SQL
CSV_EXPORT_SQL = SALES_SUMMARY_SQL
PARQUET_OVERWRITE_SQL = "SELECT * FROM invoice_lines WHERE Quantity IS NULL OR Quantity <= 0"
