"""Checking the lake before the warehouse load, and publishing its marts.

The check covers silver, both marts and the five star tables: each must be
readable, non-empty and carry its required columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators import marts, quality
from ledgerlake.operators.star import star_schema
from ledgerlake.plans.lake import invoice_lines, silver_of, store_silver, write_all
from ledgerlake.schemas import COLUMN_REQUIREMENTS, SALES_SUMMARY, STAR_TABLES
from ledgerlake.session import ensure_checkpoint_dir, new_run_dir, run_timestamp, use_lake_settings
from ledgerlake.sources import catalog
from ledgerlake.sources.files import csv_scan, csv_write, parquet_overwrite, parquet_scan, read_table

CHECKED_TABLES = ["silver", "sales_summary", "customer_metrics"] + STAR_TABLES


class LakeCheckFailed(RuntimeError):
    """Raised when a checked lake table is not Valid."""


def lake_paths(lake_root: str, names: list[str]) -> dict[str, str]:
    """Folder of each named table: silver at the root, the rest under gold/."""
    return {n: f"{lake_root}/silver" if n == "silver" else f"{lake_root}/gold/{n}" for n in names}


def build_checked_lake(spark: SparkSession, tables_dir: str, lake_root: str) -> None:
    """Writes silver, the star schema and the two marts below ``lake_root``."""
    use_lake_settings(spark)
    store_silver(invoice_lines(spark, tables_dir), f"{lake_root}/silver")
    silver = parquet_scan(spark, f"{lake_root}/silver")
    tables = star_schema(silver, run_timestamp())
    tables.update({"sales_summary": marts.sales_summary(silver), "customer_metrics": marts.customer_metrics(silver)})
    write_all({name: (df, f"{lake_root}/gold/{name}") for name, df in tables.items()})


def verify_lake(spark: SparkSession, lake_root: str, requirements: DataFrame,
                names: list[str] = CHECKED_TABLES) -> DataFrame:
    """Status, rows and missing columns of each checked table of the lake."""
    tables = quality.open_tables(spark, lake_paths(lake_root, names))
    return quality.verify_tables(requirements, tables, {n: quality.table_layer(n) for n in names})


def require_valid(report: DataFrame) -> DataFrame:
    """Returns the report, raising if any table is not Valid."""
    bad = [r["table_name"] for r in report.where(F.col("status") != quality.VALID).select("table_name").collect()]
    if bad:
        raise LakeCheckFailed(f"lake tables not valid: {sorted(bad)}")
    return report


def _requirements(spark, tables_dir):
    return read_table(spark, tables_dir, "column_requirements", COLUMN_REQUIREMENTS)


def lake_verification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the lake from the landed lines and checks it; fails unless all are Valid."""
    lake = new_run_dir(spark, "lake_verification")
    build_checked_lake(spark, tables_dir, lake)
    report = verify_lake(spark, lake, _requirements(spark, tables_dir))
    report.write.mode("overwrite").parquet(f"{lake}/verification_report")
    return require_valid(parquet_scan(spark, f"{lake}/verification_report"))


def lake_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pass/fail row for a freshly built lake."""
    lake = new_run_dir(spark, "lake_verdict")
    build_checked_lake(spark, tables_dir, lake)
    return quality.verdict(verify_lake(spark, lake, _requirements(spark, tables_dir)))


def required_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required columns of silver, the star tables and the marts."""
    from ledgerlake.operators import star
    silver = silver_of(spark, tables_dir)
    tables = {"silver": silver, **star.star_schema(silver, run_timestamp()),
              "sales_summary": marts.sales_summary(silver), "customer_metrics": marts.customer_metrics(silver)}
    return quality.required_columns(_requirements(spark, tables_dir), tables)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of the silver rows."""
    return quality.quality_report(silver_of(spark, tables_dir))


# Publishing ----------------------------------------------------------------

def _marts(spark, tables_dir):
    """Both marts over one stored copy of the silver columns they read."""
    ensure_checkpoint_dir(spark)
    silver = silver_of(spark, tables_dir).select(
        "InvoiceNo", "InvoiceDate", "CustomerID", "Country", "TotalAmount").checkpoint()
    return marts.sales_summary(silver), marts.customer_metrics(silver)


def _counts(spark, objects: list[tuple[str, str]]) -> DataFrame:
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "rows") for name, kind in objects]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes both marts as catalog tables; row counts read through the catalog."""
    sales, metrics = _marts(spark, tables_dir)
    names = catalog.publish_tables(spark, sales, metrics, location=new_run_dir(spark, "catalog"))
    return _counts(spark, [(names["sales"], "table"), (names["metrics"], "table")]).drop("kind")


def publish_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the metrics table and the segment view; returns the view's rows."""
    metrics = marts.customer_metrics(silver_of(spark, tables_dir))
    catalog.publish_table(spark, metrics, catalog.METRICS_TABLE, location=new_run_dir(spark, "catalog"))
    return spark.table(catalog.publish_view(spark))


def marts_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes both marts and the segment view; object names, kinds and rows."""
    sales, metrics = _marts(spark, tables_dir)
    names = catalog.publish_tables(spark, sales, metrics, location=new_run_dir(spark, "catalog"))
    view = catalog.publish_view(spark)
    return _counts(spark, [(names["sales"], "table"), (names["metrics"], "table"), (view, "view")])


def csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the monthly sales mart as CSV and reads the export back."""
    sales = marts.sales_summary(silver_of(spark, tables_dir))
    folder = f"{new_run_dir(spark, 'csv_export')}/sales_summary"
    csv_write(sales, folder)
    return csv_scan(spark, folder, SALES_SUMMARY)


def parquet_overwrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes positive-quantity lines, overwrites them with the rest, reads back."""
    use_lake_settings(spark)
    raw = invoice_lines(spark, tables_dir)
    folder = f"{new_run_dir(spark, 'parquet_overwrite')}/lines"
    parquet_overwrite(raw.where(F.col("Quantity") > 0), folder)
    parquet_overwrite(raw.where(F.col("Quantity").isNull() | (F.col("Quantity") <= 0)), folder)
    return parquet_scan(spark, folder)
