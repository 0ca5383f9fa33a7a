"""Publishing marts in the session catalog for BI tools.

Targets live in one namespace.  Older objects under the published names are
dropped by their own kind (a view with DROP VIEW, a table with DROP TABLE)
before the new ones are saved, so a rerun replaces a view by a table or the
reverse without failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.marts import SEGMENT_CASE_SQL

NAMESPACE = "retail_views"
SALES_TABLE = "sales_summary_table_view"
METRICS_TABLE = "customer_metrics_table_view"
SEGMENTS_VIEW = "customer_segments_table_view"


def ensure_namespace(spark: SparkSession, namespace: str = NAMESPACE, location: str | None = None) -> None:
    """Creates the namespace if missing, at ``location`` when one is given."""
    if spark.catalog.databaseExists(namespace):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def drop_stale(spark: SparkSession, qualified: str) -> None:
    """Drops an existing object of this name according to its kind."""
    if not spark.catalog.tableExists(qualified):
        return
    kind = spark.catalog.getTable(qualified).tableType
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {qualified}")


def publish_table(spark: SparkSession, df: DataFrame, table: str, namespace: str = NAMESPACE,
                  location: str | None = None) -> str:
    """Saves ``df`` as a managed table in place of any older object; returns its qualified name."""
    ensure_namespace(spark, namespace, location)
    name = f"{namespace}.{table}"
    drop_stale(spark, name)
    df.write.mode("overwrite").saveAsTable(name)
    return name


def publish_tables(spark: SparkSession, sales: DataFrame, metrics: DataFrame, namespace: str = NAMESPACE,
                   location: str | None = None) -> dict[str, str]:
    """Saves the two marts as managed tables; returns their qualified names."""
    return {"sales": publish_table(spark, sales, SALES_TABLE, namespace, location),
            "metrics": publish_table(spark, metrics, METRICS_TABLE, namespace, location)}


def publish_view(spark: SparkSession, namespace: str = NAMESPACE) -> str:
    """Creates or replaces the customer segment view over the published metrics table."""
    view = f"{namespace}.{SEGMENTS_VIEW}"
    if spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType != "VIEW":
        spark.sql(f"DROP TABLE IF EXISTS {view}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT CustomerID, TotalSpend, {SEGMENT_CASE_SQL} AS CustomerSegment "
              f"FROM {namespace}.{METRICS_TABLE}")
    return view
