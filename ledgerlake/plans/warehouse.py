"""Full refresh of the star schema into a relational warehouse.

Targets are emptied child-first (the fact table, then the dimensions) and
loaded parent-first (dimensions, then the fact table), so foreign keys hold
at every step.  Emptying uses a caller-supplied statement runner, since
Spark's JDBC writer cannot delete; a missing target is created by the first
write.  Every load is read back and counted, and the first failure stops the
refresh with an error.  The refresh is not atomic across tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.schemas import STAR_TABLES
from ledgerlake.sources.jdbc import Warehouse, jdbc_scan, jdbc_write

LOAD_ORDER = STAR_TABLES
EMPTY_ORDER = ["fact_sales", "dim_customer", "dim_product", "dim_date", "dim_invoice"]


class WarehouseLoadFailed(RuntimeError):
    """Raised at the first table that fails to load or to verify."""


def warehouse_refresh(spark: SparkSession, gold: dict[str, DataFrame], warehouse: Warehouse,
                      empty_table: Callable[[str], None] | None = None,
                      table_exists: Callable[[str], bool] | None = None) -> DataFrame:
    """Empties and reloads the five star tables; returns source and loaded counts."""
    existing = {t for t in LOAD_ORDER if table_exists is None or table_exists(t)}
    if empty_table is not None:
        for table in EMPTY_ORDER:
            if table in existing:
                empty_table(table)
    results = []
    for order, table in enumerate(LOAD_ORDER, start=1):
        source = gold[table]
        source_rows = source.count()
        mode = "append" if (empty_table is not None and table in existing) else "overwrite"
        if not jdbc_write(source, warehouse, table, mode=mode):
            raise WarehouseLoadFailed(f"loading {table} failed")
        loaded = jdbc_scan(spark, warehouse, table).count()
        results.append((table, order, source_rows, loaded))
        if loaded != source_rows:
            raise WarehouseLoadFailed(f"{table}: {source_rows} rows in the lake, {loaded} in the warehouse")
    return spark.createDataFrame(results, "table_name string, load_order int, source_rows bigint, loaded_rows bigint")


def load_reconciliation(refresh_report: DataFrame) -> DataFrame:
    """Source and loaded row counts per table, with whether they match."""
    return refresh_report.select("table_name", "source_rows", "loaded_rows",
                                 (F.col("source_rows") == F.col("loaded_rows")).alias("matched"))
