"""Warehouse load logic that needs no database: failure reporting and ordering."""

import pytest

from ledgerlake.plans.warehouse import EMPTY_ORDER, LOAD_ORDER, WarehouseLoadFailed, load_reconciliation, \
    warehouse_refresh
from ledgerlake.sources.jdbc import Warehouse, jdbc_write

# A URL no JDBC driver accepts, so every write fails without any connection.
NOWHERE = Warehouse(url="jdbc:ledgerlake-test:nowhere")


def test_failed_write_is_reported_not_raised(spark):
    assert jdbc_write(spark.range(3), NOWHERE, "t") is False


def test_refresh_empties_fact_first_and_stops_at_first_failure(spark):
    emptied = []
    gold = {name: spark.range(2) for name in LOAD_ORDER}
    with pytest.raises(WarehouseLoadFailed, match="dim_customer"):
        warehouse_refresh(spark, gold, NOWHERE, empty_table=emptied.append, table_exists=lambda t: True)
    assert emptied == EMPTY_ORDER and emptied[0] == "fact_sales"
    assert LOAD_ORDER[-1] == "fact_sales"


def test_reconciliation_flags_mismatches(spark):
    report = spark.createDataFrame([("dim_customer", 1, 5, 5), ("fact_sales", 5, 9, 8)],
                                   "table_name string, load_order int, source_rows bigint, loaded_rows bigint")
    got = {r["table_name"]: r["matched"] for r in load_reconciliation(report).collect()}
    assert got == {"dim_customer": True, "fact_sales": False}
