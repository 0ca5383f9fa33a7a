"""Data-quality checks of lake tables.

Reports are DataFrames.  Checks that need many tables count them in one
query (a union of per-table counts), so a whole lake is checked by one job;
only when a table turns out to be damaged are they counted one by one.
"""

from __future__ import annotations

import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F

VALID = "Valid"
EMPTY = "Invalid (Empty)"
MISSING_COLUMNS = "Invalid (Columns)"
NOT_FOUND = "Not Found"
# Parts of Spark's messages about files that are damaged or no longer there.
UNREADABLE = "CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE|not a Parquet file|FILE_NOT_EXIST|Could not read footer"


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: SQL type, nulls, the table's row count and whether it has rows."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)])
    pieces = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', n_{i}" for i, f in enumerate(df.schema.fields))
    return one.selectExpr(f"stack({len(df.columns)}, {pieces}) as (column_name, data_type, null_count)",
                          "_rows as row_count").withColumn("passed", F.col("row_count") > 0)


def open_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame | None]:
    """Each table read from its Parquet folder, or None when it cannot be read."""
    tables: dict[str, DataFrame | None] = {}
    for name, path in paths.items():
        try:
            tables[name] = spark.read.parquet(path)
        except AnalysisException:
            tables[name] = None
        except (PySparkException, Py4JJavaError) as error:
            if not re.search(UNREADABLE, str(error)):
                raise
            tables[name] = None
    return tables


def _counted(tables: dict[str, DataFrame]) -> dict[str, int | None]:
    """Rows of each table in one query; with a damaged file among them, table by table and None for its table."""
    if not tables:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    try:
        return {r["table_name"]: r["rows"] for r in reduce(DataFrame.unionByName, parts).collect()}
    except (PySparkException, Py4JJavaError) as error:
        if not re.search(UNREADABLE, str(error)):
            raise
    if len(tables) == 1:
        return dict.fromkeys(tables)
    return {name: rows for table in tables.items() for name, rows in _counted(dict([table])).items()}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, rows) for every table, rows null for those missing or with a file that cannot be read."""
    counts = _counted({name: df for name, df in tables.items() if df is not None})
    return spark.createDataFrame([(name, counts.get(name)) for name in tables], "table_name string, rows bigint")


def status_of(rows: F.Column) -> F.Column:
    """'Not Found' for a null row count, 'Invalid (Empty)' for zero, else 'Valid'."""
    return F.when(rows.isNull(), F.lit(NOT_FOUND)).when(rows == 0, F.lit(EMPTY)).otherwise(F.lit(VALID))


def table_status(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """'Valid', 'Invalid (Empty)' or 'Not Found' for each named table folder."""
    counts = row_counts(spark, open_tables(spark, paths))
    return counts.select("table_name", status_of(F.col("rows")).alias("status"))


def table_layer(table: str) -> str:
    """The requirements layer of a table: 'silver' itself, 'gold_<table>' for the others."""
    return table if table == "silver" else f"gold_{table}"


def present_columns(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(layer, column_name) of every readable table's schema."""
    rows = [(table_layer(name), c) for name, df in tables.items() if df is not None for c in df.columns]
    return spark.createDataFrame(rows, "layer string, column_name string")


def missing_columns(requirements: DataFrame, present: DataFrame) -> DataFrame:
    """(layer, missing_columns) with missing names in position order; every layer listed."""
    req = requirements.select("layer", "column_name", "position")
    absent = req.join(present, ["layer", "column_name"], "left_anti")
    per_layer = absent.groupBy("layer").agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_m"))
    layers = req.select("layer").distinct()
    return (layers.join(per_layer, "layer", "left")
            .select("layer", F.coalesce(F.transform("_m", lambda s: s["column_name"]), F.array().cast("array<string>"))
                    .alias("missing_columns")))


def required_columns(requirements: DataFrame, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per requirements layer: the missing required columns and whether none are."""
    spark = requirements.sparkSession
    out = missing_columns(requirements, present_columns(spark, tables))
    return out.select("layer", "missing_columns", (F.size("missing_columns") == 0).alias("passed"))


def verify_tables(requirements: DataFrame, tables: dict[str, DataFrame | None],
                  layers: dict[str, str]) -> DataFrame:
    """Status, rows and missing required columns of each checked table.

    ``layers`` maps each table name to its requirements layer.  A readable
    table with rows but a missing required column is 'Invalid (Columns)'.
    """
    spark = requirements.sparkSession
    counts = row_counts(spark, tables)
    missing = missing_columns(requirements.where(F.col("layer").isin(list(layers.values()))),
                              present_columns(spark, tables))
    names = spark.createDataFrame(list(layers.items()), "table_name string, layer string")
    joined = names.join(counts, "table_name", "left").join(missing.select("layer", "missing_columns"), "layer", "left")
    found = F.col("rows").isNotNull()
    miss = F.when(found, F.coalesce("missing_columns", F.array().cast("array<string>"))).otherwise(
        F.array().cast("array<string>"))
    status = (F.when(~found, F.lit(NOT_FOUND)).when(F.col("rows") == 0, F.lit(EMPTY))
              .when(F.size(miss) > 0, F.lit(MISSING_COLUMNS)).otherwise(F.lit(VALID)))
    return joined.select("table_name", status.alias("status"), "rows", miss.alias("missing_columns"))


def verdict(report: DataFrame) -> DataFrame:
    """One row: passed when every table is Valid, and the failing names sorted."""
    bad = F.when(F.col("status") != VALID, F.col("table_name"))
    return report.agg(F.coalesce(F.bool_and(F.col("status") == VALID), F.lit(True)).alias("passed"),
                      F.sort_array(F.collect_list(bad)).alias("failing_tables"))
