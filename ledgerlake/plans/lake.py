"""The lake build: landed invoice lines to bronze, silver and the star schema.

Each layer is written once and read back, so the cleaning plan runs once per
build (not once per gold table), and the landed files are read once: the
bronze profile is gathered by ``observe`` during the bronze write itself.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ledgerlake.operators.cleaning import silver_clean, silver_rejects, with_occurrence
from ledgerlake.operators.star import star_schema
from ledgerlake.schemas import INVOICE_LINES, STAR_TABLES
from ledgerlake.session import new_run_dir, run_timestamp, use_lake_settings
from ledgerlake.sources.files import parquet_overwrite, parquet_scan, read_table

log = logging.getLogger(__name__)


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice lines, read with their declared schema."""
    return read_table(spark, tables_dir, "invoice_lines", INVOICE_LINES)


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the landed lines (a plan; nothing is stored)."""
    use_lake_settings(spark)
    return silver_clean(invoice_lines(spark, tables_dir))


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Writes ``df`` to ``path`` (replacing it) and returns the rows written.

    The count is an observed metric of the write job, not a second pass.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    parquet_overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def write_all(tables: dict[str, tuple[DataFrame, str]], workers: int = 4) -> dict[str, int]:
    """Writes independent tables as concurrent Spark jobs; returns rows per table.

    Small tables then share the cluster instead of queueing one after another;
    the first failed write raises after the others finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = {name: pool.submit(write_counted, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def profile_metrics(df: DataFrame) -> list[F.Column]:
    """Row count and per-column null counts, as observable aggregates."""
    return [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]


def bronze_ingest(raw: DataFrame, bronze_path: str) -> dict:
    """Stores the landed lines unchanged as bronze and returns their profile.

    The profile (row count, column names, null count per column; NaN is not
    null) is observed while the bronze files are written.
    """
    obs = Observation(f"bronze_{uuid.uuid4().hex[:8]}")
    parquet_overwrite(raw.observe(obs, *profile_metrics(raw)), bronze_path)
    metrics = obs.get
    profile = {"rows": int(metrics["__rows"]), "columns": list(raw.columns),
               "null_counts": {c: int(metrics[c]) for c in raw.columns}}
    log.info("bronze profile: %s", profile)
    return profile


def store_silver(bronze: DataFrame, silver_path: str, rejects_path: str | None = None) -> int:
    """Writes the silver layer (and optionally its quarantine) and returns its rows.

    The quarantine is ranked from the stored lines by itself, which moves less data
    than storing the survivors for both tables.
    """
    rows = write_counted(silver_clean(bronze), silver_path)
    if rejects_path is not None:
        write_counted(silver_rejects(with_occurrence(bronze)), rejects_path)
    return rows


def gold_star(silver: DataFrame, gold_path: str, run_ts: _dt.datetime) -> dict[str, int]:
    """Writes the five star tables below ``gold_path``; returns their row counts."""
    tables = star_schema(silver, run_ts)
    return write_all({name: (tables[name], f"{gold_path}/{name}") for name in STAR_TABLES})


def lake_build(spark: SparkSession, raw: DataFrame, lake_root: str) -> dict[str, int]:
    """bronze -> silver -> gold under ``lake_root``; row count of every written table."""
    use_lake_settings(spark)
    run_ts = run_timestamp()
    counts = {"bronze": bronze_ingest(raw, f"{lake_root}/bronze")["rows"]}
    bronze = parquet_scan(spark, f"{lake_root}/bronze", INVOICE_LINES)
    counts["silver"] = store_silver(bronze, f"{lake_root}/silver")
    silver = parquet_scan(spark, f"{lake_root}/silver")
    counts.update(gold_star(silver, f"{lake_root}/gold", run_ts))
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(table_name, rows) rows of a small dictionary of table counts."""
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


# Jobs over a tables folder -------------------------------------------------

def bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the landed lines as bronze and returns the stored table."""
    use_lake_settings(spark)
    lake = new_run_dir(spark, "bronze_ingest")
    profile = bronze_ingest(invoice_lines(spark, tables_dir), f"{lake}/bronze")
    counts = [(c, n) for c, n in profile["null_counts"].items()]
    spark.createDataFrame(counts, "column_name string, null_count bigint").coalesce(1) \
        .write.mode("overwrite").parquet(f"{lake}/bronze_profile")
    return parquet_scan(spark, f"{lake}/bronze", INVOICE_LINES)


def silver_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the silver layer of the landed lines and returns it."""
    use_lake_settings(spark)
    lake = new_run_dir(spark, "silver_clean")
    store_silver(invoice_lines(spark, tables_dir), f"{lake}/silver")
    return parquet_scan(spark, f"{lake}/silver")


def silver_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores silver and its quarantine of dropped lines; returns the quarantine."""
    use_lake_settings(spark)
    lake = new_run_dir(spark, "silver_rejects")
    store_silver(invoice_lines(spark, tables_dir), f"{lake}/silver", f"{lake}/silver_rejects")
    return parquet_scan(spark, f"{lake}/silver_rejects")


def gold_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores silver and the star schema; returns each star table's row count."""
    use_lake_settings(spark)
    lake = new_run_dir(spark, "gold_star")
    store_silver(invoice_lines(spark, tables_dir), f"{lake}/silver")
    counts = gold_star(parquet_scan(spark, f"{lake}/silver"), f"{lake}/gold", run_timestamp())
    return counts_frame(spark, counts)


def lake_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole lake build; returns the row count of every written table."""
    lake = new_run_dir(spark, "lake_build")
    return counts_frame(spark, lake_build(spark, invoice_lines(spark, tables_dir), lake))


def layer_row_counts(silver: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Row counts of silver and each star table, in one query."""
    tables = {"silver": silver, **star_schema(silver, run_ts)}
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of silver and the star tables of the landed lines."""
    return layer_row_counts(silver_of(spark, tables_dir), run_timestamp())
