"""Exploration of workbook rows: profiles, imputation and distribution tests.

The exploration job profiles the raw rows, fills missing values with medians
and modes, then profiles the filled rows; every profile is stored as a small
table beside the filled rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import imputation, profiling, statistics
from ledgerlake.operators.cleaning import cast_measures, with_occurrence
from ledgerlake.plans.lake import write_all
from ledgerlake.schemas import SHEET_NUMERIC_COLUMNS as NUMERIC, SHEET_ROWS, SHEET_TEXT_COLUMNS as TEXT
from ledgerlake.session import new_run_dir, use_lake_settings
from ledgerlake.sources.files import read_table, table_path

log = logging.getLogger(__name__)
SAMPLE_SIZE = 100_000
SAMPLE_SEED = 7


def sheet_rows(spark: SparkSession, tables_dir: str, occurrence: bool = False) -> DataFrame:
    """Workbook rows with their declared schema (and row identity if asked)."""
    use_lake_settings(spark)
    if occurrence:
        df = spark.read.schema(SHEET_ROWS).parquet(table_path(tables_dir, "sheet_rows"))
        return with_occurrence(df)
    return read_table(spark, tables_dir, "sheet_rows", SHEET_ROWS)


def raw_profiles(df: DataFrame) -> dict[str, DataFrame]:
    """Profiles of raw workbook rows."""
    return {
        "table_profile": profiling.table_profile(df),
        "null_counts": profiling.null_counts(df, nan_is_null=True),
        "duplicate_rows": profiling.duplicate_rows(df),
        "duplicate_values": profiling.duplicate_values(df),
        "describe_numeric": profiling.describe_numeric(df, NUMERIC),
        "value_counts": profiling.value_counts(df, TEXT),
        "distinct_counts": profiling.distinct_counts(df, TEXT),
    }


def filled_profiles(df: DataFrame) -> dict[str, DataFrame]:
    """Distribution profiles of the filled rows (``df`` carries _occurrence)."""
    plain = df.drop("_occurrence")
    values = statistics.column_values(plain, NUMERIC)
    return {
        "histogram_auto": statistics.bins_of_values(values),
        "box_stats": statistics.boxes_of_values(values, NUMERIC),
        "correlation_matrix": statistics.correlation_matrix(plain, NUMERIC),
        "normality_test": statistics.normality_test(df, NUMERIC),
    }


def impute_and_profile(df: DataFrame, out_dir: str) -> DataFrame:
    """Profiles raw rows, fills them, profiles the filled rows; returns the filled rows.

    The medians and most frequent values for filling come from the stored profiles.
    ``df`` must carry the ``_occurrence`` identity used by the sample.
    """
    plain = df.drop("_occurrence")
    write_all({name: (t, f"{out_dir}/raw_profile/{name}") for name, t in raw_profiles(plain).items()})
    profile = lambda name: df.sparkSession.read.parquet(f"{out_dir}/raw_profile/{name}")
    medians = {r["column_name"]: r["p50"] for r in profile("describe_numeric").select("column_name", "p50").collect()}
    modes = imputation.modes_of_counts(profile("value_counts"), TEXT)
    filled = imputation.fill_missing(df, medians | modes, NUMERIC)
    filled.write.mode("overwrite").parquet(f"{out_dir}/filled")
    stored = with_occurrence(df.sparkSession.read.parquet(f"{out_dir}/filled").drop("_occurrence"))
    write_all({name: (t, f"{out_dir}/filled_profile/{name}") for name, t in filled_profiles(stored).items()})
    log.info("exploration profiles written below %s", out_dir)
    return df.sparkSession.read.parquet(f"{out_dir}/filled").drop("_occurrence")


# Jobs over a tables folder -------------------------------------------------

def table_profile_job(spark, tables_dir):
    """Position, name and type of every landed-line column with the row and column counts."""
    from ledgerlake.plans.lake import invoice_lines
    use_lake_settings(spark)
    return profiling.table_profile(invoice_lines(spark, tables_dir))


def null_counts_job(spark, tables_dir):
    """Nulls per landed-line column in one pass (NaN and empty text are not null)."""
    from ledgerlake.plans.lake import invoice_lines
    use_lake_settings(spark)
    return profiling.null_counts(invoice_lines(spark, tables_dir))


def duplicate_rows_job(spark, tables_dir):
    """Workbook rows, distinct rows and repeated rows."""
    return profiling.duplicate_rows(sheet_rows(spark, tables_dir))


def duplicate_values_job(spark, tables_dir):
    """Per workbook column, values that repeat an earlier value (null counted as one value)."""
    return profiling.duplicate_values(sheet_rows(spark, tables_dir))


def describe_numeric_job(spark, tables_dir):
    """Count, mean, std, min, quartiles and max of each numeric workbook column."""
    return profiling.describe_numeric(sheet_rows(spark, tables_dir), NUMERIC)


def value_counts_job(spark, tables_dir):
    """Rows holding each value of each text workbook column."""
    return profiling.value_counts(sheet_rows(spark, tables_dir), TEXT)


def distinct_counts_job(spark, tables_dir):
    """Exact distinct non-null values per text workbook column."""
    return profiling.distinct_counts(sheet_rows(spark, tables_dir), TEXT)


def approx_distinct_counts_job(spark, tables_dir):
    """HyperLogLog++ distinct estimates per text workbook column."""
    return profiling.approx_distinct_counts(sheet_rows(spark, tables_dir), TEXT)


def approx_quartiles_job(spark, tables_dir):
    """Sketch quartiles of each numeric workbook column with a bounded rank error."""
    return profiling.approx_quartiles(sheet_rows(spark, tables_dir), NUMERIC)


def histogram_auto_job(spark, tables_dir):
    """Equal-width histogram of each numeric workbook column, bin width from the data."""
    return statistics.histogram_auto(sheet_rows(spark, tables_dir), NUMERIC)


def histogram_fixed_job(spark, tables_dir):
    """Thirty equal-width bins of workbook quantities."""
    return statistics.histogram_fixed(sheet_rows(spark, tables_dir), "Quantity", 30)


def box_stats_job(spark, tables_dir):
    """Quartiles, whiskers and outlier counts of each numeric workbook column."""
    return statistics.box_stats(sheet_rows(spark, tables_dir), NUMERIC)


def correlation_matrix_job(spark, tables_dir):
    """Pearson correlation of every ordered pair of numeric workbook columns."""
    return statistics.correlation_matrix(sheet_rows(spark, tables_dir), NUMERIC)


def normality_test_job(spark, tables_dir):
    """Shapiro-Wilk W and p of each numeric workbook column on at most 1,000 sampled values."""
    return statistics.normality_test(sheet_rows(spark, tables_dir, occurrence=True), NUMERIC)


def sample_exact_job(spark, tables_dir):
    """A seeded sample of exactly min(100,000, rows) workbook rows without replacement."""
    return statistics.sample_exact(sheet_rows(spark, tables_dir, occurrence=True), SAMPLE_SIZE, SAMPLE_SEED)


def cast_measures_job(spark, tables_dir):
    """Workbook rows with a 32-bit Quantity and a double UnitPrice."""
    return cast_measures(sheet_rows(spark, tables_dir))


def impute_median_job(spark, tables_dir):
    """Workbook rows with missing numeric values filled by exact column medians."""
    return imputation.impute_median(sheet_rows(spark, tables_dir), NUMERIC)


def impute_median_approx_job(spark, tables_dir):
    """Workbook rows with missing numeric values filled by sketch medians."""
    return imputation.impute_median_approx(sheet_rows(spark, tables_dir), NUMERIC)


def impute_mode_job(spark, tables_dir):
    """Workbook rows with missing text filled by each column's most frequent value."""
    return imputation.impute_mode(sheet_rows(spark, tables_dir), TEXT)


def impute_and_profile_job(spark, tables_dir):
    """The exploration job; profiles are stored in a fresh run folder."""
    out = new_run_dir(spark, "impute_and_profile")
    return impute_and_profile(sheet_rows(spark, tables_dir, occurrence=True), out)
