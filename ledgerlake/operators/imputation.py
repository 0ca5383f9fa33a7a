"""Filling missing values with a per-column statistic.

As with Spark ML's Imputer, the statistic (one value per column) is computed
by one aggregation and then applied as a literal, so the fill itself is a
narrow projection of the whole table.  Only that fixed-size row of fill values
reaches the driver, never table rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.numbers import nan_to_null
from ledgerlake.operators.profiling import long_values, value_counts
from ledgerlake.operators.quantiles import exact_quantiles


def _as_double(c: str) -> F.Column:
    return nan_to_null(F.col(c).cast("double"))


def fill_missing(df: DataFrame, fills: dict[str, object], numeric: list[str]) -> DataFrame:
    """Missing values replaced by their column's fill; ``numeric`` columns become double."""
    out = {}
    for c in df.columns:
        if c in numeric:
            v = _as_double(c)
            out[c] = F.coalesce(v, F.lit(fills.get(c)).cast("double")) if fills.get(c) is not None else v
        elif c in fills and fills[c] is not None:
            out[c] = F.coalesce(F.col(c), F.lit(fills[c]))
    return df.withColumns(out) if out else df


def median_fills(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null, non-NaN values."""
    q = exact_quantiles(long_values(df, columns, "double"), ["column_name"], "value", {"median": 0.5})
    found = {r["column_name"]: r["median"] for r in q.collect()}
    return {c: found.get(c) for c in columns}


def approx_median_fills(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> dict[str, float | None]:
    """A value of each column within ``relative_error * n`` ranks of the median."""
    accuracy = int(round(1.0 / relative_error))
    row = df.agg(*[F.percentile_approx(_as_double(c), 0.5, accuracy).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def mode_fills(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column, the smallest on ties."""
    return modes_of_counts(value_counts(df, columns), columns)


def modes_of_counts(counts: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """The same from ``value_counts``."""
    best = counts.groupBy("column_name").agg(F.min(F.struct(F.negative("count"), F.col("value"))).alias("b"))
    found = {r["column_name"]: r["value"] for r in best.select("column_name", "b.value").collect()}
    return {c: found.get(c) for c in columns}


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Numeric columns as double, nulls and NaN replaced by the column median."""
    return fill_missing(df, median_fills(df, columns), columns)


def impute_median_approx(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> DataFrame:
    """Numeric columns as double, missing values replaced by a sketch median."""
    return fill_missing(df, approx_median_fills(df, columns, relative_error), columns)


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns with nulls replaced by the column's most frequent value."""
    return fill_missing(df, mode_fills(df, columns), [])
