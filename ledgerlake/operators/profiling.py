"""Table profiles: shape, nulls, duplicates, value frequencies, summaries.

Each profile is one aggregation over the table, with per-column results turned
into rows afterwards, instead of one pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from ledgerlake.functions.numbers import nan_to_null
from ledgerlake.operators.quantiles import approx_quantiles, describe, QUARTILES


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str, nan_is_null: bool) -> F.Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if (nan_is_null and _is_float(df, c)) else col.isNull()


def _value(df: DataFrame, c: str, nan_is_null: bool) -> F.Column:
    return nan_to_null(c) if (nan_is_null and _is_float(df, c)) else F.col(c)


def _rows_per_column(one_row: DataFrame, columns: list[str], fields: list[str], types: str) -> DataFrame:
    """Turns a one-row table with ``<field>_<i>`` columns into a row per column."""
    parts = []
    for i, c in enumerate(columns):
        parts.append("'" + c.replace("'", "\\'") + "'")
        parts.extend(f"`{f}_{i}`" for f in fields)
    return one_row.selectExpr(f"stack({len(columns)}, {', '.join(parts)}) as ({types})")


def table_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, row_count and column_count per column."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    pieces = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}'" for i, f in enumerate(df.schema.fields))
    stacked = counted.selectExpr(f"stack({len(df.columns)}, {pieces}) as (position, column_name, data_type)",
                                 "row_count")
    return stacked.select(F.col("position").cast("int"), "column_name", "data_type", "row_count",
                          F.lit(len(df.columns)).cast("int").alias("column_count"))


def null_counts(df: DataFrame, nan_is_null: bool = False) -> DataFrame:
    """Nulls per column in one pass (NaN counts only when ``nan_is_null``)."""
    one = df.agg(*[F.count_if(_missing(df, c, nan_is_null)).alias(f"n_{i}") for i, c in enumerate(df.columns)])
    return _rows_per_column(one, df.columns, ["n"], "column_name, null_count")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """rows, distinct rows (null equals null, NaN equals NaN) and their difference."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    return (groups.agg(F.sum("_k").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                    (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows")))


def duplicate_values(df: DataFrame, nan_is_null: bool = True) -> DataFrame:
    """Per column: rows - distinct non-null values - (1 if any null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_distinct(_value(df, c, nan_is_null)).alias(f"d_{i}"))
        aggs.append(F.max(_missing(df, c, nan_is_null).cast("int")).alias(f"m_{i}"))
    one = df.agg(*aggs)
    exprs = [(F.col("_rows") - F.col(f"d_{i}") - F.coalesce(F.col(f"m_{i}"), F.lit(0))).alias(f"v_{i}")
             for i in range(len(df.columns))]
    return _rows_per_column(one.select(*exprs), df.columns, ["v"], "column_name, duplicate_values")


def long_values(df: DataFrame, columns: list[str], cast: str | None = None) -> DataFrame:
    """(column_name, value) rows of the chosen columns, nulls included."""
    values = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    return df.select(*values).unpivot([], columns, "column_name", "value")


def _for_every_column(found: DataFrame, columns: list[str], count: str) -> DataFrame:
    """``found`` with a row for columns it lacks (an empty table has no values), their ``count`` 0."""
    every = found.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    joined = every.join(found, "column_name", "left")
    return joined.withColumn(count, F.coalesce(count, F.lit(0).cast(found.schema[count].dataType)))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std, min, quartiles, max of each numeric column (NaN as null)."""
    return _for_every_column(describe(long_values(df, columns, "double"), ["column_name"], "value"), columns, "count")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows holding each non-null value of each column."""
    return (long_values(df, columns).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    one = df.agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(columns)])
    return _rows_per_column(one, columns, ["d"], "column_name, distinct_values")


def approx_distinct_counts(df: DataFrame, columns: list[str], relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of the distinct non-null values per column.

    The columns are unpivoted so that one sketch aggregate runs per column
    group; a wide aggregate holding one large sketch buffer per column
    generates very large code.  ``relative_sd`` 0.005 (2^16 registers) keeps
    small cardinalities, where register collisions dominate, within a few
    tenths of a percent.
    """
    estimates = (long_values(df, columns).groupBy("column_name")
                 .agg(F.approx_count_distinct("value", relative_sd).cast("double").alias("distinct_estimate")))
    return _for_every_column(estimates, columns, "distinct_estimate")


def approx_quartiles(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> DataFrame:
    """count and sketch quartiles of each numeric column (NaN and null skipped)."""
    q = approx_quantiles(long_values(df, columns, "double"), ["column_name"], "value", QUARTILES, relative_error)
    return _for_every_column(q.select("column_name", F.col("count").cast("bigint").alias("count"), "p25", "p50", "p75"),
                             columns, "count")
