"""Deterministic "first row per key".

``first_per_key`` keeps, for every key, the row that sorts first under an
explicit order.  It is ``row_number() == 1`` over a window per key, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle: each map
task forwards at most one row per key, so a key holding a third of all rows
still moves one row per task, and the final window ranks only those rows.
The remaining columns end the order, so even rows tied on every sort field
resolve the same way on every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort field: ascending or descending, nulls always last.

    Descending doubles put NaN first, as NaN is above every number.
    """

    column: str
    descending: bool = False


def asc(column: str) -> Order:
    """Ascending, nulls last."""
    return Order(column, False)


def desc(column: str) -> Order:
    """Descending, nulls last (NaN first for doubles)."""
    return Order(column, True)


def struct_sort_fields(df: DataFrame, order: list[Order]) -> list[Column]:
    """Struct fields whose ascending struct order equals ``order``.

    Spark orders a struct field by field with nulls first, so each field is
    preceded by a null flag; descending numbers are negated, with a NaN flag
    first for doubles.  ``min`` over such a struct is the first row under
    ``order``, usable where windows are not (streaming aggregations).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        dtype = types[o.column]
        fields.append(c.isNull().alias(f"_n{i}"))
        if not o.descending:
            fields.append(c.alias(f"_v{i}"))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            fields.append((~F.isnan(c)).alias(f"_f{i}"))
            fields.append(F.negative(c).alias(f"_v{i}"))
        elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
            fields.append(F.negative(c.cast("bigint")).alias(f"_v{i}"))
        else:
            raise TypeError(f"descending struct order is not supported for {o.column} of type {dtype.simpleString()}")
    return fields


def first_row(df: DataFrame, order: list[Order], payload: list[str]) -> Column:
    """Aggregate: the ``payload`` columns (as ``_row``) of the first row under ``order``."""
    return F.min(F.struct(*struct_sort_fields(df, order), F.struct(*payload).alias("_row")))


def window_order(df: DataFrame, order: list[Order], values: dict[str, Column] | None = None) -> list[Column]:
    """Window sort expressions of ``order``: nulls last, NaN first when descending.

    ``values`` stand in for the columns of their names.
    """
    columns = [(values or {}).get(o.column, F.col(o.column)) for o in order]
    return [c.desc_nulls_last() if o.descending else c.asc_nulls_last() for c, o in zip(columns, order)]


def first_per_key(df: DataFrame, keys: list[str], order: list[Order], tie_break: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value: the first under ``order``.

    Null keys form groups of their own.  ``tie_break`` columns are appended to
    the order (ascending, nulls last) and dropped from the result.
    """
    named = {o.column for o in order} | set(keys)
    full_order = list(order) + [asc(c) for c in (tie_break or [])]
    full_order += [asc(c) for c in df.columns if c not in named and c not in (tie_break or [])
                   and _orderable(df.schema[c].dataType)]
    w = Window.partitionBy(*keys).orderBy(*window_order(df, full_order))
    ranked = df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1)
    return ranked.drop("_first", *(tie_break or []))


def _orderable(dtype: T.DataType) -> bool:
    """Whether Spark can sort by a column of this type."""
    return not isinstance(dtype, (T.MapType, T.VariantType))
