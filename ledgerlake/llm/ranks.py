"""Row ranks inside groups of any size.

A window over a whole group would sort it in one task.  Here a position in
[0, 1), spread evenly over the group's rows, first cuts the group into cells of
about ``cell_rows`` rows; counts of the cells give offsets, and only the rows
of one cell are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

CELL_ROWS = 8192


def uniform(*columns) -> F.Column:
    """A fixed pseudo-random position in [0, 1) made from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def ranked(df: DataFrame, groups: list[str], position: str, size: F.Column, ties: list[str],
           name: str = "rank", cell_rows: int = CELL_ROWS) -> DataFrame:
    """``df`` with a gapless 1-based rank by (``position``, ``ties``) in each group.

    ``size`` gives the number of rows of a row's group.  Null group values form
    a group of their own.  Rows equal in position and ties take any order.
    """
    cell = F.floor(F.col(position) * F.ceil(size / cell_rows)).cast("long")
    placed = df.withColumn("_cell", cell)
    counts = placed.groupBy(*groups, "_cell").agg(F.count(F.lit(1)).alias("_in_cell"))
    earlier = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_cell").alias("_c"),
                            F.coalesce(F.sum("_in_cell").over(earlier), F.lit(0)).alias("_before"))
    same = F.col("_cell") == F.col("_c")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = Window.partitionBy(*groups, "_cell").orderBy(position, *ties)
    return (placed.withColumn("_row", F.row_number().over(inside)).join(offsets, same)
            .select(*df.columns, (F.col("_before") + F.col("_row")).alias(name)))
