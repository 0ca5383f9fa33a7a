"""Exact and approximate quantiles per group.

Exact quantiles use the linear interpolation of pandas and NumPy: the value at
0-based position (n - 1) * p of the ascending values, interpolated between the
two neighbouring values.

The values are first reduced to a histogram of distinct values with their
counts (combined map-side).  Positions are then found by distributed selection:
the histogram is range-partitioned on (group, value) and frozen by a
checkpoint, so each partition is a fixed slice of the global order; the count of every (partition, group) chunk gives each
chunk's offset, and running counts inside a chunk (never larger than one
partition) give every value's global rank.  A group with a huge number of
distinct values is thus spread over many tasks instead of being ranked by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.session import ensure_checkpoint_dir


def value_histogram(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups, value, count) of the non-null, non-NaN values, as double."""
    v = F.col(value).cast("double")
    return (df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))


def frozen_histogram(hist: DataFrame, groups: list[str]) -> DataFrame:
    """The histogram range-partitioned on (groups, value), sorted, and checkpointed.

    ``_pid`` names each row's partition, a fixed slice of the global order.
    """
    spark = hist.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (hist.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in groups], F.col("_v"))
               .sortWithinPartitions(*groups, "_v"))
    return ordered.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())


def ranked_histogram(located: DataFrame, groups: list[str]) -> DataFrame:
    """A frozen histogram with each value's cumulative count ``_cum`` and group size ``_n``."""
    inside = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    local = located.withColumn("_lcum", F.sum("_c").over(inside))
    chunks = located.groupBy("_pid", *groups).agg(F.sum("_c").alias("_cn"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_o_{g}") for g in groups],
                            F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_cn").over(Window.partitionBy(*groups)).alias("_n"))
    cond = F.col("_pid") == F.col("_opid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = local.join(offsets, cond, "inner")
    return joined.select(*groups, "_v", "_c", (F.col("_before") + F.col("_lcum")).alias("_cum"), "_n")


def _at_rank(rank: F.Column) -> F.Column:
    """Smallest value whose cumulative count passes the 0-based ``rank``."""
    return F.min(F.when(F.col("_cum") > rank, F.col("_v")))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group: ``n`` and one interpolated quantile per name in ``probs``."""
    return quantiles_of_histogram(value_histogram(df, groups, value), groups, probs)


def quantiles_of_histogram(hist: DataFrame, groups: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles from a (groups, ``_v``, ``_c``) histogram of distinct values."""
    return quantiles_of_frozen(frozen_histogram(hist, groups), groups, probs)


def quantiles_of_frozen(located: DataFrame, groups: list[str], probs: dict[str, float]) -> DataFrame:
    """Interpolated quantiles per group from a frozen histogram of non-null values."""
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        lo = F.floor(pos)
        aggs.append(_at_rank(lo).alias(f"_{name}_lo"))
        aggs.append(_at_rank(F.least(lo + 1, F.col("_n") - 1)).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    out = ranked_histogram(located, groups).groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups] + [F.col("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return out.select(*cols)


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def join_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "left") -> DataFrame:
    """Joins two per-group tables on the group columns, nulls matching nulls."""
    renamed = right.select(*[F.col(g).alias(f"_r_{g}") for g in groups],
                           *[c for c in right.columns if c not in groups])
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"_r_{g}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{g}" for g in groups])


def moments_of_histogram(hist: DataFrame, groups: list[str]) -> DataFrame:
    """count, mean, sample std, min and max per group from (value, count) pairs.

    The variance is the two-pass sum of squared deviations from the mean, so
    it stays accurate for values far from zero.
    """
    first = hist.groupBy(*groups).agg(F.sum("_c").alias("count"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c"))
                                      .alias("mean"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    dev = (join_groups(hist, first.select(*groups, "mean"), groups, "inner").groupBy(*groups)
           .agg(F.sum(F.col("_c") * (F.col("_v") - F.col("mean")) * (F.col("_v") - F.col("mean"))).alias("_ss")))
    return join_groups(first, dev, groups).select(
        *groups, F.col("count").cast("bigint").alias("count"), "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"), "min", "max")


def describe(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group.

    NaN counts as missing.  Everything comes from one frozen histogram of
    distinct values (missing values kept as their own entry, so a group with
    no values still gets a row with count 0); the input is read once.
    """
    if not groups:
        raise ValueError("describe needs at least one group column")
    v = F.col(value).cast("double")
    clean = df.select(*groups, F.when(~F.isnan(v), v).alias("_v"))
    stored = frozen_histogram(clean.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")), groups)
    present = stored.where(F.col("_v").isNotNull())
    moments = moments_of_histogram(present, groups)
    quarts = quantiles_of_frozen(present, groups, QUARTILES).drop("n")
    every = stored.select(*groups).distinct()
    out = join_groups(join_groups(every, moments, groups), quarts, groups)
    return out.select(*groups, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                     relative_error: float = 0.001) -> DataFrame:
    """Quantiles from Spark's bounded-memory sketch, each an actual value.

    The rank error is at most ``relative_error * n``.
    """
    accuracy = int(round(1.0 / relative_error))
    v = F.col(value).cast("double")
    clean = df.select(*groups, F.when(~F.isnan(v), v).alias("_x"))
    pcts = F.percentile_approx("_x", list(probs.values()), accuracy)
    out = clean.groupBy(*groups).agg(F.count("_x").alias("count"), pcts.alias("_q"))
    return out.select(*groups, "count", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
