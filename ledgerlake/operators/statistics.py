"""Distribution statistics of numeric columns: histograms, box plots,
correlations, normality tests and exact-size samples.

Values are reduced to a histogram of distinct values, stored once and shared
by the quantiles and the binning.  Per-column statistics are a handful of
rows (one per column), so they are broadcast to the values they describe.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions import shapiro
from ledgerlake.functions.shapiro import shapiro_wilk
from ledgerlake.operators.profiling import long_values
from ledgerlake.operators.quantiles import frozen_histogram, quantiles_of_frozen, value_histogram
from ledgerlake.session import ship_by_value


def _bin_index(x: F.Column, lo: F.Column, width: F.Column, k: F.Column) -> F.Column:
    """0-based bin of ``x`` for edges lo + i * width, the last bin closed.

    The first guess from the division is moved by one where floating-point
    rounding put the value on the wrong side of a computed edge.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), k - 1)
    lower = lo + guess * width
    upper = lo + (guess + 1) * width
    down = F.when((x < lower) & (guess > 0), guess - 1)
    up = F.when((x >= upper) & (guess < k - 1), guess + 1)
    return F.coalesce(down, up, guess).cast("int")


def _histogram(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Counts per (column_name, bin) for every bin, empty bins included.

    ``edges`` has one row per column: column_name, lo, width and bins k.
    """
    binned = (values.join(F.broadcast(edges), "column_name")
              .select("column_name", _bin_index(F.col("_v"), F.col("lo"), F.col("width"), F.col("k")).alias("bin"),
                      "_c"))
    counts = binned.groupBy("column_name", "bin").agg(F.sum("_c").cast("bigint").alias("count"))
    all_bins = edges.select("column_name", "lo", "width", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    return (all_bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of each numeric column with their counts, in order and stored once."""
    return frozen_histogram(value_histogram(long_values(df, columns, "double"), ["column_name"], "value"),
                            ["column_name"])


def histogram_auto(df: DataFrame, columns: list[str]) -> DataFrame:
    """Equal-width bins per column with NumPy's automatic width rule."""
    return bins_of_values(column_values(df, columns))


def bins_of_values(hist: DataFrame) -> DataFrame:
    """The bins of ``histogram_auto`` from ``column_values``.

    width = min(max(Freedman-Diaconis, Sturges-free sqrt rule / 2), Sturges);
    a constant column gets one bin of width 1 centred on its value.
    """
    stats = (quantiles_of_frozen(hist, ["column_name"], {"q1": 0.25, "q3": 0.75})
             .join(hist.groupBy("column_name").agg(F.min("_v").alias("mn"), F.max("_v").alias("mx")), "column_name"))
    r = F.col("mx") - F.col("mn")
    n = F.col("n").cast("double")
    fd = 2.0 * (F.col("q3") - F.col("q1")) / F.pow(n, F.lit(1.0 / 3.0))
    sqrt_rule = r / (2.0 * F.sqrt(n))
    sturges = r / (F.log2(n) + 1.0)
    width = F.least(F.greatest(fd, sqrt_rule), sturges)
    k = F.when(r > 0, F.ceil(r / width)).otherwise(F.lit(1)).cast("int")
    edges = stats.select("column_name", F.when(r > 0, F.col("mn")).otherwise(F.col("mn") - 0.5).alias("lo"),
                         k.alias("k"), r.alias("_r")).select(
        "column_name", "lo", "k", F.when(F.col("_r") > 0, F.col("_r") / F.col("k")).otherwise(F.lit(1.0)).alias("width"))
    return _histogram(hist, edges)


def histogram_fixed(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins from min to max of one column (±0.5 if constant)."""
    hist = value_histogram(long_values(df, [column], "double"), ["column_name"], "value")
    rng = hist.groupBy("column_name").agg(F.min("_v").alias("mn"), F.max("_v").alias("mx"))
    const = F.col("mx") == F.col("mn")
    lo = F.when(const, F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(const, F.col("mn") + 0.5).otherwise(F.col("mx"))
    edges = rng.select("column_name", lo.alias("lo"), ((hi - lo) / bins).alias("width"), F.lit(bins).alias("k"))
    return _histogram(hist, edges).drop("column_name")


def box_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, IQR, whiskers and outlier count per numeric column."""
    return boxes_of_values(column_values(df, columns), columns)


def boxes_of_values(hist: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``box_stats`` from ``column_values``."""
    q = quantiles_of_frozen(hist, ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.select("column_name", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    fenced = hist.join(F.broadcast(q), "column_name").groupBy("column_name", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_v") >= low, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= high, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("_v") < low) | (F.col("_v") > high), F.col("_c")).otherwise(0)).cast("bigint")
        .alias("outliers"))
    names = F.broadcast(hist.sparkSession.createDataFrame([(c,) for c in columns], "column_name string"))
    return names.join(fenced, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, on rows where both values are present.

    Null when fewer than two such rows or a constant column; all pairs come
    from one aggregation.
    """
    vals = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = vals[a].isNotNull() & vals[b].isNotNull()
            xa, xb = F.when(both, vals[a]), F.when(both, vals[b])
            cov, sa, sb = F.covar_samp(xa, xb), F.stddev_samp(xa), F.stddev_samp(xb)
            r = F.try_divide(cov, sa * sb)
            clamped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))
            r = F.when(sa * sb > 0, F.lit(1.0) if i == j else clamped)
            aggs.append(r.alias(f"r_{i}_{j}"))
            pairs.append((a, b, f"r_{i}_{j}"))
            if i != j:
                pairs.append((b, a, f"r_{i}_{j}"))
    one = df.agg(*aggs)
    body = ", ".join(f"'{a}', '{b}', `{name}`" for a, b, name in pairs)
    return one.selectExpr(f"stack({len(pairs)}, {body}) as (column_a, column_b, correlation)")


def occurrence_hash(seed: int, occurrence: str) -> F.Column:
    """A seeded pseudo-random order key of each row occurrence (uniform 64-bit)."""
    return F.xxhash64(F.lit(seed), F.col(occurrence))


def hash_threshold(fraction: float) -> int:
    """The signed 64-bit hash below which about ``fraction`` of all rows fall."""
    if fraction >= 1.0:
        return 2 ** 63 - 1
    return int(fraction * 2.0 ** 64) - 2 ** 63


def _enough(wanted: int, total: int, widen: int) -> float:
    """Fraction of rows to keep so that at least ``wanted`` survive with high probability."""
    return (wanted * 1.1 + 8.0 * math.sqrt(wanted) + 16.0) * (2 ** widen) / max(total, 1)


def sample_exact(df: DataFrame, n: int, seed: int, occurrence: str = "_occurrence") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed.

    Rows are ranked by a seeded hash of their occurrence identity, so exact
    copies are drawn independently and each occurrence is equally likely.
    Only rows below a hash threshold sized for about 1.1 n rows (checked by
    an exact count, widened if short) reach the final ordering, so no task
    merges more than about n rows however many partitions the table has.
    """
    keyed = df.withColumn("_h", occurrence_hash(seed, occurrence))
    total = keyed.count()
    if n >= total:
        return df.drop(occurrence)
    widen = 0
    while True:
        fraction = _enough(n, total, widen)
        candidates = keyed.where(F.col("_h") <= F.lit(hash_threshold(fraction)))
        if fraction >= 1.0 or candidates.count() >= n:
            break
        widen += 1
    return candidates.orderBy("_h", occurrence).limit(n).drop("_h", occurrence)


def sample_per_group(values: DataFrame, group: str, n: int, seed: int, occurrence: str = "_occurrence") -> DataFrame:
    """At most ``n`` rows of each group, drawn by a seeded hash order.

    Group sizes (one row per group) set a hash threshold per group that keeps
    about 1.1 n rows of each; a group left short is widened and rechecked.
    The rank filter then orders only those candidates.
    """
    keyed = values.withColumn("_h", occurrence_hash(seed, occurrence))
    sizes = {r[group]: r["n"] for r in keyed.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    widen = {g: 0 for g in sizes}
    while True:
        limits = {g: hash_threshold(_enough(n, size, widen[g])) for g, size in sizes.items()}
        cut = F.lit(None).cast("bigint")
        for g, t in limits.items():
            cut = F.when(F.col(group).eqNullSafe(F.lit(g)), F.lit(t)).otherwise(cut)
        candidates = keyed.where(F.col("_h") <= cut)
        got = {r[group]: r["n"] for r in candidates.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
        short = [g for g, size in sizes.items() if got.get(g, 0) < min(n, size) and limits[g] < 2 ** 63 - 1]
        if not short:
            break
        for g in short:
            widen[g] += 1
    w = Window.partitionBy(group).orderBy("_h", occurrence)
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn", "_h")


NORMALITY_SCHEMA = "column_name string, n bigint, statistic double, p_value double"


def _shapiro_group(pdf: pd.DataFrame) -> pd.DataFrame:
    w, p = shapiro_wilk(pdf["value"].to_numpy())
    return pd.DataFrame({"column_name": [pdf["column_name"].iloc[0]], "n": [len(pdf)], "statistic": [w],
                         "p_value": [p]})


def normality_test(df: DataFrame, columns: list[str], sample_size: int = 1000, seed: int = 42,
                   occurrence: str = "_occurrence") -> DataFrame:
    """Shapiro-Wilk W and p per column on at most ``sample_size`` sampled values."""
    vals = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns]
    long = (df.select(occurrence, *vals).unpivot([occurrence], columns, "column_name", "value")
            .where(F.col("value").isNotNull()))
    sample = sample_per_group(long, "column_name", sample_size, seed, occurrence).select("column_name", "value")
    ship_by_value(shapiro, sys.modules[__name__])
    return sample.groupBy("column_name").applyInPandas(_shapiro_group, NORMALITY_SCHEMA)
