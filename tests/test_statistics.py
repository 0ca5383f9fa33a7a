import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.functions.shapiro import shapiro_wilk
from ledgerlake.operators import imputation, profiling, statistics
from ledgerlake.plans.exploration import sheet_rows
from ledgerlake.schemas import SHEET_NUMERIC_COLUMNS, SHEET_TEXT_COLUMNS


def _values(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_quartiles_whiskers_and_outliers(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 10.0])
    d = profiling.describe_numeric(df, ["x"]).collect()[0]
    assert (d["p25"], d["p50"], d["p75"]) == (1.75, 2.5, 4.75)
    assert math.isclose(d["std"], 4.08248290463863, rel_tol=1e-12)
    b = statistics.box_stats(df, ["x"]).collect()[0]
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (1.0, 3.0, 1)


def test_median_and_mode_fills(spark):
    nums = _values(spark, [1, 2, 3, 10, None], "bigint")
    filled = imputation.impute_median(nums, ["x"]).collect()
    assert [r["x"] for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5]
    text = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r["s"] for r in imputation.impute_mode(text, ["s"]).collect()] == ["b", "a", "b", "a", "a"]
    empty = spark.createDataFrame([(None,), (None,)], "s string")
    assert [r["s"] for r in imputation.impute_mode(empty, ["s"]).collect()] == [None, None]


def test_duplicate_and_distinct_values_count_null_once(spark):
    df = _values(spark, [1.0, 1.0, None, None])
    assert profiling.duplicate_values(df).collect()[0]["duplicate_values"] == 2
    text = spark.createDataFrame([("1",), ("1",), (None,), (None,)], "s string")
    assert profiling.distinct_counts(text, ["s"]).collect()[0]["distinct_values"] == 1


def test_fixed_histogram_closes_last_bin_and_skips_null(spark):
    df = _values(spark, [0.0, 5.0, 10.0, None])
    rows = statistics.histogram_fixed(df, "x", 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 2]
    const = statistics.histogram_fixed(_values(spark, [4.0, 4.0]), "x", 30).collect()
    assert sum(r["count"] for r in const) == 2 and min(r["lower"] for r in const) == 3.5


def test_auto_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    values = [float(v) for v in np.round(rng.lognormal(1.0, 0.8, 3000), 2)]
    rows = statistics.histogram_auto(_values(spark, values), ["x"]).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins="auto")
    assert [r["count"] for r in rows] == list(counts)
    assert np.allclose([r["lower"] for r in rows], edges[:-1])


def test_constant_column_gives_null_correlation_and_statistic(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    corr = {(r["column_a"], r["column_b"]): r["correlation"]
            for r in statistics.correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None and corr[("b", "b")] is None and corr[("a", "a")] == 1.0
    assert shapiro_wilk([5.0, 5.0, 5.0]) == (None, None)


def test_correlation_laws_on_workbook_rows(spark, small_dir):
    rows = statistics.correlation_matrix(sheet_rows(spark, small_dir), SHEET_NUMERIC_COLUMNS).collect()
    corr = {(r["column_a"], r["column_b"]): r["correlation"] for r in rows}
    assert len(corr) == 9
    for (a, b), r in corr.items():
        assert r is None or -1.0 <= r <= 1.0
        assert corr[(b, a)] == r


def test_shapiro_wilk_closed_forms():
    w, p = shapiro_wilk([1.0, 2.0, 3.0])
    assert math.isclose(w, 1.0) and math.isclose(p, 1.0)
    rng = np.random.default_rng(11)
    w_norm, p_norm = shapiro_wilk(rng.normal(size=500))
    w_exp, p_exp = shapiro_wilk(rng.exponential(size=500))
    assert w_norm > 0.99 and p_norm > 0.01
    assert w_exp < 0.95 and p_exp < 1e-6


def test_normality_test_samples_at_most_the_limit(spark, small_dir):
    out = statistics.normality_test(sheet_rows(spark, small_dir, occurrence=True), SHEET_NUMERIC_COLUMNS, 100)
    rows = out.collect()
    assert {r["column_name"] for r in rows} == set(SHEET_NUMERIC_COLUMNS)
    assert all(r["n"] == 100 and 0 <= r["statistic"] <= 1 for r in rows)


def test_exact_sample_is_repeatable_and_without_replacement(spark, small_dir):
    rows = sheet_rows(spark, small_dir, occurrence=True)
    total = rows.count()
    a = statistics.sample_exact(rows, 250, seed=3)
    b = statistics.sample_exact(rows, 250, seed=3)
    c = statistics.sample_exact(rows, 250, seed=4)
    key = lambda r: repr(tuple(r))
    sa, sb, sc = (sorted(map(key, x.collect())) for x in (a, b, c))
    assert len(sa) == 250 and sa == sb and sa != sc
    pool = {}
    for r in rows.drop("_occurrence").collect():
        pool[key(r)] = pool.get(key(r), 0) + 1
    drawn = {}
    for k in sa:
        drawn[k] = drawn.get(k, 0) + 1
    assert all(n <= pool[k] for k, n in drawn.items())
    everything = statistics.sample_exact(rows, total + 10, seed=3)
    assert sorted(map(key, everything.collect())) == sorted(map(key, rows.drop("_occurrence").collect()))


def test_approximations_stay_within_their_bounds(spark, small_dir):
    rows = sheet_rows(spark, small_dir)
    exact = {r["column_name"]: r["distinct_values"] for r in profiling.distinct_counts(rows, SHEET_TEXT_COLUMNS).collect()}
    for r in profiling.approx_distinct_counts(rows, SHEET_TEXT_COLUMNS).collect():
        assert abs(r["distinct_estimate"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]
    pdf = rows.select(*SHEET_NUMERIC_COLUMNS).toPandas()
    for r in profiling.approx_quartiles(rows, SHEET_NUMERIC_COLUMNS).collect():
        vals = pdf[r["column_name"]].astype(float).dropna().to_numpy()
        n = len(vals)
        assert r["count"] == n and r["p25"] <= r["p50"] <= r["p75"]
        for p, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert (vals < v).sum() < p * n + 0.01 * n and (vals <= v).sum() >= p * n - 0.01 * n
    filled = imputation.impute_median_approx(rows, SHEET_NUMERIC_COLUMNS)
    assert filled.where(F.col("Quantity").isNull()).count() == 0


def test_exact_quantiles_of_a_group_spread_over_partitions(spark):
    from ledgerlake.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(2)
    hot = [("hot", float(v)) for v in np.round(rng.normal(50, 20, 20000), 3)]
    small = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), (None, 4.0), (None, 4.0)]
    df = spark.createDataFrame(hot + small, "g string, x double").repartition(6)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    xs = np.array([v for _, v in hot])
    for name, p in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert math.isclose(got["hot"][name], float(np.percentile(xs, p)), rel_tol=1e-12)
    assert (got["a"]["p25"], got["a"]["p50"], got["a"]["p75"]) == (1.75, 2.5, 4.75)
    assert got[None]["n"] == 2 and got[None]["p50"] == 4.0


def test_an_empty_table_still_has_a_row_per_column(spark, small_dir):
    empty = sheet_rows(spark, small_dir).where("false")
    for report, count in ((profiling.describe_numeric, "count"), (profiling.approx_quartiles, "count"),
                          (profiling.approx_distinct_counts, "distinct_estimate")):
        rows = report(empty, SHEET_NUMERIC_COLUMNS).collect()
        assert sorted((r["column_name"], r[count]) for r in rows) == sorted((c, 0) for c in SHEET_NUMERIC_COLUMNS)


def test_threshold_sample_equals_brute_force_order(spark, small_dir):
    rows = sheet_rows(spark, small_dir, occurrence=True)
    keyed = rows.withColumn("_h", statistics.occurrence_hash(9, "_occurrence")).collect()
    brute = sorted(keyed, key=lambda r: (r["_h"], r["_occurrence"]["file"], r["_occurrence"]["row"]))[:40]
    want = sorted(repr(tuple(r)[:-2]) for r in brute)
    got = sorted(repr(tuple(r)) for r in statistics.sample_exact(rows, 40, seed=9).collect())
    assert got == want
