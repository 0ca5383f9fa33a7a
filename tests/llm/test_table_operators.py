"""Vector search, sharding, mixing and components on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import components, mixing, neighbours, sharding


@pytest.mark.parametrize("rows_a_list, block", [(800, 8192), (20, 16)])
def test_nearest_vectors_against_all_pairs(spark, monkeypatch, rows_a_list, block):
    monkeypatch.setattr(neighbours, "LIST_ROWS", rows_a_list)
    for name in ("BLOCK_ROWS", "BLOCK_QUERIES", "BATCH"):
        monkeypatch.setattr(neighbours, name, block)
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 12)) * random.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (None, [1.0] * 12)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "id long, vector array<double>"), F.col("id") % 20 == 0)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for i in range(0, 1500, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:20]
        assert len(by_query[i]) == 20
        hits += len(set(best) & set(by_query[i]))
    assert len(by_query) == 75 and hits >= 0.9 * 75 * 20


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])], "id long, vector array<double>")
    found = neighbours.nearest(few, F.col("id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 0.5), (2, 0.5)]
    assert neighbours.nearest(few.where("id > 9"), F.lit(True)).count() == 0


def test_every_shard_has_the_mixture(spark):
    rows = spark.range(3000).select(F.col("id").alias("key"), F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    placed = sharding.interleaved_shards(rows, "source", "key", 7).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 3000 and sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    mixture = placed.groupby(["source", "shard"], dropna=False).size().unstack()
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert sharding.interleaved_shards(rows.where("false"), "source", "key", 7).count() == 0


def test_sources_meet_their_targets(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("s"), F.least(F.col("id") % 8, F.lit(3)))).alias("source"), (F.col("id") % 97).alias("size"))
    mixed = mixing.mixed_copies(rows, "doc_id").toPandas()
    assert len(mixed) == 4000 and mixed["copies"].between(0, 3).all()
    total = 0
    for _, source in mixed.groupby("source", dropna=False):
        assert abs((source["copies"] * source["size"]).sum() - source["target"].iloc[0]) < 50
        assert source["target"].iloc[0] <= 3 * source["size"].sum() + 1e-6
        total += source["target"].iloc[0]
    assert abs(total - mixed["size"].sum()) < 1e-3
    assert mixing.mixed_copies(rows.where("false"), "doc_id").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(100, 101)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 30)}
