"""Nearest vectors by inner product with an adaptive scan of dimensions.

One more dimension makes the largest inner product the smallest distance.
Vectors go to lists around centres fitted on a bounded sample; a query visits
the nearest lists.  Inside a list the rotated vectors are compared a block of
columns at a time: after each block, a candidate whose partial distance is
already too large for the query's current bound, by a hypothesis test on random
projections, is abandoned.  Survivors get their exact inner product.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlake.llm.ranks import uniform
from ledgerlake.session import ensure_checkpoint_dir, ship_by_value

# The index is fitted on this many vectors, or on SAMPLED_PER_LIST for each list if those are more.
SAMPLE, SAMPLED_PER_LIST = 4096, 4
LIST_ROWS = 800
# Rows of a list, and queries, that one task compares.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 8192
# Vectors that are compared with all centres at once.
BATCH = 1024
COLUMNS = 16
# Spread of the test: a candidate is wrongly abandoned with a chance that falls with exp(-SPREAD ** 2).
SPREAD = 2.1
# Share of the sample's own neighbours that the visited lists must hold.
COVERED = 0.97


class VectorIndex:
    """Rotation, centres and probing width, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, longest: float, lists: int, neighbours: int):
        self.neighbours, self.longest = neighbours, longest
        self.sample, self.sample_ids = sample, ids
        random = np.random.default_rng(5)
        self.rotation = np.linalg.qr(random.standard_normal((sample.shape[1] + 1,) * 2))[0]
        points = self.lifted(sample)
        centres = points[random.permutation(len(points))[:lists]]
        for _ in range(12):
            near = self._nearest(points, centres)[:, 0]
            centres = np.stack([points[near == k].mean(axis=0) if (near == k).any() else c
                                for k, c in enumerate(centres)])
        self.centres = centres
        self.probes = self._width(sample, near)

    def _width(self, sample: np.ndarray, home: np.ndarray) -> int:
        """Lists to visit so that the sample finds its own neighbours often enough."""
        asked = np.arange(min(len(sample), 512))
        scores = sample[asked] @ sample.T
        scores[asked, asked] = -np.inf
        near = np.argsort(-scores, axis=1)[:, :min(self.neighbours, len(sample) - 1)]
        place = np.argsort(self._nearest(self.lifted(sample[asked], query=True), self.centres, len(self.centres)), axis=1)
        places = np.take_along_axis(place, home[near], axis=1).ravel()
        return int(np.quantile(places, COVERED)) + 1 if len(places) else len(self.centres)

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the dimension that levels their lengths (0 for queries), rotated."""
        level = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        extra = np.zeros(len(vectors)) if query else np.sqrt(level)
        return np.column_stack([vectors, extra]) @ self.rotation

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)

    @classmethod
    def _nearest(cls, points: np.ndarray, centres: np.ndarray, most: int = 1) -> np.ndarray:
        """Numbers of the ``most`` centres nearest to each point, nearest first."""
        found = np.zeros((len(points), most), np.int32)
        for at in range(0, len(points), BATCH):
            distances = cls._distances(points[at:at + BATCH], centres)
            found[at:at + BATCH] = (distances.argmin(axis=1)[:, None] if most == 1
                                    else np.argsort(distances, axis=1)[:, :most])
        return found

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self._nearest(self.lifted(vectors), self.centres)[:, 0]

    def visits(self, queries: np.ndarray) -> np.ndarray:
        return self._nearest(self.lifted(queries, query=True), self.centres, self.probes)

    def best(self, query: np.ndarray, query_id: int, vectors: np.ndarray, ids: np.ndarray):
        """(ids, scores) of the best vectors by exact inner product, then id; never the query's own id."""
        scores = (vectors * query).sum(axis=1)
        order = np.lexsort((ids, -scores))[:self.neighbours + np.count_nonzero(ids == query_id)]
        order = order[ids[order] != query_id][:self.neighbours]
        return ids[order], scores[order]

    def scan(self, query: np.ndarray, query_id: int, bound: float, vectors: np.ndarray, ids: np.ndarray,
             blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the list's best vectors for one query, by score, then id."""
        q = self.lifted(query[None], query=True)[0]
        dims = len(q)
        farthest = query @ query + self.longest ** 2 - 2 * bound
        alive, partial = np.flatnonzero(ids != query_id), 0.0
        for at in range(0, dims, COLUMNS):
            block = blocks[at // COLUMNS]
            partial = partial + ((block[alive] - q[at:at + COLUMNS]) ** 2).sum(axis=1)
            seen = min(at + COLUMNS, dims)
            slack = (1 + SPREAD / np.sqrt(seen)) ** 2 if seen < dims else 1 + 1e-9
            stays = partial <= farthest * slack * seen / dims + 1e-9
            alive, partial = alive[stays], partial[stays]
        return self.best(query, query_id, vectors[alive], ids[alive])


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 0))


def fit_index(vectors: DataFrame, neighbours: int) -> tuple[VectorIndex, DataFrame] | None:
    """Index of the usable vectors, and those vectors; None if there are none.

    The most frequent length is taken for the vectors' dimension.  There is a
    list for every ``LIST_ROWS`` vectors, until lists would outnumber their own
    vectors; from then on both grow with the square root of the table.  The
    sample is chosen by hash and holds all vectors if they are few.
    """
    usable = vectors.where(F.expr(
        "id is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and abs(x) < double('infinity'))"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usual = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id").alias("ids"), F.max(length).alias("longest")
    ).orderBy(F.desc("rows"), "size").first()
    if usual is None:
        return None
    usable = usable.where(F.size("vector") == usual["size"])
    lists = max(min(usual["rows"] // LIST_ROWS, int(usual["rows"] ** 0.5)), 1)
    sampled = max(SAMPLE, SAMPLED_PER_LIST * lists)
    chosen = uniform(F.lit("sample"), F.col("id")) < (sampled / usual["ids"] if usual["ids"] > sampled else 1.0)
    sample = usable.where(chosen).groupBy("id").agg(F.min("vector").alias("vector")).toPandas().sort_values("id")
    return VectorIndex(_matrix(sample["vector"]), sample["id"].to_numpy(), usual["longest"], min(lists, len(sample)),
                       neighbours), usable


def nearest(vectors: DataFrame, is_query: F.Column, neighbours: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest other vectors, nearest first, ties to the smaller id.

    ``vectors`` has ``id`` and ``vector``.  Null and zero vectors, and those with
    null or non-finite parts, take no part.  Repeated rows count once, and no
    vector is a neighbour of its own id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_by_value(sys.modules[__name__])
    vectors = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    fitted = fit_index(vectors, neighbours)
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, usable = fitted

    def home(column: pa.Array) -> pa.Array:
        return pa.array(index.home(column.flatten().to_numpy().reshape(len(column), -1)), pa.int32())

    def visits(ids: pa.Array, column: pa.Array) -> pa.Array:
        queries = column.flatten().to_numpy().reshape(len(column), -1)
        known = [index.best(query, i, index.sample, index.sample_ids) for i, query in zip(ids.to_numpy(), queries)]
        return pa.StructArray.from_arrays(
            [pa.array(list(index.visits(queries)), pa.list_(pa.int32())),
             pa.array([near for near, _ in known], pa.list_(pa.int64())),
             pa.array([scores for _, scores in known], pa.list_(pa.float64()))], ["lists", "ids", "scores"])

    indexed = usable.withColumn("list", F.arrow_udf(home, "int")("vector")).checkpoint()
    queries = indexed.where(is_query).select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    # the sample's best are found already; their last score bounds the search
    started = queries.withColumn("v", F.arrow_udf(visits, "struct<lists:array<int>,ids:array<long>,scores:array<double>>")(
        "query_id", "query")).select("query_id", "query", "v.*").checkpoint()
    bound = F.coalesce(F.get("scores", F.lit(neighbours - 1)), F.lit(float("-inf")))
    asked = started.select("query_id", "query", bound.alias("bound"), F.explode("lists").alias("list"))

    # a list's vectors are copied for every part of its own queries, and not at all without any
    pieces = lambda rows, most, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))
    sizes = pieces(indexed, BLOCK_ROWS, "blocks").join(pieces(asked, BLOCK_QUERIES, "parts"), "list")
    sizes = F.broadcast(sizes)  # one row a list: the square root of the vectors at most
    dealt = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    kept = (indexed.join(sizes, "list").withColumn("block", dealt("id", "blocks")).withColumn("part", every("parts"))
            .select("list", "block", "part", "id", "vector"))
    asked = (asked.join(sizes, "list").withColumn("part", dealt("query_id", "parts")).withColumn("block", every("blocks"))
             .select("list", "block", "part", "query_id", "query", "bound"))

    def compare(asked: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(kept):
            vectors, ids = _matrix(kept["vector"]), kept["id"].to_numpy()
            rotated = index.lifted(vectors)
            blocks = [np.ascontiguousarray(rotated[:, at:at + COLUMNS]) for at in range(0, rotated.shape[1], COLUMNS)]
            for query_id, query, bound in zip(asked["query_id"], asked["query"], asked["bound"]):
                near, scores = index.scan(np.asarray(query), query_id, bound, vectors, ids, blocks)
                if len(near):
                    found.append((query_id, near, scores))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    cell = ["list", "block", "part"]
    found = asked.groupBy(*cell).cogroup(kept.groupBy(*cell)).applyInPandas(
        compare, "query_id long, ids array<long>, scores array<double>").unionByName(
        started.select("query_id", "ids", "scores"))
    each = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("n")).select(
        "query_id", F.col("n.ids").alias("vec_id"), F.col("n.scores").alias("score")).distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    stored = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(stored.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), F.col("id") % 20 == 0)
