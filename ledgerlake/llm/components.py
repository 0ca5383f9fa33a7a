"""Connected components of links too many for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, functions as F

from ledgerlake.session import ensure_checkpoint_dir


def _toward_smallest(edges: DataFrame, whole: bool) -> DataFrame:
    """Neighbours of each node linked to its smallest neighbour instead.

    ``whole`` considers all neighbours and moves the larger ones; otherwise only
    smaller neighbours count, and the node moves as well.
    """
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if whole else edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a").where("b > a" if whole else "b <> m").select(F.col("b").alias("a"),
                                                                              F.col("m").alias("b"))
    return (moved if whole else moved.unionByName(least.select("a", F.col("m").alias("b")))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b) but the roots, the smallest node of each component.

    Alternates two steps that keep components and pull every node toward its
    smallest neighbour, until nothing changes; a component of n nodes needs
    about log n rounds.  No step gathers a node's neighbours in one place.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        seen = Observation(uuid.uuid4().hex)
        state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("state")
        current = _toward_smallest(_toward_smallest(current, True), False).observe(seen, state).checkpoint()
        after = seen.get["state"]
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
