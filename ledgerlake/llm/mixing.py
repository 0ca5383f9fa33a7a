"""Copies of documents that bring every source to its token target.

The rates of a source's documents stay as close to one as the target allows
(least relative entropy).  The convex dual of that problem has one multiplier
per source and gives each document the rate ``exp(multiplier * size)``, capped
at ``most_copies``.  Newton steps on the multiplier need only the source's
histogram of document sizes, so all sources are solved side by side, one task
each.  Rates become whole copies from the largest size down, each size making
up for what the ones before it left over, so a source misses its target by less
than its small documents.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlake.llm.ranks import ranked, uniform
from ledgerlake.session import ensure_checkpoint_dir, ship_by_value

WORD = r"[^\x20\x09-\x0D]+"


def token_targets(sizes: DataFrame, most_copies: int) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``weight``.

    Targets share the total size by weight.  None exceeds ``most_copies`` times
    its source, and what is cut off goes to the others by weight: all open
    sources get the same ``level`` per unit of weight.
    """
    limit = F.col("source_size") * most_copies
    by_limit = Window.orderBy(limit / F.col("weight"), "position")
    filled = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(filled), F.lit(0))) / open_weight
    return (sizes.withColumn("_level", level)
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("_level").over(everything)))
            .drop("_level"))


def tilted_rates(sizes: np.ndarray, counts: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rate per size with ``sum(counts * sizes * rate) == target`` and every rate at most ``most``."""
    words = counts * sizes
    if target >= most * words.sum():
        return np.full(len(sizes), most)
    if target <= 0:
        return np.zeros(len(sizes))
    scaled = sizes / (words.sum() / counts.sum())
    low, high, tilt = -np.inf, np.inf, 0.0
    for _ in range(200):
        raw = np.exp(np.minimum(tilt * scaled, 50.0))
        rates = np.minimum(raw, most)
        gap = (words * rates).sum() - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        slope = (words * scaled * rates * (raw < most)).sum()
        step = tilt - gap / slope if slope > 0 else np.inf * -np.sign(gap)
        if not low < step < high or not np.isfinite(step):
            # outside the bracket: halve it, or widen it while one side is open
            step = (low + high) / 2 if np.isfinite(low) and np.isfinite(high) else 2 * tilt - np.sign(gap)
        tilt = step
    return rates


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Copies that all documents of one size take together, sizes descending.

    A document's copies are its rate rounded up or down.
    """
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, count, rate) in enumerate(zip(sizes, counts, rates)):
        owed += size * count * rate
        copies[i] = min(max(round(owed / size), np.floor(rate) * count), np.ceil(rate) * count)
        owed -= copies[i] * size
    return copies


def _plan(histogram: pd.DataFrame, most: int) -> pd.DataFrame:
    h = histogram.sort_values("size", ascending=False)
    sizes, counts = h["size"].to_numpy(float), h["documents"].to_numpy(float)
    rates = tilted_rates(sizes, counts, float(h["target"].iloc[0]), most)
    return pd.DataFrame({"cell_source": h["source"], "cell_size": h["size"], "documents": h["documents"],
                         "source_size": h["source_size"], "target": h["target"], "rate": rates,
                         "copies": whole_copies(sizes, counts, rates)})


def mixed_copies(documents: DataFrame, key: str, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
                 seed: int = 29) -> DataFrame:
    """Adds ``source_size``, ``target``, ``rate`` and ``copies`` to rows with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn.  A task
    handles a source's histogram, which has no more rows than the source has
    different document sizes.  Documents of size 0 take no part in the targets
    and keep one copy.  Equal documents of one size differ by one copy at most,
    chosen by a seeded hash, so reruns agree.
    """
    ship_by_value(sys.modules[__name__])
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") - 1) % len(weights) + 1)
    targets = token_targets(sources.withColumn("position", position).withColumn("weight", weight), most_copies)
    targets = targets.select(F.col("source").alias("target_source"), "source_size", "target")

    histogram = documents.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    none = histogram.where("size = 0").select(
        F.col("source").alias("cell_source"), F.col("size").alias("cell_size"), "documents", "source_size", "target",
        F.lit(1.0).alias("rate"), F.col("documents").alias("copies"))
    schema = ("cell_source string, cell_size long, documents long, source_size long, target double, rate double, "
              "copies long")
    cells = histogram.where("size > 0").groupBy("source").applyInPandas(
        lambda h: _plan(h, most_copies), schema).unionByName(none).checkpoint()
    placed = documents.join(cells, F.col("source").eqNullSafe(F.col("cell_source")) &
                            (F.col("size") == F.col("cell_size")))
    placed = placed.withColumn("_draw", uniform(F.lit(seed), F.col(key)))
    extra = (F.col("_rank") <= F.col("copies") % F.col("documents")).cast("int")
    each = F.floor(F.col("copies") / F.col("documents")) + extra
    return (ranked(placed, ["source", "size"], "_draw", F.col("documents"), [key], "_rank")
            .withColumn("copies", each.cast("int"))
            .select(*documents.columns, "source_size", "target", "rate", "copies"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, text_key) of every document, stored once."""
    ensure_checkpoint_dir(documents.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("text_key")).checkpoint()


def mix_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture weighted 1, 2, 3 by source takes from every document."""
    documents = document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed_copies(documents, "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate",
        "copies")
