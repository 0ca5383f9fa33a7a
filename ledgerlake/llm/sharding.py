"""Shards that all carry the corpus's mixture of sources.

Rows of each source are put in a seeded random order and get their fractional
rank there; ordered by that fraction, the sources interleave in proportion, so
every equal cut of the order holds the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.ranks import ranked, uniform
from ledgerlake.session import ensure_checkpoint_dir


def interleaved_shards(rows: DataFrame, stratum: str, key: str, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0-based place in the shard).

    Shard sizes differ by one row at most, and so do a stratum's rows in any two
    shards, but for rounding at the cuts.  A null stratum counts as a stratum,
    and repeated or null keys are ordinary rows.  An empty table gives no rows.
    ``rows`` should be narrow: it is shuffled twice and stored once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sizes = rows.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_size"))
    drawn = (rows.withColumn("_draw", uniform(F.lit(seed), F.col(key), F.col(stratum)))
             .join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum"))).drop("_stratum"))
    ties = rows.columns
    fraction = (F.col("_rank") - 0.5) / F.col("_size")
    order = (ranked(drawn, [stratum], "_draw", F.col("_size"), ties, "_rank")
             .select(*rows.columns, "_draw", fraction.alias("_fraction")).checkpoint())
    total = order.count()
    place = F.col("_place") - 1
    shard = F.floor(place * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards).cast("long")
    return (ranked(order, [], "_fraction", F.lit(total), ["_draw", *ties], "_place")
            .withColumn("shard", shard).withColumn("slot", place - first).select(*rows.columns, "shard", "slot"))


def shard_documents_query(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its stored size and checksum."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleaved_shards(documents, "source", "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
