"""Groups of documents whose sets of word 5-grams are nearly the same.

Documents with equal sets are taken together first.  Bands of MinHash values
propose pairs; each pair's values are then compared a few at a time, and the
pair is dropped as soon as the probability that it reaches the threshold, given
the values seen, falls below a tolerance.  What remains is verified on the sets
themselves.  Pairs never leave the task that compares them: it returns each
document's number of links and its link to the smallest document it reaches.

A band shared by many documents is cut into blocks, and every pair of blocks is
one piece of work, so no task holds a whole group.
"""

from __future__ import annotations

import sys
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import components, words
from ledgerlake.session import ensure_checkpoint_dir, ship_by_value

SHINGLE_WORDS = 5
THRESHOLD = 0.8
HASHES, BANDS, ROWS, STEP = 128, 25, 5, 16
# A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
BLOCK = 512
# Compared rows that one call handles together, roughly.
BATCH_DOCUMENTS = 1000


def least_agreement(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Fewest equal values after 16, 32, ... compared ones with which a pair stays.

    With a uniform prior, the similarity's posterior after m equal values of n
    is Beta(m + 1, n - m + 1); its mass above t is P(Binomial(n + 1, t) <= m).
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def sketches(texts: pa.Array) -> pa.Array:
    """Per text a key of its shingle set and the low 16 bits of its MinHash values; null without words."""
    factors = (words.mixed(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1))[:, None]
    shifts = words.mixed(np.arange(1001, 1001 + HASHES, dtype=np.uint64)).astype(np.uint32)[:, None]
    keys, sketch = [], []
    for text in texts:
        found = words.shingles(words.word_codes(text.as_py()), SHINGLE_WORDS)
        if not len(found):
            keys.append(None)
            sketch.append(None)
            continue
        short = (found >> np.uint64(32)).astype(np.uint32)
        least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(short), 2048):
            np.minimum(least, (short[i:i + 2048] * factors + shifts).min(axis=1), out=least)
        keys.append(np.array([found.sum(), words.mixed(found).sum()], np.uint64).tobytes())
        sketch.append(least.astype(np.uint16).tobytes())
    return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(sketch, pa.binary())],
                                      ["shingle_key", "sketch"])


def _surviving_pairs(values: np.ndarray, band: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Index pairs (i, j), j from first[i] to last[i], that pass every comparison and meet first in this band."""
    least = least_agreement()
    partners = np.maximum(last - first, 0)
    edges = np.searchsorted(np.cumsum(partners), np.arange(0, partners.sum() + 1, 1 << 16), side="left")
    left, right = [], []
    for a, b in zip(edges, [*edges[1:], len(partners)]):
        rows = np.arange(a, b)
        i = np.repeat(rows, partners[rows])
        j = np.arange(len(i)) - np.repeat(np.cumsum(partners[rows]) - partners[rows] - first[rows], partners[rows])
        agree = np.zeros(len(i), int)
        for k, needed in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            agree += (values[i, part] == values[j, part]).sum(axis=1)
            stays = agree >= needed
            i, j, agree = i[stays], j[stays], agree[stays]
        shared = (values[i, :BANDS * ROWS] == values[j, :BANDS * ROWS]).reshape(-1, BANDS, ROWS).all(axis=2)
        here = shared.argmax(axis=1) == band[i]
        left.append(i[here])
        right.append(j[here])
    return np.concatenate([np.zeros(0, int), *left]), np.concatenate([np.zeros(0, int), *right])


def _linked(texts: pd.Series, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs reach the threshold, by their shingle sets."""
    used = np.unique(np.concatenate([i, j]))
    sets = [words.shingles(words.word_codes(texts.iat[k]), SHINGLE_WORDS) for k in used]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = dict(zip(used.tolist(), np.split(codes, np.cumsum([len(s) for s in sets])[:-1])))
    present, linked, current = np.zeros(len(codes), bool), np.zeros(len(i), bool), None
    for n, (a, b) in enumerate(zip(i.tolist(), j.tolist())):
        if a != current:
            if current is not None:
                present[sets[current]] = False
            present[sets[a]] = True
            current = a
        both = np.count_nonzero(present[sets[b]])
        linked[n] = both >= THRESHOLD * (len(sets[a]) + len(sets[b]) - both) - 1e-9
    return linked


PIECE = ["bucket", "left", "right"]


def _candidates(batch: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The documents in order of their piece of work, and the index pairs that survive the comparison."""
    batch = batch.drop_duplicates([*PIECE, "document"]).sort_values([*PIECE, "side"], ignore_index=True)
    values = np.frombuffer(b"".join(batch["sketch"]), np.uint16).reshape(len(batch), HASHES)
    number = batch.groupby(PIECE, sort=False).ngroup().to_numpy()
    end = np.searchsorted(number, number, side="right")
    side, two_sided = batch["side"].to_numpy(), (batch["left"] != batch["right"]).to_numpy()
    second = np.searchsorted(2 * number + side, 2 * number + 1)
    first = np.where(two_sided, np.where(side == 0, second, end), np.arange(len(batch)) + 1)
    return batch, *_surviving_pairs(values, batch["band"].to_numpy(), first, end)


def promising(batch: pd.DataFrame) -> pd.DataFrame:
    """Documents that still have a partner, so that only their texts are fetched."""
    batch, i, j = _candidates(batch)
    return batch.iloc[np.unique(np.concatenate([i, j]))]


def compare_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Links of all documents in some pieces of work: (document, root, links)."""
    batch, i, j = _candidates(batch)
    document, copies = batch["document"].to_numpy(), batch["copies"].to_numpy()
    if len(i):
        linked = _linked(batch["text"], i, j)
        i, j = i[linked], j[linked]
    links, root = np.zeros(len(batch), np.int64), document.copy()
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    before = None
    while before is None or (before != root).any():
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
    met = links > 0
    return pd.DataFrame({"document": document[met], "root": root[met], "links": links[met]})


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_key, group_id, n_links, first_of_group) of every row.

    Two documents are linked if the Jaccard similarity of their word 5-grams is
    0.8 or more; a text of fewer words is one shingle.  ``group_id`` is the
    smallest key reached by links, ``n_links`` counts linked documents, copies
    included.  ``first_of_group`` marks one text of each group, and ``text_key`` is
    ``xxhash64`` of a row's text.  Documents without words link to none.  Rows that repeat a key
    are one document with several texts; a row without a key goes by a negative
    number made from its text.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    ship_by_value(sys.modules[__name__], words)
    text_key = F.xxhash64(text)
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(key), -1 - F.shiftrightunsigned(text_key, 1))
                            .alias("document"), text_key.alias("text_key"), F.col(text).alias("text"))
    sketched = rows.select("_key", "document", "text_key", F.arrow_udf(
        sketches, "struct<shingle_key:binary,sketch:binary>")("text").alias("s")).select(
        "_key", "document", "text_key", "s.*").checkpoint()
    sets = sketched.where("sketch is not null").groupBy("shingle_key", "sketch").agg(
        F.min(F.struct("document", "text_key")).alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "shingle_key", "sketch", "first.*", "copies").checkpoint()

    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", b * width + 1, width)) for b in range(BANDS)])
    banded = sets.select("document", "text_key", "copies", F.posexplode(bands).alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").withColumn(
        "blocks", F.ceil(F.col("members") / BLOCK).cast("int")).checkpoint()
    own = F.pmod(F.xxhash64("document"), F.col("blocks")).cast("int")
    members = (banded.join(shared, "bucket").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("bucket", "band", "document", "text_key", "copies", F.least("own", "other").alias("left"),
                       F.greatest("own", "other").alias("right"), (F.col("own") > F.col("other")).cast("int")
                       .alias("side")))
    # a member stands in one piece of work for each block of its band
    compared = shared.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0
    batches = max(1, compared // BATCH_DOCUMENTS)
    work = (members.join(sets.select("document", "text_key", "sketch"), ["document", "text_key"])
            .withColumn("batch", F.pmod(F.xxhash64(*PIECE), F.lit(batches))))
    kept = work.groupBy("batch").applyInPandas(promising, work.schema)
    found = (kept.join(rows.select("document", "text_key", "text"), ["document", "text_key"])
             .groupBy("batch").applyInPandas(compare_batch, "document long, root long, links long").checkpoint())

    roots = components.connected_components(
        found.where("document <> root").select(F.col("document").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("document").agg(F.sum("links").alias("links"))
    groups = (sets.select("shingle_key", "document", F.col("text_key").alias("first_text"), "copies").join(links, "document", "left")
              .join(roots.withColumnRenamed("node", "document"), "document", "left")
              .select("shingle_key", "first_text", F.coalesce("root", "document").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    first = (F.col("document") == F.col("root")) & (F.col("text_key") == F.col("first_text"))
    return sketched.select("_key", "document", "text_key", "shingle_key").join(groups, "shingle_key", "left").select(
        F.col("_key").alias(key), "text_key", F.coalesce("root", "document").alias("group_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce(first, F.lit(True)).alias("first_of_group"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and number of links of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_key")
