"""Long passages that occur more than once in the corpus, by seed and extend.

Of the 12-word runs in every window of 35 words the one with the least hash is
the window's seed, so equal windows have equal seeds, and a text needs only one
seed for about ten words.  Texts meet on seeds that occur more than once.  A
seed together with all windows it stands for is its context: where all contexts
of a seed are equal, the match extends over all of it both ways, and copies need
no further look.  Only seeds with different surroundings are extended word by
word, one text for each different context.  Overlapping repeated windows together
are the maximal repeats.

Everything is counted or joined on hashes of 128 bits and more (a seed with its
context or window); no pairs of copies are made and no group is gathered.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import words
from ledgerlake.session import ensure_checkpoint_dir, new_run_dir, ship_by_value

WINDOW_WORDS = 35
SEED_WORDS = 12


def window_seeds(codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seeds of a text's windows, from its word codes: (seed, context, first window, number of windows)."""
    windows = len(codes) - WINDOW_WORDS + 1
    if windows < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    firsts = np.arange(len(codes) - SEED_WORDS + 1)
    runs = words.span_codes(codes, firsts, firsts + SEED_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(runs, WINDOW_WORDS - SEED_WORDS + 1)
    seed_at = inside.argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.diff(seed_at, prepend=-1))
    end = np.append(first[1:], windows)
    return runs[seed_at[first]], words.span_codes(codes, first, end + WINDOW_WORDS - 1), first, end - first


def _seeds(batches):
    """Distinct seeds and contexts of each text, with all first windows at which they stand."""
    for batch in batches:
        keys, found, firsts = [], [], []
        for key, text in zip(batch.column("text_key"), batch.column("text")):
            seed, context, first, windows = window_seeds(words.word_codes(text.as_py()))
            if len(seed):
                # a phrase said over and over has the same context at each turn
                _, one, same, times = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
                keys.append(np.full(len(one), key.as_py()))
                found.append((seed[one], context[one], windows[one], times))
                firsts.append(first[np.argsort(same, kind="stable")])
        seed, context, windows, times = (np.concatenate([np.zeros(0, np.uint64), *column]).astype(kind) for column, kind in
                                         zip(zip(*found) if found else [()] * 4, (np.int64, np.int64, np.int32, np.int32)))
        placed = pa.ListArray.from_arrays(np.cumsum([0, *times]).astype(np.int32),
                                          np.concatenate([np.zeros(0, int), *firsts]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([np.concatenate([np.zeros(0, int), *keys]), seed, context, windows, placed],
                                         ["text_key", "seed", "context", "windows", "firsts"])


def _extended(batches):
    """One row per window of each asked context."""
    for batch in batches:
        for key, text, asked in zip(batch.column("text_key"), batch.column("text"), batch.column("asked")):
            codes, asked = words.word_codes(text.as_py()), asked.values
            counts, firsts = asked.field("windows").to_numpy(), asked.field("first").to_numpy()
            owner = np.repeat(np.arange(len(counts)), counts)
            first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - firsts, counts)
            window = words.span_codes(codes, first, first + WINDOW_WORDS)
            yield pa.RecordBatch.from_arrays(
                [np.full(len(owner), key.as_py()), first.astype(np.int32), window.astype(np.int64),
                 *(pa.array(asked.field(name)).take(pa.array(owner)) for name in ("seed", "context", "copied"))],
                ["text_key", "first", "window", "seed", "context", "copied"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(text_key, first, windows) runs of 35-word windows that also start elsewhere, of texts (text_key, text)."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    ship_by_value(sys.modules[__name__], words)
    places = texts.select("text_key", "text").mapInArrow(
        _seeds, "text_key long, seed long, context long, windows int, firsts array<int>")
    # stored first, so that Spark can split a frequent seed when it is joined
    shared = places.groupBy("seed").agg(F.sum(F.size("firsts")).alias("n"), F.min("context").alias("a"),
                                        F.max("context").alias("b")).where("n > 1").select(
        "seed", (F.col("a") != F.col("b")).alias("mixed")).checkpoint()
    # of the seeds that occur again, only those with different contexts are still needed by name
    folder = new_run_dir(spark, "repeated_windows")
    places.join(shared, "seed").select("text_key", "firsts", "windows", *[
        F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("seed", "context")]).write.parquet(folder)
    met = spark.read.parquet(folder)
    mixed = met.where("seed IS NOT NULL")
    contexts = mixed.groupBy("seed", "context").agg(
        (F.sum(F.size("firsts")) > 1).alias("copied"),
        F.min(F.struct("text_key", F.get("firsts", F.lit(0)).alias("first"), "windows")).alias("at"))

    asked = contexts.groupBy(F.col("at.text_key").alias("text_key")).agg(F.collect_list(
        F.struct("at.first", "at.windows", "seed", "context", "copied")).alias("asked"))
    windows = texts.join(asked, "text_key").mapInArrow(
        _extended, "text_key long, first int, window long, seed long, context long, copied boolean")
    # a context never holds one window twice, so two contexts or a copied one make it a repeat
    repeated = windows.groupBy("seed", "window").agg(
        F.min("context").alias("a"), F.max("context").alias("b"), F.bool_or("copied").alias("c")).where("a <> b OR c")
    alone = windows.where("NOT copied").join(repeated.select("seed", "window"), ["seed", "window"])
    copied = mixed.join(contexts.where("copied").select("seed", "context"), ["seed", "context"])
    return (met.where("seed IS NULL").unionByName(copied).select("text_key", F.explode("firsts").alias("first"), "windows")
            .unionByName(alone.select("text_key", "first", F.lit(1).alias("windows"))))


def _cut(batches):
    """Texts without the words of their repeated windows, which are also returned as maximal runs."""
    for batch in batches:
        rows = []
        for text, found in zip(batch.column("text"), batch.column("found")):
            held = (text.as_py() or "").encode("utf-8", "replace").split()
            change = np.zeros(len(held) + 1, np.int64)
            if found.is_valid:
                first = found.values.field("first").to_numpy()
                np.add.at(change, first, 1)
                np.add.at(change, first + found.values.field("windows").to_numpy() + WINDOW_WORDS - 1, -1)
            repeated = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(repeated, prepend=False))
            ends, kept = edges[1::2].tolist(), []
            for start, end in zip([0, *ends], [*edges[::2].tolist(), len(held)]):
                kept += held[start:end]
            rows.append((len(held), b" ".join(kept).decode(), [
                {"first_word": a, "end_word": b} for a, b in zip(edges[::2].tolist(), ends)]))
        spans = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))
        n, kept, repeats = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(n, pa.int64()), pa.array(kept, pa.string()), pa.array(repeats, spans)],
            ["key", "n_words", "kept", "repeats"])


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, kept, repeats) of every row: its text without passages that occur elsewhere too.

    A word goes if it lies in 35 consecutive words that also start at any other
    place, in the same text or another; every copy is cut, the first one too.
    ``repeats`` are the maximal runs of removed words, ends exclusive; ``kept``
    has the other words joined by one space.  Words are runs without ASCII white
    space.  A null or blank text has no words and an empty ``kept``; repeated
    rows are copies of each other, so those of 35 words or more lose everything.
    Other columns are left out, whatever their names.
    """
    texts = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    found = repeated_windows(texts).groupBy("text_key").agg(F.collect_set(F.struct("first", "windows")).alias("found"))
    schema = f"key {documents.schema[key].dataType.simpleString()}, n_words long, kept string, " \
             "repeats array<struct<first_word:long,end_word:long>>"
    return texts.join(found, "text_key", "left").mapInArrow(_cut, schema).withColumnRenamed("key", key)


def without_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of those that stay."""
    cut = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end_word"] - r["first_word"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
