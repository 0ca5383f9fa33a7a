"""Languages of a document as a mixture.

A text is cut into short stretches.  Each language's character trigram model,
counted over all labelled documents, gives every stretch a likelihood;
expectation-maximisation finds the shares in which languages must be mixed to
explain all stretches.  A further language is admitted only while it raises the
log-likelihood by more than its penalty.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.session import ship_by_value

UNKNOWN = "und"
GRAMS = 1 << 16
STRETCH = 64
# Trigrams of a stretch overlap: each character is seen three times.
OVERLAP = 3.0


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashed trigrams around every letter, lower case, other characters all alike."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = letters[codes]
    codes = codes * letter
    gram = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    return ((gram ^ (gram >> np.uint32(15))) & np.uint32(GRAMS - 1))[letter[1:-1]]


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and log-probabilities (trigram, language), from all rows with a text and a label.

    The driver gets one count for each trigram and language, at most 65,536 a language.
    """
    ship_by_value(sys.modules[__name__])
    letters = letter_table()

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if label not in counts:
                    counts[label] = np.zeros(GRAMS, np.int64)
                counts[label] += np.bincount(trigrams(value.as_py(), letters), minlength=GRAMS)
        for label, seen in counts.items():
            grams = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams), pa.string()), grams, seen[grams]],
                                             ["lang", "gram", "seen"])

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counted = (rows.mapInArrow(count, "lang string, gram long, seen long")
               .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas())
    names = sorted(counted["lang"].unique())
    table = np.full((GRAMS, len(names)), 0.5)
    table[counted["gram"], np.searchsorted(names, counted["lang"])] += counted["seen"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixture(likelihoods: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares of the columns that best explain the rows (log-likelihoods), and the log-likelihood reached."""
    top = likelihoods.max(axis=1, keepdims=True)
    chance = np.exp(likelihoods - top)
    shares = np.full(chance.shape[1], 1 / chance.shape[1])
    for _ in range(rounds):
        joint = chance * shares
        shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares, float((np.log(chance @ shares) + top[:, 0]).sum())


def language_shares(stretches: np.ndarray) -> dict[int, float]:
    """Shares by language index for log-likelihoods (stretch, language).

    Starts from the best single language and admits the one that helps most
    while the gain exceeds the penalty of a further share and choice.
    """
    penalty = 0.5 * np.log(len(stretches)) + np.log(stretches.shape[1]) + 1.0
    alone = stretches.sum(axis=0)
    chosen, shares, reached = [int(alone.argmax())], np.ones(1), float(alone.max())
    best_possible = float(stretches.max(axis=1).sum())
    while len(chosen) < stretches.shape[1] and best_possible - reached > penalty:
        tried = [(*mixture(stretches[:, [*chosen, k]]), k) for k in range(stretches.shape[1]) if k not in chosen]
        new_shares, new_reached, k = max(tried, key=lambda t: t[1])
        if new_reached - reached <= penalty:
            break
        chosen, shares, reached = [*chosen, k], new_shares, new_reached
    return dict(zip(chosen, shares.tolist()))


def identify(names: list[str], table: np.ndarray):
    """Column function: text to (lang, score, languages).

    ``lang`` has the largest share, ``score`` is that share, and ``languages``
    maps all languages found to their shares.  A null text, one without a
    letter, or an empty model gives ``und`` with score 0.
    """
    ship_by_value(sys.modules[__name__])
    letters = letter_table()

    def detect(text: str | None) -> dict[str, float]:
        grams = trigrams(text or "", letters)
        if not len(grams) or not names:
            return {}
        step = STRETCH << 14
        stretches = np.concatenate([
            np.add.reduceat(table[part], np.arange(0, len(part), STRETCH), axis=0, dtype=np.float64)
            for part in (grams[i:i + step] for i in range(0, len(grams), step))])
        return {names[k]: share for k, share in language_shares(stretches / OVERLAP).items()}

    def detect_all(texts: pa.Array) -> pa.Array:
        found = [detect(text.as_py()) for text in texts]
        best = [max(f, key=f.get, default=UNKNOWN) for f in found]
        return pa.StructArray.from_arrays(
            [pa.array(best, pa.string()), pa.array([min(f.get(b, 0.0), 1.0) for f, b in zip(found, best)], pa.float64()),
             pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))],
            ["lang", "score", "languages"])

    return F.arrow_udf(detect_all, "struct<lang:string,score:double,languages:map<string,double>>")


def identify_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    names, table = train_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), identify(names, table)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages"))
