"""Words that are probably variants of a more frequent word, one letter apart.

A word's letters are a multiset, seen as a binary vector: the first ``e``, the
second ``e`` and so on are places of their own.  One replaced letter changes two
places, one more letter changes one.  The places are dealt to four parts, so two
near words agree in at least two parts, or three if one is longer.  Every choice of
so many parts is a signature; near words share one exactly and meet in an equi-join,
where their edit distance is verified.  As anagrams share all letters, a signature
also names the half of the word that the edit leaves as it is.
"""

from __future__ import annotations

import itertools
import math
import re
import sys
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.session import ensure_checkpoint_dir, ship_by_value

MIN_LETTERS, MIN_OCCURRENCES = 6, 5
# A form occurs at least so many times as often as its variant.
DOMINANCE = 5
PARTS = 4
WORD = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all runs of letters A-Z, a-z and U+00C0 to U+00FF with six letters or more; A-Z lower-cased."""
    ship_by_value(sys.modules[__name__])

    def count(batches):
        for batch in batches:
            found = Counter()
            for value in batch.column(0):
                # bytes lower-case A-Z only
                found.update(WORD.findall((value.as_py() or "").encode("utf-8", "replace").lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             ["word", "n"])

    return documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_parts(word: str) -> list[str]:
    """The word's letters, each with its number among equal ones, in four parts."""
    parts, seen = [[] for _ in range(PARTS)], Counter()
    for letter in sorted(word):
        seen[letter] += 1
        parts[(ord(letter) + 3 * seen[letter]) % PARTS].append(f"{letter}{seen[letter]}")
    return ["".join(part) for part in parts]


def signatures(word: str) -> dict[str, list[int]]:
    """Signatures shared with near words of equal length, with longer ones and with shorter ones."""
    parts, found = _letter_parts(word), {}
    for role, shorter, changed in (("equal", len(word), 2), ("longer", len(word), 1), ("shorter", len(word) - 1, 1)):
        middle = shorter // 2
        halves = (f"{word[:middle]}-", f"-{word[len(word) - shorter + middle:]}")
        keys = [(shorter, changed, half, chosen, *(parts[i] for i in chosen)) for half in halves
                for chosen in itertools.combinations(range(PARTS), PARTS - changed)]
        found[role] = [int.from_bytes(blake2b(repr(key).encode(), digest_size=8).digest(), "big", signed=True) for key in keys]
    return found


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n), both ways, of words (word, n) that differ by one inserted, deleted or replaced letter."""
    ship_by_value(sys.modules[__name__])
    roles = ["equal", "longer", "shorter"]
    signed = F.arrow_udf(lambda words: pa.array([signatures(w.as_py()) for w in words], pa.struct(
        [(role, pa.list_(pa.int64())) for role in roles])), "struct<equal:array<long>,longer:array<long>,shorter:array<long>>")
    # the struct is used several times but must be made once
    found = counts.select("word", "n", signed.asNondeterministic()("word").alias("s")).checkpoint()
    side = lambda role, word, n: found.select(
        F.explode(f"s.{role}").alias("signature"), F.col("word").alias(word), F.col("n").alias(n),
        F.lit(role == "equal").alias("equal"))
    shorter = side("equal", "a", "a_n").unionByName(side("longer", "a", "a_n"))
    longer = side("equal", "b", "b_n").unionByName(side("shorter", "b", "b_n"))
    pairs = shorter.join(longer, ["signature", "equal"]).where(
        (~F.col("equal") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)).select(
        "a", "a_n", "b", "b_n").distinct()
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*")


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root): where the chain of forms (word, root) of at most ``longest`` steps ends; each round doubles the steps."""
    for _ in range(math.ceil(math.log2(longest))):
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return forms


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of six letters or more that occurs five times or more.

    ``form`` is the word's most frequent near word, the first in code-point order
    among ties, if it occurs at least five times as often; ``root`` follows forms to
    the last one and is the word itself without a form.  Null and blank texts have
    no words; repeated rows count again.  Other columns are not looked at.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counts = word_counts(documents, text).where(F.col("n") >= MIN_OCCURRENCES).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    accepted = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", F.when(accepted, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, -F.col("best.less")).alias("form_n")).checkpoint()
    # counts grow by the factor with every step of a chain
    most = found.agg(F.max("n")).first()[0] or MIN_OCCURRENCES
    steps = max(1, int(math.log(most / MIN_OCCURRENCES, DOMINANCE)) + 1)
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
