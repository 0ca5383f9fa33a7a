r"""Passwords, access keys and other random strings in documents.

Three patterns find secrets that announce themselves.  Further long tokens are
judged by two Markov models of neighbouring characters, one of random strings
and one of ordinary identifiers: a token whose log-likelihood ratio between the
two is high enough is a secret as well.  The models are trained from labelled
tokens; ``labelled_tokens`` takes them from the documents themselves.

Spans are (kind, start, end) in code points, the end exclusive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.ranks import uniform

# The look-ahead only spares most places the alternatives.
ASSIGN = r"""(?=[pstaPSTA])(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# A run of 24 or more is a run of any length that passes the length test, found sooner.
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# Strings long enough to be judged by their characters, and to stand for ordinary identifiers in training.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
# Every access key and every hexadecimal string is or lies in one of these.
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}"
KINDS = ("assign", "access", "hex", "random")
# Matches that one inner pass over an array takes together.
BLOCK = 64
# Characters that are passed over at most to reach a place in a text.
CHUNK = 1 << 15
SPAN = "struct<start:int,order:int,end:int,kind:string>"

# Letters, digits and signs of a token: the alphabet of both models.
ALPHABET = 67
CODES = 128
# Weight of single characters beside pairs, in pairs.
LEANING = 20.0
SAMPLED_DOCUMENTS = 20_000
# Log of the odds against a long token being random before its characters are seen.
PRIOR_LOG_ODDS = 12.0


def _once(value: F.Column, use) -> F.Column:
    """``use(value)`` with the value computed once, however often and in whatever lambda it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: F.Column, start: F.Column, kind: str, step) -> F.Column:
    """What ``step(state, item)``, a struct of the next ``state`` and an ``out`` of type ``kind``, makes of each item in turn.

    Appending copies an array, so outputs are gathered in blocks first: the
    copies then stay small beside one long array's.
    """
    state_of = lambda state, out: F.struct(state.alias("state"), out.alias("out"))
    none = lambda kind: F.array().cast(f"array<{kind}>")
    inner = lambda state, item: _once(step(state["state"], item), lambda made: state_of(
        made["state"], F.array_append(state["out"], made["out"])))

    def all_of(items):
        outer = lambda state, block: _once(
            F.aggregate(F.slice(items, block * BLOCK + 1, BLOCK), state_of(state["state"], none(kind)), inner),
            lambda made: state_of(made["state"], F.array_append(state["out"], made["out"])))
        blocks = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
        return F.aggregate(blocks, state_of(start, none(f"array<{kind}>")), outer, lambda state: F.flatten(state["out"]))

    return _once(items, all_of)


def _matches(text: F.Column, pattern: str, possible: F.Column) -> F.Column:
    """Every match of ``pattern`` with its start, from the lengths of the pieces between matches.

    ``possible`` is a cheaper test that every text with a match passes.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.split(text, pattern, -1), lambda p: F.char_length(p))
    steps = F.filter(F.arrays_zip(pieces.alias("gap"), found.alias("found")), lambda s: s["found"].isNotNull())
    step = lambda at, s: F.struct(
        (at + s["gap"] + F.char_length(s["found"])).alias("state"),
        F.struct((at + s["gap"]).alias("start"), s["found"].alias("found")).alias("out"))
    return F.when(possible & text.rlike(pattern), _scan(steps, F.lit(0), "struct<start:int,found:string>", step))


def _spans(text: F.Column, kind: str, pattern: str, possible: F.Column, passes) -> F.Column:
    span = lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                              (m["start"] + F.char_length(m["found"])).alias("end"), F.lit(kind).alias("kind"))
    none = F.array().cast(f"array<{SPAN}>")
    return F.coalesce(F.transform(F.filter(_matches(text, pattern, possible), lambda m: passes(m["found"])), span), none)


def announced_secrets(text: F.Column, long_tokens: F.Column) -> F.Column:
    """Spans of the three patterns, by start, then by the order of ``KINDS``.

    ``long_tokens`` says whether the text matches ``LONG_TOKEN``.
    """
    assigned = lambda found: F.char_length(F.regexp_extract(found, ASSIGN, 2)) >= 6
    return F.sort_array(F.concat(
        _spans(text, "assign", ASSIGN, F.lit(True), assigned),
        _spans(text, "access", ACCESS, long_tokens, lambda found: F.char_length(found) >= 20),
        _spans(text, "hex", HEX, long_tokens, lambda found: F.char_length(found) >= 24)))


def labelled_tokens(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    most: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """(token, secret) samples: values the patterns found, and long words of texts where they found none.

    They come from about ``most`` documents, chosen by hash, or from all if
    there are fewer.
    """
    sample = documents.where(uniform(F.lit("secrets"), F.col(key), F.col(text)) < most / max(documents.count(), 1))
    announced = F.col(text).rlike("|".join((ASSIGN, f"(?-i:{ACCESS})", f"(?-i:{HEX})")))
    values = F.concat(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)),
                      F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)))
    words = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    return (sample.where(F.col(text).isNotNull()).select(text, announced.alias("secret"))
            .select("secret", F.explode(F.when(F.col("secret"), values).otherwise(words)).alias("token"))
            .where("char_length(token) >= 12").distinct())


def random_string_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) per pair of neighbouring characters.

    A pair's chance leans on how often its second character occurs at all, the
    more so the rarer the first one is.  Without samples both models are uniform
    and no token is called random.
    """
    pairs = samples.select("secret", F.explode(F.sequence(F.lit(1), F.char_length("token") - 1)).alias("i"), "token")
    code = lambda offset: F.ascii(F.substring("token", F.col("i") + offset, F.lit(1)))
    counts = pairs.groupBy("secret", code(0).alias("a"), code(1).alias("b")).count().collect()
    seen = {secret: np.zeros((CODES, CODES)) for secret in (True, False)}
    for r in counts:
        seen[r.secret][r.a, r.b] = r["count"]

    def chances(pairs: np.ndarray) -> np.ndarray:
        alone = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * ALPHABET)
        return (pairs + LEANING * alone) / (pairs.sum(axis=1, keepdims=True) + LEANING)

    return np.log(chances(seen[True]) / chances(seen[False])).ravel().tolist()


def _ratio(token: F.Column, table: F.Column) -> F.Column:
    code = lambda i: F.ascii(F.substring(token, i, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(token) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, code(i) * CODES + code(i + 1)))


def _apart(spans: F.Column) -> F.Column:
    """``spans`` without the random strings that an announced secret overlaps; sorted by start before and after."""
    guessed = lambda s: s["kind"] == "random"

    def free(spans, start, seen, clear):
        step = lambda state, s: F.struct(
            F.when(guessed(s), state).otherwise(seen(state, s)).alias("state"),
            F.struct(s.alias("span"), (~guessed(s) | clear(state, s)).alias("stays")).alias("out"))
        judged = _scan(spans, F.lit(start), f"struct<span:{SPAN},stays:boolean>", step)
        return F.transform(F.filter(judged, lambda j: j["stays"]), lambda j: j["span"])

    behind = free(spans, 0, lambda reach, s: F.greatest(reach, s["end"]), lambda reach, s: reach <= s["start"])
    return F.reverse(free(F.reverse(behind), 2 ** 31 - 1, lambda _, s: s["start"], lambda first, s: first >= s["end"]))


def find_secrets(documents: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """``documents`` with ``announced`` and ``secrets``: the patterns' spans, and all spans.

    A random string is added where no announced span overlaps it.  A null text
    has no spans.  Columns of these two names are replaced.
    """
    whole = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    announced = announced_secrets(whole, whole.rlike(LONG_TOKEN))
    guessed = _spans(whole, "random", TOKEN, F.lit(True), lambda token: _ratio(token, table) > PRIOR_LOG_ODDS)
    found = documents.withColumn("announced", announced).withColumn("secrets", guessed)
    mixed = (F.size("announced") > 0) & (F.size("secrets") > 0)
    every = F.sort_array(F.concat("announced", "secrets"))
    return found.withColumn("secrets", F.when(mixed, _apart(every)).otherwise(every))


def _part(chunks: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """Characters from ``start`` to ``end`` of a text that is cut into chunks."""
    first = F.floor(start / CHUNK).cast("int")

    def inside(chunk, i):
        skipped = F.greatest(start - (first + i) * CHUNK, F.lit(0))
        return F.substring(chunk, skipped + 1, end - (first + i) * CHUNK - skipped)

    return F.array_join(F.transform(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), inside), "")


def redacted(text: F.Column, spans: F.Column, mark: str = "[secret]") -> F.Column:
    """``text`` with every span, or chain of overlapping spans, replaced by ``mark``; spans are sorted by start."""
    length = F.char_length(text)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(length / CHUNK).cast("int")),
                         lambda i: F.substring(text, i * CHUNK + 1, F.lit(CHUNK)))
    end = F.struct(length.alias("start"), F.lit(0).alias("order"), length.alias("end"), F.lit("rest").alias("kind"))

    def pieces(chunks):
        step = lambda reach, s: F.struct(
            F.greatest(reach, s["end"]).alias("state"),
            F.when(s["kind"] == "rest", _part(chunks, reach, s["end"])).when(s["start"] < reach, F.lit("")).otherwise(
                F.concat(_part(chunks, reach, s["start"]), F.lit(mark))).alias("out"))
        return F.array_join(_scan(F.concat(spans, F.array(end)), F.lit(0), "string", step), "")

    return F.when(F.size(spans) > 0, _once(chunks, pieces)).otherwise(text)


def secret_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets, the announced ones also as counts and a digest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, random_string_model(labelled_tokens(documents)))
    count = lambda kind: F.size(F.filter("announced", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined("announced"), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))
