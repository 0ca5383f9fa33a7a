"""A ledger of quality rules over documents.

``rule_ledger`` evaluates every rule once and stores its measurements with one
failure bit per rule.  A policy is a set of rules, so any version of it is
applied to the stored bits alone, and ``ablations`` tells from counts of bit
patterns what each rule removes, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

# Rules by name: true where a document fails.  A rule's bit is its place here; add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "many_symbols", "mostly_capitals"),
    3: tuple(RULES),
}
LATEST_POLICY = 3


def _bits(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _joined_pairs(hashes: str, apart: int) -> F.Column:
    """Hash of every element with the one ``apart`` places on, as far as there is one."""
    pairs = F.transform(F.col(hashes), lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))
    return F.slice(pairs, 1, F.greatest(F.size(hashes) - apart, F.lit(0)))


def _has_repeats(hashes: str) -> F.Column:
    return F.size(F.array_distinct(hashes)) < F.size(hashes)


def _repeated_words(documents: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside 8-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes, built from those of 2 and 4 words.
    Only a text that repeats 4 words can repeat 8, and only texts with a
    repeated window have theirs sorted to find where they start.
    """
    hashed = (documents.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
              .withColumn("_two", _joined_pairs("_one", 1)).withColumn("_four", _joined_pairs("_two", 2))
              .withColumn("_eight", F.when(_has_repeats("_four"), _joined_pairs("_four", 4))))
    placed = F.sort_array(F.transform("_eight", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    found = hashed.withColumn("_sorted", F.when(_has_repeats("_eight"), placed))
    near = lambda i: F.get("_sorted", i)["hash"]
    repeated = F.filter("_sorted", lambda w, i: w["hash"].eqNullSafe(near(i - 1)) | w["hash"].eqNullSafe(near(i + 1)))
    starts = found.withColumn("_starts", F.sort_array(F.transform(repeated, lambda w: w["start"])))
    covered = F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW_WORDS), F.get("_starts", i + 1) - s))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, w: n + w)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def rule_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, measurements, ``failed_rules``) of every document.

    Words are runs without ASCII white space.  A null text counts as empty: it
    measures 0 everywhere and fails ``few_words`` only.  Repeated rows stay.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = documents.select(
        F.col(key), words.alias("_words"), lines.alias("_lines"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    measured = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    ledger = _repeated_words(measured).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
    failed = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return ledger.withColumn("failed_rules", sum(failed[1:], failed[0]).cast("long"))


def passes(rules) -> F.Column:
    """Whether a ledger row fails none of the ``rules``."""
    return F.col("failed_rules").bitwiseAND(F.lit(_bits(rules))) == 0


def ablations(ledger: DataFrame, rules=POLICIES[LATEST_POLICY]) -> DataFrame:
    """Per rule: documents that fail it, and those that only it removes (kept if the rule were dropped)."""
    pattern = F.col("failed_rules").bitwiseAND(F.lit(_bits(rules)))
    patterns = ledger.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("documents"))
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(_bits([rule])).alias("bit"))
                               for rule in rules]))
    has = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("pattern") == F.col("r.bit")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("documents"))), F.lit(0))
    return patterns.select("*", each.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        count(has).alias("failed"), count(only).alias("removed_alone"))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and the latest policy's verdict for every document."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_RULES)).alias("base_failed"), passes(POLICIES[LATEST_POLICY]).alias("kept"),
        "failed_rules", F.lit(LATEST_POLICY).alias("policy"))
