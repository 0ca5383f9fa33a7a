"""From raw documents to token ids, in five stages.

Each stage takes the documents its predecessor kept.  ``run`` stores every
stage's result as Parquet in the shared folder and reads it again for the next,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import bpe, language, mixing, near_duplicates, secret_scan
from ledgerlake.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _identity(text_key: F.Column) -> list[F.Column]:
    """A row's id and text as two keys without nulls: joining on them and dropping repeats share one shuffle."""
    return [F.coalesce("doc_id", -1 - F.shiftrightunsigned(text_key, 1)).alias("_document"), text_key.alias("_text")]


def _decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents with the decision made for their id and text; repeated rows once."""
    keys = ["_document", "_text"]
    return docs.select(*COLUMNS, *_identity(F.xxhash64("text"))).dropDuplicates(keys).join(decisions, keys)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language (null, or without letters) and fills in missing labels.

    Without any label to learn from, the labels stay null.
    """
    names, table = language.train_languages(docs)
    if not names:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    # Spark would evaluate a deterministic function once for the filter and again for the label
    identify = language.identify(names, table).asNondeterministic()
    found = docs.withColumn("_found", identify("text")["lang"])
    return found.where(F.col("_found") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "_found")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    firsts = groups.where("first_of_group").select(*_identity(F.col("text_key"))).distinct()
    return _decided(docs, firsts).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    model = secret_scan.random_string_model(secret_scan.labelled_tokens(docs))
    clean = secret_scan.find_secrets(docs, model).withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources meet their token targets."""
    copies = mixing.mixed_copies(mixing.document_sizes(docs), "doc_id").groupBy(
        *_identity(F.col("text_key"))).agg(F.sum("copies").cast("int").alias("copies"))
    repeated = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return _decided(docs, copies.where("copies > 0")).select(*COLUMNS, repeated.alias("_copy")).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    return bpe.encode_documents(docs).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
