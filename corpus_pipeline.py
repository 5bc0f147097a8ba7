"""Turn a table of documents into tokens for training: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  :func:`run` writes every
stage's result as Parquet in the cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import byte_bpe, language_id, mixing, quality_rules, simhash
from ratelake.llm.queries import vocabulary
from ratelake.llm.tables import free_name, own_columns
from ratelake.session import new_run_folder


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't."""
    return quality_rules.keep_good(docs)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's own languages, more likely than not.

    The languages are learned from the ``lang`` column; if it is null throughout, all are kept.
    A text in none of them, or in no language, has trigrams that are nearer to chance than to the
    usual text of the likeliest language.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    language = free_name(docs, "language")
    found = F.col(language)
    return own_columns(language_id.predict(docs, model, output=language)
                       .where((found["score"] > 0.5) & (found["fit"] > 0.5)), docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most 3 bits apart."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=3)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, repeated or left out as the target weights ask."""
    return mixing.curriculum(docs)


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, the token ids, and whether they decode to the text again."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), vocabulary(), decoded="decoded")
    return encoded.select(
        "doc_id", "source", F.size("tokens.ids").alias("n_tokens"), F.col("tokens.ids").alias("token_ids"),
        (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("quality rules", quality_stage),
    ("language identification", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
