"""The corpus operators applied to the tables of one folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import (byte_bpe, fill_in_middle, language_id, license_scan, mixing, nearest_vectors, prefix_trie,
                          quality_classifier, quality_rules, repeats, simhash, url_filter, warc)
from ratelake.llm.tables import saved
from ratelake.session import new_run_folder

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "com/"),
    url_filter.Rule(url_filter.BLOCK, "example.com/en/"),
    url_filter.Rule(url_filter.ALLOW, "www.example.com/en/"),
    url_filter.Rule(url_filter.BLOCK, "net/es/"),
    url_filter.Rule(url_filter.BLOCK, "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _hash_remainder(key: str, divisor: int):
    """Remainder of the CRC-32 of a key's text; a fixed way to hold rows out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """The 50k byte-level vocabulary of a folder of tokenizer files, by default TOKENIZER_DIR."""
    return byte_bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "url_verdict.*")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _hash_remainder("doc_id", 4) == 2
    model = quality_classifier.train(docs, labels.where(~held_out))
    scored = quality_classifier.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and say how each payload is stored."""
    archives = new_run_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages").select("page_id", "url", "html"), archives)
    response = F.col("response")
    length = F.regexp_extract(response["http_header"], r"(?i)content-length: *(\d+)", 1).cast("long")
    stored = response["record_type"] == "response"
    found = saved(warc.captures(warc.read_records(spark, archives)).select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page: *(-?\d+)", 1).cast("long").alias("page_id"),
        F.when(stored, F.octet_length(response["payload"])).otherwise(length).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1(response["payload"])).otherwise(
            F.substring_index(response["payload_digest"], ":", -1)).alias("payload_digest"),
        response["record_type"].alias("record_type"), response["refers_to"].alias("refers_to_record"),
        response["record_id"].alias("record_id")))
    originals = found.where("record_type = 'response'").select(
        F.col("record_id").alias("original_record"), F.col("page_id").alias("refers_to"))
    return (found.join(originals, F.col("refers_to_record") == F.col("original_record"), "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document, in training order.

    Documents that it leaves out come last, by id.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return (mixing.plan_mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken",
                                         "mix.position").orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the token ids and of the decoded bytes."""
    decoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary(),
                              decoded="decoded")
    ids = F.col("tokens.ids")
    return decoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents declare: one row per document and licence."""
    found = license_scan.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.inline("licenses"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that name one."""
    docs = _table(spark, folder, "documents")
    held_out = _hash_remainder("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and symbol figures of every document, and whether it passes the rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    q = F.col("quality")
    return quality_rules.judge(docs).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words", "base_failed", "kept")])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat a passage of 20 words or more, and a digest of the others."""
    found = repeats.repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), length=20)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"),
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example; digests of its text and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    example = F.col("example")
    return made.select(
        "doc_id", example["units"].alias("n"), example["form"].alias("form"), example["begin"].alias("prefix_chars"),
        (example["end"] - example["begin"]).alias("middle_chars"),
        F.sha2(example["text"].cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(example).cast("binary"), 256).alias("restored_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, how many share it, what that saves, and a digest of those it ends."""
    trie = prefix_trie.build(turns, conversations)
    nobody = F.sha2(F.lit(b""), 256)
    return (trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens")
            .join(prefix_trie.member_digests(trie.ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))
