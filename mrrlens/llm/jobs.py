"""The operators applied to the tables under a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_bpe, exact_top_k, importance_resampling, language_model_scores, license_scan, near_duplicates, packing, personal_data,
               quality_rules, secret_scan, spans, toxicity, url_filter)

#: Verdicts on known sites; the longest name that fits a URL decides.
SITES = (url_filter.site_rule("net/", "block"), url_filter.site_rule("example.net/en/", "allow"),
         url_filter.site_rule("example.com/de/", "block"), url_filter.site_rule("org/fr/", "allow"))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _counts(found: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(spans.of_kind(found, kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    kinds = personal_data.KINDS
    return found.select("doc_id", *_counts(F.col("known"), kinds),
                        _sha256(spans.joined(F.col("known"), kinds, by_kind=True)).alias("base_sha256"),
                        spans.joined(F.col("spans"), kinds, by_kind=True).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = _tokenizer("byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.decode(byte_bpe.encode(_read(spark, data_dir, "documents"), path), path)
    return ids.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                      _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: known sites first, then patterns of low-value pages."""
    return url_filter.filter_urls(_read(spark, data_dir, "pages"), (*SITES, *url_filter.LOW_VALUE_PAGES))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known formats, and all spans."""
    found = secret_scan.find_secrets(_read(spark, data_dir, "documents"))
    known, kinds = spans.of_kind(F.col("spans"), *secret_scan.KNOWN_KINDS), secret_scan.KNOWN_KINDS
    return found.select("doc_id", *_counts(F.col("spans"), kinds),
                        _sha256(spans.joined(known, kinds, by_kind=False)).alias("base_sha256"),
                        spans.joined(F.col("spans"), (*kinds, secret_scan.ENTROPY_KIND), by_kind=False).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs learned per language."""
    return quality_rules.judge_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def _is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that a toxicity model may learn from: all but the held-out fifth."""
    return _read(spark, data_dir, "labels").filter(~_is_held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the held-out fifth."""
    documents = _read(spark, data_dir, "documents")
    scored = toxicity.score(documents, toxicity.train(documents, toxicity_labels(spark, data_dir)))
    return scored.select("doc_id", F.coalesce(_is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    packed = packing.pack(_read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(_read(spark, data_dir, "documents"))


def target_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to the benchmark's passages than to the corpus."""
    return language_model_scores.score(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all vectors."""
    vectors = _read(spark, data_dir, "embeddings")
    return exact_top_k.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: places of the licenses' names, and labels of all notices."""
    found = license_scan.find_licenses(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
                        F.array_join("names", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def target_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that resembles the benchmark's passages."""
    return importance_resampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
