"""Corpus jobs: each takes a SparkSession and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import (byte_bpe, jaccard_join, language_id, licenses, line_frequency, odd_sketches,
                          packing, permutation_index, sharding, toxicity, url_rules)

#: Which parts of the example sites a crawl may keep.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out():
    """A fifth of the documents, by checksum of the id: no model learns from them."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"))
    summed = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"))
    return byte_bpe.decode_documents(summed).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    profiles = language_id.learn_languages(docs.where(~_held_out()))
    return language_id.identify_language(docs, profiles).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar documents."""
    return jaccard_join.jaccard_join(_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, linked where 85 % of the word shingles are shared."""
    return odd_sketches.near_duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it survives without boilerplate lines."""
    return line_frequency.apply_line_rules(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    table = _table(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(table, table.where("vec_id % 100 = 0"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards with the same mixture of sources."""
    dealt = sharding.interleave_shards(_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be kept, by the rules for its site and path."""
    return url_rules.judge_pages(_table(spark, data_dir, "pages"), SITE_RULES)
