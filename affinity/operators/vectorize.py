"""TF-IDF vectors of the text signals, as long tables.

Documents are vectorised once per distinct text: identical documents (common for
genre lists) share one vector, and their multiplicity still counts in the
document frequency and in N, the number of feature rows.  A document's key is a
128-bit hash pair of its text.  The plan keeps one document per task from the
term explode to the L2 norm: the documents are hash-partitioned by key once,
and the per-document term counts and the norm window reuse that partitioning.

Weights: ``tf * (ln((1 + N) / (1 + df)) + 1)``, divided by the document's L2
norm over the kept terms.  A term is kept when ``df >= min_df`` (an int is a
count, a float a fraction of N).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, BuildConfig, TextSignal
from affinity.functions.stopwords import ENGLISH_STOP_WORDS
from affinity.functions.text import analyze_text, assemble_document, join_tokens, repeat_tokens
from affinity.session import materialize

# A vocabulary at most this large is broadcast to the term-weight join; a larger
# one goes through a shuffle join (where AQE splits partitions of hot terms).
MAX_BROADCAST_TERMS = 2_000_000


def document_key(document: Column) -> Column:
    """A 128-bit key of a document's text (two independent 64-bit hashes)."""
    return F.struct(F.xxhash64(document).alias("h1"),
                    F.xxhash64(F.lit(1), document).alias("h2"))


def signal_document(signal: str, config: BuildConfig = DEFAULT_CONFIG) -> Column:
    """The text one feature row is vectorised from for a text signal."""
    if signal == "genres":
        return join_tokens(F.col("genres"))
    if signal == "crew":
        return assemble_document([F.col("director"), F.col("actors")])
    if signal == "content":
        return assemble_document([F.col("keywords"),
                                  repeat_tokens(F.col("overview"), config.overview_repeat)])
    raise KeyError(signal)


def signal_rows(features: DataFrame, signal: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """(tmdb_id, document): one row per feature row, repeats kept."""
    return features.select("tmdb_id", signal_document(signal, config).alias("document"))


@dataclass(frozen=True)
class Vectors:
    """The vectorised form of one text signal."""

    documents: DataFrame  # doc, document, mult
    vocabulary: DataFrame  # term, df, n_docs, idf
    weights: DataFrame  # doc, term, weight, n_docs
    members: DataFrame  # doc, tmdb_id (distinct)
    n_rows: DataFrame  # one row: n


def _floor(min_df: int | float, n: Column) -> Column:
    if isinstance(min_df, bool):
        raise TypeError("min_df must be a number")
    if isinstance(min_df, int):
        return F.lit(float(min_df))
    return F.lit(float(min_df)) * n


def _unit_weights(tf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """doc, term, n_docs, weight: tf times idf, each document at length 1."""
    raw = tf.join(vocabulary, "term").select("doc", "term", "n_docs",
                                             (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc")))
    return raw.select("doc", "term", "n_docs", (F.col("w") / norm).alias("weight"))


def weigh_with(vocabulary: DataFrame, rows: DataFrame, ngram_max: int = 1,
               stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS) -> tuple[DataFrame, DataFrame]:
    """Weights and members of new (tmdb_id, document) rows with the terms and idf of an
    existing vocabulary; terms that it lacks are left out."""
    keyed = rows.withColumn("doc", document_key(F.col("document")))
    terms = keyed.dropDuplicates(["doc"]).select(
        "doc", F.explode(analyze_text(F.col("document"), ngram_max, stop_words)).alias("term"))
    tf = terms.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf"))
    return _unit_weights(tf, vocabulary), keyed.select("doc", "tmdb_id").distinct()


def vectorize(rows: DataFrame, ngram_max: int = 1, min_df: int | float = 1,
              stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS,
              broadcast_vocabulary: bool | None = None,
              materialize_weights: bool = True) -> Vectors:
    """TF-IDF weights of (tmdb_id, document) rows, one vector per distinct document."""
    keyed = rows.withColumn("doc", document_key(F.col("document")))
    documents = keyed.groupBy("doc").agg(F.min("document").alias("document"),
                                         F.count(F.lit(1)).alias("mult"))
    members = keyed.select("doc", "tmdb_id").distinct()
    n_rows = keyed.agg(F.count(F.lit(1)).alias("n"))

    terms = documents.select("doc", "mult",
                             F.explode(analyze_text(F.col("document"), ngram_max, stop_words))
                             .alias("term"))
    tf = terms.groupBy("doc", "mult", "term").agg(F.count(F.lit(1)).alias("tf"))
    if materialize_weights:
        # Term counts feed the vocabulary and the weights: tokenise the text once.
        tf = materialize(tf)
    counts = tf.groupBy("term").agg(F.sum("mult").alias("df"), F.count(F.lit(1)).alias("n_docs"))
    # N, the number of rows, enters the floor and the idf as a constant.
    n = F.lit(float(n_rows.first()["n"]))
    vocabulary = (counts
                  .where(F.col("df").cast("double") >= _floor(min_df, n))
                  .select("term", "df", "n_docs",
                          (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
                          .alias("idf")))

    if broadcast_vocabulary is None:
        broadcast_vocabulary = vocabulary.count() <= MAX_BROADCAST_TERMS
    vocab_side = F.broadcast(vocabulary) if broadcast_vocabulary else vocabulary
    weights = _unit_weights(tf, vocab_side)
    if materialize_weights:
        # The weights feed both sides of the pair join and the same-document scores.
        weights = materialize(weights)
    return Vectors(documents, vocabulary, weights, members, n_rows)


def build_vocabulary(rows: DataFrame, ngram_max: int = 1, min_df: int | float = 1,
                     stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS) -> DataFrame:
    """Kept terms of (tmdb_id, document) rows with document frequency and idf."""
    return vectorize(rows, ngram_max, min_df, stop_words, materialize_weights=False).vocabulary


def vectorize_signal(features: DataFrame, signal: TextSignal,
                     config: BuildConfig = DEFAULT_CONFIG,
                     stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS,
                     materialize_weights: bool = True) -> Vectors:
    """Vectorise one text signal of the feature table."""
    return vectorize(signal_rows(features, signal.name, config), signal.ngram_max, signal.min_df,
                     stop_words, materialize_weights=materialize_weights)
