"""Edge-table steps: canonical pairs, threshold, per-item top-k, foreign keys, rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG
from affinity.functions.scores import at_precision, clip_scores, round_scores

EDGE_COLUMNS = ("movie1_id", "movie2_id", "similarity_score")


def drop_trivial_pairs(edges: DataFrame) -> DataFrame:
    """Remove self-pairs and scores that are not positive (or are NaN/NULL)."""
    s = F.col("similarity_score")
    return edges.where((F.col("movie1_id") != F.col("movie2_id")) & (s > 0) & ~F.isnan(s))


def canonicalize_pairs(edges: DataFrame) -> DataFrame:
    """Smaller id first; one row per pair with its highest score."""
    return (edges.groupBy(F.least("movie1_id", "movie2_id").alias("movie1_id"),
                          F.greatest("movie1_id", "movie2_id").alias("movie2_id"))
            .agg(F.max("similarity_score").alias("similarity_score")))


def threshold_pairs(edges: DataFrame, min_score: float = DEFAULT_CONFIG.threshold) -> DataFrame:
    """Keep scores at or above ``min_score`` (compared at 9 decimals)."""
    return edges.where(at_precision(F.col("similarity_score")) >= F.lit(min_score))


def top_k_neighbors(edges: DataFrame, k: int) -> DataFrame:
    """The k best edges per movie1_id: score descending, then movie2_id ascending.

    ``row_number() <= k`` over a partition lets Spark apply a per-partition group
    limit before the shuffle, so an id with very many edges ships at most k rows
    from each map task.
    """
    order = Window.partitionBy("movie1_id").orderBy(
        at_precision(F.col("similarity_score")).desc(), F.col("movie2_id").asc())
    return (edges.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= k).drop("_rank"))


def enforce_foreign_keys(edges: DataFrame, items: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """Keep edges whose two ends are both ids of ``items``."""
    ids = items.select(F.col(key).alias("_id")).where(F.col("_id").isNotNull())
    first = edges.join(ids.withColumnRenamed("_id", "movie1_id"), "movie1_id", "left_semi")
    return first.join(ids.withColumnRenamed("_id", "movie2_id"), "movie2_id", "left_semi") \
        .select(*EDGE_COLUMNS)


def finalize_edges(edges: DataFrame, items: DataFrame, k: int,
                   min_score: float = DEFAULT_CONFIG.threshold,
                   places: int = DEFAULT_CONFIG.store_decimals,
                   canonical: bool = False) -> DataFrame:
    """Canonicalise, threshold, top-k, foreign keys, round: in that order.

    ``canonical=True`` skips the canonical step for input already holding one row
    per pair with movie1_id < movie2_id.
    """
    if not canonical:
        edges = canonicalize_pairs(drop_trivial_pairs(
            edges.withColumn("similarity_score", clip_scores(F.col("similarity_score")))))
    kept = top_k_neighbors(threshold_pairs(edges, min_score), k)
    linked = enforce_foreign_keys(kept, items)
    return linked.withColumn("similarity_score", round_scores(F.col("similarity_score"), places))
