"""Rating edges kept current from stored sums of every title pair.

A correlation over co-raters needs six numbers per pair of titles: how many users rated
both, and the sums of their ratings, squares and products.  When ratings change, only the
pairs of such a rating with the same user's others are formed; what they add to the sums,
less what they added before, is written as one more delivery.  The sums of all deliveries
together are those of the current ratings, so the edges follow without joining ratings
again.  Deliveries carry the number of their batch, so one that is replayed counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, BuildConfig
from affinity.functions.scores import clip_scores
from affinity.operators.edges import finalize_edges
from affinity.operators.similarity import blocked_self_pairs
from affinity.session import materialize
from affinity.sources import versions
from affinity.streaming.ratings import (COMPACT_EVERY, current_edges, current_paths, current_ratings,
                                        run_ratings_ingest)

#: Ratings are taken from the middle of their scale, which keeps the sums small and precise.
MIDDLE = 2.75
#: Smaller variances are rounding errors of equal ratings.
LEAST_VARIANCE = 1e-12
SUMS = ("n", "x", "y", "xx", "yy", "xy")
_SCHEMA = "a long, b long, " + ", ".join(f"{s} double" for s in SUMS)


def changed_ratings(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """``user_id, tmdb_id, rating, old, changed`` for all titles of users whose ratings the
    batch changed; ``old`` is null for a title that was not rated before."""
    now = current_ratings(spark, out, batch_id + 1)
    before = current_ratings(spark, out, batch_id).select("user_id", "tmdb_id", F.col("rating").alias("old"))
    touched = now.where(F.col("batch") == batch_id).join(before, ["user_id", "tmdb_id"], "left")
    users = touched.where(~F.col("rating").eqNullSafe(F.col("old"))).select("user_id").distinct()
    return (now.join(users, "user_id", "left_semi").join(before, ["user_id", "tmdb_id"], "left")
            .withColumn("changed", ~F.col("rating").eqNullSafe(F.col("old"))))


def pair_changes(changes: DataFrame, block_rows: int = DEFAULT_CONFIG.block_rows) -> DataFrame:
    """``a, b`` and how much each of SUMS changes, for pairs with a changed rating."""
    activity = changes.groupBy("user_id").agg(F.count("*").alias("_n"))
    postings = materialize(changes.select(
        "user_id", "tmdb_id", "changed", *((F.col(c) - MIDDLE).alias(c) for c in ("rating", "old"))
    ).join(activity, "user_id"))
    pairs = blocked_self_pairs(postings, "user_id", "tmdb_id", ["rating", "old", "changed"],
                               F.col("_n"), block_rows).where("changed_a or changed_b")

    def terms(x: Column, y: Column) -> list[Column]:
        both = x.isNotNull() & y.isNotNull()
        return [F.when(both, value).otherwise(0.0) for value in (F.lit(1.0), x, y, x * x, y * y, x * y)]

    new, old = (terms(F.col(f"{c}_a"), F.col(f"{c}_b")) for c in ("rating", "old"))
    return pairs.groupBy("a", "b").agg(*(F.sum(n - o).alias(s) for s, n, o in zip(SUMS, new, old)))


def pair_sums(spark: SparkSession, out: str) -> DataFrame:
    """``a, b`` and SUMS over the current ratings of all users who rated both."""
    paths = current_paths(spark, out, "pairs_snapshot", "pairs")
    rows = spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)
    return rows.groupBy("a", "b").agg(*(F.sum(s).alias(s) for s in SUMS))


def edges_from_sums(sums: DataFrame, items: DataFrame, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The final rating edges: those that the ratings behind the sums would give."""
    n, x, y = F.col("n"), F.col("x") / F.col("n"), F.col("y") / F.col("n")
    moments = sums.where(F.rint("n") >= config.min_co_raters).select(
        F.col("a").alias("movie1_id"), F.col("b").alias("movie2_id"), (F.col("xy") / n - x * y).alias("cov"),
        (F.col("xx") / n - x * x).alias("vx"), (F.col("yy") / n - y * y).alias("vy"))
    scored = moments.where((F.col("vx") > LEAST_VARIANCE) & (F.col("vy") > LEAST_VARIANCE)).select(
        "movie1_id", "movie2_id",
        clip_scores(F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))).alias("similarity_score"))
    return finalize_edges(scored.where("similarity_score > 0"), items, config.rating_k, config.threshold,
                          config.store_decimals, canonical=True)


def run_incremental_edges(spark: SparkSession, ratings_path: str, titles: DataFrame, items: DataFrame,
                          out: str, checkpoint: str, config: BuildConfig = DEFAULT_CONFIG,
                          compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep ``<out>/ratings_sims`` current while ratings arrive; return its edges.

    Where ``ratings_path`` names several files or folders with commas between them, each is
    a delivery of its own, after those before it.
    """
    def write(df: DataFrame, name: str, batch_id: int) -> None:
        version = f"{batch_id:012d}-{versions.new_version()}"
        path = f"{out}/{name}/{version}"
        df.write.mode("errorifexists").parquet(path)
        versions.commit(spark, out, name, version, path, key=batch_id)

    def renew(batch_id: int) -> None:
        write(pair_changes(changed_ratings(spark, out, batch_id), config.block_rows), "pairs", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write(pair_sums(spark, out), "pairs_snapshot", batch_id)
        write(edges_from_sums(pair_sums(spark, out), items, config), "ratings_sims", batch_id)

    # The progress names each file that was read, so a longer list only adds the new ones.
    deliveries = ratings_path.split(",")
    for n in range(1, len(deliveries) + 1):
        run_ratings_ingest(spark, ",".join(deliveries[:n]), titles, out, checkpoint, on_batch=renew,
                           compact_every=compact_every)
    return current_edges(spark, out)
