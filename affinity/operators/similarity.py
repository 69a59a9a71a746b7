"""Exact item-to-item similarity joins: TF-IDF cosine and Pearson correlation.

Both are self-joins within a group (documents sharing a term, items sharing a
rater) followed by a pair aggregate with a map-side partial step.  A group's
pairs grow with the square of its size, so a hot group (a very common term, a
very active rater) is split into blocks before the join: with
``nb = ceil(size / block_rows)`` blocks, member ``x`` goes to block
``hash(x) mod nb`` and each posting is replicated once per block of the other
side, so every pair of the group is formed exactly once, in one of ``nb * nb``
tasks.  Small groups (``nb = 1``) are not replicated at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG
from affinity.functions.scores import at_precision, clip_scores
from affinity.operators.vectorize import Vectors
from affinity.session import materialize

# Pairs of ratings that one task sums up, which bounds its memory.
PAIRS_PER_TASK = 1_000_000


def blocked_self_pairs(postings: DataFrame, group: str, member: str, values: list[str],
                       size: Column, block_rows: int = DEFAULT_CONFIG.block_rows,
                       tasks: int | None = None) -> DataFrame:
    """All pairs (a < b) of members that share a group, with both members' values.

    Output columns: ``a``, ``b``, and ``<v>_a``, ``<v>_b`` for every value column.
    ``size`` is an estimate of the group's size, equal for all of a group's rows.
    ``tasks`` sets how many tasks form the pairs; else it follows the size of the postings.
    """
    nb = F.greatest(F.lit(1), F.ceil(size / F.lit(float(block_rows)))).cast("int")
    blk = F.pmod(F.xxhash64(F.col(member)), nb.cast("long")).cast("int")
    base = postings.select(group, member, *values, nb.alias("_nb"), blk.alias("_blk"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = base.select(group, F.col("_blk").alias("_bl"), every_block.alias("_br"),
                       F.col(member).alias("a"), *[F.col(v).alias(f"{v}_a") for v in values])
    right = base.select(group, every_block.alias("_bl"), F.col("_blk").alias("_br"),
                        F.col(member).alias("b"), *[F.col(v).alias(f"{v}_b") for v in values])
    if tasks:
        left, right = (df.repartition(tasks, group, "_bl", "_br") for df in (left, right))
    return (left.join(right, [group, "_bl", "_br"]).where(F.col("a") < F.col("b"))
            .drop(group, "_bl", "_br"))


def blocked_pairs(left: DataFrame, right: DataFrame, group: str, member: str, values: list[str],
                  size: Column, block_rows: int = DEFAULT_CONFIG.block_rows) -> DataFrame:
    """All pairs of a ``left`` member ``a`` and a ``right`` member ``b`` that share a group.

    Like :func:`blocked_self_pairs`, but of two tables: no pair within ``right`` is formed.
    ``size`` must be equal for all of a group's rows in both tables.
    """
    nb = F.greatest(F.lit(1), F.ceil(size / F.lit(float(block_rows)))).cast("int")
    own = F.pmod(F.xxhash64(F.col(member)), nb.cast("long")).cast("int")
    every = F.explode(F.sequence(F.lit(0), nb - 1))

    def side(df: DataFrame, name: str, row_block: Column, col_block: Column) -> DataFrame:
        return df.select(group, row_block.alias("_bl"), col_block.alias("_br"),
                         F.col(member).alias(name), *[F.col(v).alias(f"{v}_{name}") for v in values])
    return (side(left, "a", own, every).join(side(right, "b", every, own), [group, "_bl", "_br"])
            .drop(group, "_bl", "_br"))


def document_pairs(vectors: Vectors, min_score: float | None,
                   block_rows: int = DEFAULT_CONFIG.block_rows) -> DataFrame:
    """Cosine of distinct document pairs (da <= db), including each document with itself.

    Scores are clipped to [-1, 1]; with ``min_score`` only pairs scoring at least
    that (at comparison precision) are kept, otherwise every positive pair.
    """
    w = vectors.weights
    cross = (blocked_self_pairs(w, "term", "doc", ["weight"], F.col("n_docs"), block_rows)
             .groupBy("a", "b").agg(F.sum(F.col("weight_a") * F.col("weight_b")).alias("dot")))
    same = w.groupBy("doc").agg(F.sum(F.col("weight") * F.col("weight")).alias("dot")) \
        .select(F.col("doc").alias("a"), F.col("doc").alias("b"), "dot")
    pairs = cross.unionByName(same).withColumn("score", clip_scores(F.col("dot")))
    keep = F.col("score") > 0
    if min_score is not None:
        keep = keep & (at_precision(F.col("score")) >= F.lit(min_score))
    return pairs.where(keep).select("a", "b", "score")


def cosine_similarity_join(vectors: Vectors, min_score: float | None = DEFAULT_CONFIG.threshold,
                           block_rows: int = DEFAULT_CONFIG.block_rows) -> DataFrame:
    """Item pairs (movie1_id < movie2_id) with the best cosine over their documents.

    Document pairs are expanded to the titles holding each document; pairs of one
    title are dropped, and a pair reached through several documents keeps its
    maximum.  ``min_score`` keeps pairs at or above it; ``None`` keeps every positive
    pair.  Scores are unrounded.
    """
    return expand_document_pairs(document_pairs(vectors, min_score, block_rows), vectors.members)


def expand_document_pairs(dpairs: DataFrame, members: DataFrame) -> DataFrame:
    """Map document pairs (a, b, score) to title pairs, keeping each pair's maximum."""
    ma = members.select(F.col("doc").alias("a"), F.col("tmdb_id").alias("id_a"))
    mb = members.select(F.col("doc").alias("b"), F.col("tmdb_id").alias("id_b"))
    items = dpairs.join(ma, "a").join(mb, "b").where(F.col("id_a") != F.col("id_b"))
    return (items.groupBy(F.least("id_a", "id_b").alias("movie1_id"),
                          F.greatest("id_a", "id_b").alias("movie2_id"))
            .agg(F.max("score").alias("similarity_score")))


def pearson_similarity_join(ratings: DataFrame, min_periods: int = DEFAULT_CONFIG.min_co_raters,
                            item_col: str = "tmdb_id",
                            block_rows: int = DEFAULT_CONFIG.block_rows) -> DataFrame:
    """Pearson correlation of every item pair over its co-raters.

    ``ratings`` holds one (user_id, item, rating) per user and item.  Means and
    variances are per pair, over co-raters only.  Pairs with fewer than
    ``min_periods`` co-raters, or zero variance on either side, give no row.
    Output: movie1_id < movie2_id, co_raters, similarity_score clipped to [-1, 1].
    """
    rated = ratings.select("user_id", F.col(item_col).alias("item"), "rating")
    # An item with too few raters has no pair; most items of a long tail go here.
    raters = rated.groupBy("item").agg(F.count(F.lit(1)).alias("_raters"))
    rated = rated.join(raters.where(F.col("_raters") >= min_periods).select("item"), "item", "left_semi")
    activity = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    # Both sides of the self-join read the same written postings.
    postings = materialize(rated.join(activity, "user_id"))
    # The pairs, not the much smaller postings, say how many tasks are needed.
    n_pairs = (postings.agg(F.sum("_n")).first()[0] or 0) // 2
    tasks = max(1, -(-n_pairs // PAIRS_PER_TASK))
    pairs = blocked_self_pairs(postings, "user_id", "item", ["rating"], F.col("_n"), block_rows,
                               tasks).repartition(tasks, "a", "b")
    x, y = F.col("rating_a"), F.col("rating_b")
    stats = pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("co_raters"), F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    score = F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))
    return (stats.where((F.col("co_raters") >= min_periods) & (F.col("vx") > 0) & (F.col("vy") > 0))
            .select(F.col("a").alias("movie1_id"), F.col("b").alias("movie2_id"), "co_raters",
                    clip_scores(score).alias("similarity_score"))
            .where(F.col("similarity_score").isNotNull()))


def positions_within(df: DataFrame, group: str, order: list[str], counted: Column,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: how many ``counted`` rows of the same group sort at or before each row.

    A distributed running count: rows are range-partitioned on (group, order), so
    one large group spans many tasks; each task counts locally, and the counts of
    earlier partitions of the same group are added as an offset.  No task holds a
    whole group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so both the local counts and the offsets see one partitioning.
    ranged = materialize(df.withColumn("_c", counted.cast("long"))
                         .repartitionByRange(n, group, *order)
                         .withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_pid", group).agg(F.sum("_c").alias("_cnt"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))) \
        .drop("_cnt")
    return (ranged.withColumn("_local", F.sum("_c").over(local))
            .join(offsets, ["_pid", group])
            .withColumn("_pos", F.col("_local") + F.col("_off"))
            .drop("_c", "_pid", "_local", "_off"))


def _cut_partner_documents(directed: DataFrame, data: DataFrame, members: DataFrame,
                           sizes: DataFrame, limit: int) -> DataFrame:
    """Drop (source, partner) document pairs that no member of the source can use.

    Every member x of a source document S has at least as many candidates in a
    partner D (members of D above x) as S's largest member has.  Once ``limit``
    partners that give S's largest member a candidate score strictly higher than
    D, D cannot rank for any member of S.  The cut is the ``limit``-th best such
    score per source, found with a per-source group limit.
    """
    largest = members.groupBy("doc").agg(F.max("tmdb_id").alias("_top"))
    probes = directed.join(largest.withColumnRenamed("doc", "src"), "src")
    src_type = directed.schema["src"].dataType
    both = (data.select("dst", "id", F.lit(0).alias("_q"), F.lit(None).cast(src_type).alias("src"),
                        F.lit(None).cast("double").alias("score"))
            .unionByName(probes.select("dst", F.col("_top").alias("id"), F.lit(1).alias("_q"),
                                       "src", "score")))
    placed = positions_within(both, "dst", ["id", "_q"], F.col("_q") == 0)
    useful = (placed.where(F.col("_q") == 1)
              .join(sizes.withColumnRenamed("doc", "dst"), "dst")
              .where(F.col("_m") - F.col("_pos") >= 1))
    by_score = Window.partitionBy("src").orderBy(at_precision(F.col("score")).desc())
    cut = (useful.withColumn("_n", F.row_number().over(by_score))
           .where(F.col("_n") == limit)
           .select("src", at_precision(F.col("score")).alias("_cut")))
    return (directed.join(cut, "src", "left")
            .where(F.col("_cut").isNull() | (at_precision(F.col("score")) >= F.col("_cut")))
            .drop("_cut"))


def expand_document_pairs_top_k(dpairs: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Title pairs of document pairs, keeping only what per-title top-k can use.

    The result holds every title pair that ranks in the k best of its smaller id
    (score descending, then larger id ascending), each with its maximum score, so
    ``top_k_neighbors(result, k)`` equals top-k of the full expansion.  Two cuts
    make it exact and bounded:

    * all members of a partner document share one score with a title x, so only
      the k smallest members above x can rank for x;
    * a title reaches at most M documents (M = most documents of one title), so
      once the partner documents scoring strictly higher hold k * M * M such
      members, lower-scoring partners cannot rank; ``rank() <= k * M * M`` by
      score keeps the rest, as a per-partition group limit.  The same bound is
      first applied per source document (see :func:`_cut_partner_documents`),
      before any (title, partner) query is formed.
    """
    sizes = members.groupBy("doc").agg(F.count(F.lit(1)).alias("_m"))
    per_title = members.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("_d"))
    most_docs = per_title.agg(F.coalesce(F.max("_d"), F.lit(1))).first()[0]
    limit = int(k) * int(most_docs) * int(most_docs)

    directed = dpairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "score").unionByName(
        dpairs.where(F.col("a") != F.col("b"))
        .select(F.col("b").alias("src"), F.col("a").alias("dst"), "score"))
    data = members.select(F.col("doc").alias("dst"), F.col("tmdb_id").alias("id"))
    directed = _cut_partner_documents(directed, data, members, sizes, limit)
    queries = directed.join(members.select(F.col("doc").alias("src"), F.col("tmdb_id").alias("x")),
                            "src").select("x", "dst", "score")
    # Data rows sort before a query row with the same id, so a query's position is
    # the number of members of dst at or below x.
    both = (data.select("dst", "id", F.lit(0).alias("_q"), F.lit(None).cast("long").alias("x"),
                        F.lit(None).cast("double").alias("score"))
            .unionByName(queries.select("dst", F.col("x").alias("id"), F.lit(1).alias("_q"), "x",
                                        "score")))
    placed = positions_within(both, "dst", ["id", "_q"], F.col("_q") == 0)
    ranked_data = placed.where(F.col("_q") == 0).select(
        "dst", F.col("id").alias("y"), (F.col("_pos") - 1).alias("_rank"))
    q = (placed.where(F.col("_q") == 1).select("x", "dst", "score", "_pos")
         .join(sizes.withColumnRenamed("doc", "dst"), "dst")
         .withColumn("_cnt", F.least(F.lit(k), F.col("_m") - F.col("_pos")))
         .where(F.col("_cnt") > 0))
    by_score = Window.partitionBy("x").orderBy(at_precision(F.col("score")).desc())
    q = q.withColumn("_r", F.rank().over(by_score)).where(F.col("_r") <= limit)
    k_lit = F.lit(int(k))
    wanted = q.select("x", "dst", "score", "_pos", F.explode(F.sequence(
        F.floor(F.col("_pos") / k_lit), F.floor((F.col("_pos") + k_lit - 1) / k_lit)))
        .alias("_bucket"))
    bucketed = ranked_data.withColumn("_bucket", F.floor(F.col("_rank") / k_lit))
    cand = (wanted.join(bucketed, ["dst", "_bucket"])
            .where((F.col("_rank") >= F.col("_pos")) & (F.col("_rank") < F.col("_pos") + k_lit)))
    return (cand.groupBy(F.col("x").alias("movie1_id"), F.col("y").alias("movie2_id"))
            .agg(F.max("score").alias("similarity_score")))
