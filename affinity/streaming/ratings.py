"""Streaming maintenance of the cleaned ratings and the rating edges.

Rating events are read as a stream with a declared schema.  A stateful
aggregation keeps, per (user_id, tmdb_id), the sum and count of non-NULL
ratings of cleaned titles (the titles are a fixed table, joined stream-static);
there is no watermark, so late rows and rows without a time count fully.  Each
micro-batch's updated keys are written to a fresh folder under
``<out>/updates`` and committed with the batch id; a replayed batch writes equal
rows again and readers take one copy per batch id, so with the checkpoint a
restart neither loses nor double-counts rows.  The current table is, per key,
the row of the latest batch that updated it; every few batches that table is
written as a committed snapshot, and readers combine the newest snapshot with
the batches after it.

The edge job recomputes the final rating edges from the current table after
each micro-batch and publishes them as a new version of ``ratings_sims``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, BuildConfig
from affinity.plans import build as B
from affinity.sources import versions
from affinity.sources.raw import SCHEMAS


# A micro-batch has a fixed cost, so it takes files up to this size together: the number of
# batches follows the amount of data, not the number of files.
BATCH_BYTES = 1 << 30


def rating_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rating events as a stream, oldest files first, with the declared schema.

    A micro-batch takes files of 1 GB together, or ``files_per_trigger`` files.

    ``path`` is a folder of Parquet files or one Parquet file; a single file is
    read through a one-name glob, with its folder as the stream's base path.  Several
    files of one folder are named with commas between them.
    """
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None
             else ("maxFilesPerTrigger", files_per_trigger))
    reader = (spark.readStream.schema(SCHEMAS["movie_ratings"])
              .option(*limit).option("latestFirst", "false"))
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def running_means(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Streaming (user_id, tmdb_id, rating_sum, rating_count) over cleaned titles."""
    ids = titles.select("tmdb_id").where(F.col("tmdb_id").isNotNull()).distinct()
    rows = (events.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
            .select("user_id", F.col("movie_id").alias("tmdb_id"), "rating")
            .join(ids, "tmdb_id", "left_semi"))
    return rows.groupBy("user_id", "tmdb_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count"))


# A snapshot of the current table is written after this many new batches, so
# readers combine one snapshot with a bounded number of batch updates.
COMPACT_EVERY = 16
_STATE_SCHEMA = "user_id bigint, tmdb_id bigint, rating_sum double, rating_count bigint, batch long"


def current_paths(spark: SparkSession, out: str, snapshot: str, updates: str,
                  before: int | None = None) -> list[str]:
    """The newest snapshot's path and those of the batches after it, up to ``before``.

    A replayed batch may be committed twice with equal rows; one copy of each is named.
    """
    def marks(name: str) -> DataFrame | None:
        found = versions.committed(spark, out, name)
        return found if found is None or before is None else found.where(F.col("key") < before)

    paths, after = [], -1
    snaps, batches = marks(snapshot), marks(updates)
    row = snaps and snaps.agg(F.max_by(F.struct("path", "key"), "version").alias("s")).first()["s"]
    if row:
        paths, after = [row["path"]], row["key"]
    if batches is not None:
        paths += [r["path"] for r in batches.where(F.col("key") > after).groupBy("key")
                  .agg(F.min("path").alias("path")).collect()]
    return paths


def current_state(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Per (user_id, tmdb_id) the latest running sum and count, with its batch id.

    With ``before``, as it was before that batch.
    """
    paths = current_paths(spark, out, "snapshot", "updates", before)
    if not paths:
        return spark.createDataFrame([], _STATE_SCHEMA)
    latest = spark.read.schema(_STATE_SCHEMA).parquet(*paths).groupBy("user_id", "tmdb_id").agg(
        F.max_by(F.struct("rating_sum", "rating_count", "batch"), F.col("batch")).alias("s"))
    return latest.select("user_id", "tmdb_id", "s.rating_sum", "s.rating_count", "s.batch")


def current_ratings(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The current (user_id, tmdb_id, rating, batch) table; batch is the last that changed it."""
    return current_state(spark, out, before).select(
        "user_id", "tmdb_id", (F.col("rating_sum") / F.col("rating_count")).alias("rating"), "batch")


def compact(spark: SparkSession, out: str, batch_id: int) -> None:
    """Write the current table as a snapshot covering batches up to ``batch_id``."""
    version = f"{batch_id:012d}-{versions.new_version()}"
    path = f"{out}/snapshots/{version}"
    current_state(spark, out).write.mode("errorifexists").parquet(path)
    versions.commit(spark, out, "snapshot", version, path, key=batch_id)


def _write_updates(out: str, compact_every: int = COMPACT_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}-{versions.new_version()}"
        path = f"{out}/updates/{version}"
        batch.withColumn("batch", F.lit(batch_id).cast("long")) \
            .write.mode("errorifexists").parquet(path)
        versions.commit(batch.sparkSession, out, "updates", version, path, key=batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out, batch_id)
    return write


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_ratings_ingest(spark: SparkSession, ratings_path: str, titles: DataFrame, out: str,
                       checkpoint: str, on_batch=None, compact_every: int = COMPACT_EVERY,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Process every available rating event, then return the current ratings table.

    The running sums hold one entry per (user, title); unless the session names a
    state store, RocksDB keeps them on local disk instead of executor memory.
    """
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    state = running_means(rating_stream(spark, ratings_path, files_per_trigger), titles)
    write = _write_updates(out, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    query = (state.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_ratings(spark, out).drop("batch")


def run_rating_edges(spark: SparkSession, ratings_path: str, titles: DataFrame,
                     items: DataFrame, out: str, checkpoint: str,
                     config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep ``<out>/ratings_sims`` current while rating events stream in."""

    def publish(batch_id: int) -> None:
        edges = B.rating_edges(current_ratings(spark, out).drop("batch"), items, config)
        version = versions.new_version()
        path = f"{out}/ratings_sims/{version}"
        edges.write.mode("errorifexists").parquet(path)
        versions.commit(spark, out, "ratings_sims", version, path, key=batch_id)

    run_ratings_ingest(spark, ratings_path, titles, out, checkpoint, on_batch=publish)
    return current_edges(spark, out)


def current_edges(spark: SparkSession, out: str) -> DataFrame:
    """The latest published version of the streamed rating edges."""
    return spark.read.parquet(versions.latest(spark, out, "ratings_sims"))
