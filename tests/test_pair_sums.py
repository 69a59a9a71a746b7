"""Rating edges kept current from stored pair sums equal a full build, however ratings arrive."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from affinity import jobs
from affinity.operators import cleaning as C
from affinity.plans import build as B
from affinity.streaming import pair_sums


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def full_build(spark, data_dir, ratings):
    t = jobs.prepared(spark, data_dir)
    return rows(B.rating_edges(C.clean_ratings(ratings, t.ids), t.items))


def test_both_tables_as_two_deliveries(spark, odd_dir):
    first, later = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("movie_ratings", "movie_ratings_new"))
    got = rows(jobs.stream_rating_edges_incremental(spark, odd_dir))
    assert got == full_build(spark, odd_dir, first.unionByName(later)) and got


def test_many_deliveries_a_restart_and_a_replaced_file(spark, odd_dir, tmp_path):
    t = jobs.prepared(spark, odd_dir)
    ratings = spark.read.parquet(f"{odd_dir}/movie_ratings.parquet")
    parts = tmp_path / "ratings"
    split = F.pmod(F.xxhash64("user_id", "movie_id", "rated_at"), F.lit(3))
    ratings.where(split == 0).coalesce(1).write.parquet(str(parts))
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")

    def run():
        return rows(pair_sums.run_incremental_edges(spark, str(parts), t.ids, t.items, out, progress,
                                                    compact_every=2))

    assert run() == full_build(spark, odd_dir, ratings.where(split == 0))
    ratings.where(split > 0).repartition(2).write.mode("append").parquet(str(parts))
    assert run() == full_build(spark, odd_dir, ratings)
    # A repeated rating of one user touches only pairs with that user's titles.
    rated = C.clean_ratings(ratings, t.ids)
    user = rated.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first().user_id
    one = rated.where(F.col("user_id") == user).orderBy("tmdb_id").first()
    again = spark.createDataFrame([(user, one.tmdb_id, 0.5, None)], ratings.schema)
    again.coalesce(1).write.mode("append").parquet(str(parts))
    assert run() == full_build(spark, odd_dir, ratings.union(again))
    last = max(int(r.key) for r in pair_sums.versions.committed(spark, out, "pairs").collect())
    touched = pair_sums.pair_changes(pair_sums.changed_ratings(spark, out, last))
    assert touched.where((F.col("a") != one.tmdb_id) & (F.col("b") != one.tmdb_id)).count() == 0
    assert touched.count() == rated.where(F.col("user_id") == user).count() - 1


def test_each_table_is_one_delivery_however_many_files_it_has(spark, odd_dir, tmp_path):
    t = jobs.prepared(spark, odd_dir)
    tables = [spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("movie_ratings", "movie_ratings_new")]
    for name, df in zip(("first", "later"), tables):
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    got = pair_sums.run_incremental_edges(spark, f"{tmp_path}/first.parquet,later.parquet", t.ids, t.items,
                                          out, str(tmp_path / "progress"))
    assert rows(got) == full_build(spark, odd_dir, tables[0].unionByName(tables[1]))
    assert pair_sums.versions.committed(spark, out, "updates").count() == 2


def test_a_replaced_file_starts_the_stream_anew(spark, odd_dir, tmp_path):
    for name in ("movie_catalog", "movie_links", "movie_ratings"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert rows(jobs.stream_ratings_ingest(spark, str(tmp_path))) == rows(jobs.clean_ratings(spark, str(tmp_path)))
    half = spark.read.parquet(f"{odd_dir}/movie_ratings.parquet").where("user_id % 2 = 0").toPandas()
    half.to_parquet(tmp_path / "movie_ratings.parquet", coerce_timestamps="us")
    spark.catalog.clearCache()
    got = rows(jobs.stream_ratings_ingest(spark, str(tmp_path)))
    assert got == rows(jobs.clean_ratings(spark, str(tmp_path))) and all(r[0] % 2 == 0 for r in got)
