"""Runnable jobs: each takes a SparkSession and the folder of the raw tables.

A job reads the five raw tables (``movie_catalog``, ``movie_links``,
``movie_keywords``, ``movie_credits``, ``movie_ratings``) from ``data_dir`` and
returns a DataFrame.  Jobs that serve from the built model (recommendations,
audits of the stored edges) build it once per input folder and reuse it; see
:func:`affinity.plans.build.ensure_model`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, DEFAULT_LIMIT, DEFAULT_WEIGHTS, EDGE_TABLES, ITEM_TABLE
from affinity.functions import text as T
from affinity.functions.literals import literal_names
from affinity.functions.stemming import stem_token
from affinity.functions.text import merge_text
from affinity.operators import approx as X
from affinity.operators import audit as A
from affinity.operators import cleaning as C
from affinity.operators import reshape as Re
from affinity.operators import vectorize as V
from affinity.plans import build as B
from affinity.plans import charts as Ch
from affinity.plans import metadata as M
from affinity.plans import personal as P
from affinity.plans import recommend as R
from affinity.plans import refresh as Rf
from affinity.session import materialize
from affinity.sources import export as E
from affinity.sources.raw import (ORDER_COLUMNS, TABLES, read_later, read_raw, read_sources,
                                  source_row_counts, table_path)
from affinity.streaming import pair_sums as Pairs
from affinity.streaming import ratings as S

SEED = 7


def _sources(spark: SparkSession, data_dir: str):
    return read_sources(spark, data_dir)


def prepared(spark: SparkSession, data_dir: str, linked_ratings: bool = False) -> B.CleanTables:
    """Cleaned tables of ``data_dir`` as it is now; each is formed on first use."""
    return B.CleanTables(_sources(spark, data_dir), linked_ratings)


# ---------------------------------------------------------------- model and edges

def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build (replacing the current model) and return all final edges."""
    root = B.model_root(spark, data_dir)
    model = B.build_model(spark, _sources(spark, data_dir), root)
    return B.model_edges(model)


def build_model_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The whole build from the public dataset's five CSV files, and all final edges."""
    model = B.build_model(spark, read_sources(spark, csv_dir, fmt="csv"),
                          B.model_root(spark, csv_dir, "csv"))
    return B.model_edges(model)


def item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """movies_metadata: one row per surviving title with its title and imdb_score."""
    src = _sources(spark, data_dir)
    movies = C.clean_movies(src.catalog, src.links, stem=False)
    keywords = C.decoded_keywords(src.keywords, movies)
    return C.item_rows(movies, keywords)


def _text_edges(spark: SparkSession, data_dir: str, signal: str) -> DataFrame:
    t = prepared(spark, data_dir)
    return B.text_edges(t.signal_features(signal), t.item_ids, signal)


def genre_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """genres_sims: cosine over genre unigrams and bigrams, best 150 per smaller id."""
    return _text_edges(spark, data_dir, "genres")


def crew_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """crew_sims: cosine over doubled directors and lead actors, best 200 per smaller id."""
    return _text_edges(spark, data_dir, "crew")


def content_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """content_sims: cosine over stemmed keywords and doubled overview words."""
    return _text_edges(spark, data_dir, "content")


def rating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ratings_sims: positive Pearson correlations with at least 7 co-raters."""
    t = prepared(spark, data_dir)
    return B.rating_edges(t.ratings, t.item_ids)


def rating_edges_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating edges with rating ids translated to title ids through the links table."""
    t = prepared(spark, data_dir, linked_ratings=True)
    return B.rating_edges(t.ratings, t.item_ids)


# ---------------------------------------------------------------- recommendations

def recommend_similar(spark: SparkSession, data_dir: str, movie_id: int = SEED,
                      w_genres: float = DEFAULT_WEIGHTS.genres, w_crew: float = DEFAULT_WEIGHTS.crew,
                      w_content: float = DEFAULT_WEIGHTS.content,
                      w_ratings: float = DEFAULT_WEIGHTS.ratings,
                      limit_count: int = DEFAULT_LIMIT) -> DataFrame:
    """The titles most like one seed, by the weighted sum of the stored scores."""
    model = B.ensure_model(spark, data_dir)
    return R.recommend(model, movie_id, w_genres, w_crew, w_content, w_ratings, limit_count)


def recommend_titles(spark: SparkSession, data_dir: str, movie_id: int = SEED) -> DataFrame:
    """rank, title of the default recommendation for one seed."""
    return R.recommend_titles(B.ensure_model(spark, data_dir), movie_id)


def recommendation_table_function(spark: SparkSession, data_dir: str,
                                  movie_id: int = SEED) -> DataFrame:
    """Register get_movie_recommendations as a SQL table function and call it."""
    R.register_recommendation_function(spark, B.ensure_model(spark, data_dir))
    return spark.sql(f"SELECT * FROM get_movie_recommendations({int(movie_id)})")


def recommend_for_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 neighbours of every title, with default weights."""
    return R.recommend_for_all(B.ensure_model(spark, data_dir))


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the 20 unrated titles most similar to those the user liked."""
    return P.recommend_for_users(B.ensure_model(spark, data_dir), prepared(spark, data_dir).ratings)


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each signal, and all together, recommend the title a user liked last."""
    rated = _sources(spark, data_dir).ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    times = rated.select("user_id", F.col("movie_id").alias("tmdb_id"), "rated_at")
    return P.backtest(B.ensure_model(spark, data_dir), prepared(spark, data_dir).ratings, times)


def seed_neighbors(spark: SparkSession, data_dir: str, movie_id: int = SEED) -> DataFrame:
    """Every stored edge touching one seed, with its stored and weighted score."""
    return R.seed_neighbors(B.ensure_model(spark, data_dir), movie_id)


# ---------------------------------------------------------------- sources and audits

def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table read with its declared schema."""
    return source_row_counts(_sources(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of every column of the five raw tables, as stored."""
    out = None
    for table in TABLES:
        prof = A.profile_table(read_raw(spark, data_dir, table), table)
        out = prof if out is None else out.unionByName(prof)
    return out


def _parsed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.coerce_ids(_sources(spark, data_dir).catalog, "id", "tmdb_id")


CATALOG_ROW = ("tmdb_id", "imdb_id", "title", "vote_count", "vote_average")


def catalog_id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per parsed catalogue id."""
    return A.key_frequencies(_parsed_catalog(spark, data_dir), "tmdb_id")


def duplicated_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids held by two or more rows."""
    return A.key_frequencies(_parsed_catalog(spark, data_dir), "tmdb_id", min_count=2)


def duplicate_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row whose id occurs more than once."""
    return A.duplicate_rows(_parsed_catalog(spark, data_dir), "tmdb_id").select(*CATALOG_ROW)


def lookup_movie(spark: SparkSession, data_dir: str, movie_id: int = SEED) -> DataFrame:
    """All catalogue rows of one title id."""
    return C.lookup_by_key(_parsed_catalog(spark, data_dir), "tmdb_id", int(movie_id)) \
        .select(*CATALOG_ROW)


def catalog_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n catalogue rows by id, then imdb id (NULLs last), then input order."""
    rows = _parsed_catalog(spark, data_dir).select("tmdb_id", "imdb_id", "title", *ORDER_COLUMNS)
    order = [F.col("tmdb_id").asc(), F.col("imdb_id").asc_nulls_last(),
             F.col("_file").asc(), F.col("_row").asc()]
    return A.sorted_preview(rows, order, n).select("position", "tmdb_id", "imdb_id", "title")


def coerce_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed title id next to the original text id; unparseable rows dropped."""
    return _parsed_catalog(spark, data_dir).select("tmdb_id", "id")


def complete_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with a numeric id, a title and both vote fields."""
    rows = C.require_fields(_parsed_catalog(spark, data_dir), ["title", "vote_count", "vote_average"])
    return rows.select("tmdb_id", "title", "vote_count", "vote_average")


def linked_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose title id appears in the links table."""
    src = _sources(spark, data_dir)
    parsed = C.coerce_ids(src.catalog, "id", "tmdb_id")
    return C.restrict_to_keys(parsed, C.linked_ids(src.links), "tmdb_id") \
        .select("tmdb_id", "imdb_id", "title")


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """First catalogue row per (imdb_id, tmdb_id) in input order."""
    rows = _parsed_catalog(spark, data_dir).select(*CATALOG_ROW, *ORDER_COLUMNS)
    return C.dedupe_first(rows, ["imdb_id", "tmdb_id"]).select(*CATALOG_ROW)


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose parsed title id has no catalogue row."""
    src = _sources(spark, data_dir)
    links = src.links.select("movie_id", C.parse_id(F.col("tmdb_id")).alias("tmdb_id"))
    parsed = C.coerce_ids(src.catalog, "id", "tmdb_id")
    return C.orphan_keys(links, parsed, "tmdb_id").select("movie_id", "tmdb_id")


def decode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names of every catalogue row, decoded from its literal cell."""
    cat = _sources(spark, data_dir).catalog
    return cat.select("id", literal_names(F.col("genres")).alias("genre_names"))


def merge_overview_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """'tagline overview' of every catalogue row (NULL parts as empty)."""
    cat = _sources(spark, data_dir).catalog
    return cat.select("id", merge_text(F.col("tagline"), F.col("overview")).alias("text"))


def overview_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every merged text, stripped of ASCII punctuation at both ends."""
    cat = _sources(spark, data_dir).catalog
    return cat.select("id", C.overview_words(F.col("tagline"), F.col("overview")).alias("words"))


def vote_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """m (0.9 quantile of vote counts) and c (mean vote) over the cleaned catalogue rows."""
    src = _sources(spark, data_dir)
    return C.vote_priors(C.filter_catalog(src.catalog, src.links))


def approx_vote_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """vote_priors with a sketch quantile (rank error 1/10000) for very large catalogues."""
    src = _sources(spark, data_dir)
    return X.approx_vote_priors(C.filter_catalog(src.catalog, src.links))


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-weighted score of each cleaned catalogue row."""
    src = _sources(spark, data_dir)
    return C.weighted_rating(C.filter_catalog(src.catalog, src.links)) \
        .select("tmdb_id", "vote_count", "vote_average", "imdb_score")


# ---------------------------------------------------------------- cleaning steps

def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue rows with genre names, stemmed overview words and score."""
    src = _sources(spark, data_dir)
    return C.clean_movies(src.catalog, src.links).select(
        "tmdb_id", "title", "genres", "overview", "imdb_score")


def clean_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword lists of known titles: singletons removed, names stemmed."""
    return prepared(spark, data_dir).keywords.select("tmdb_id", "keywords")


def clean_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead actors and doubled non-singleton directors of known titles."""
    return prepared(spark, data_dir).credits.select("tmdb_id", "actors", "director")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean rating per user and title (rating ids taken as title ids)."""
    return prepared(spark, data_dir).ratings


def clean_ratings_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean rating per user and title, rating ids translated through links."""
    return prepared(spark, data_dir, linked_ratings=True).ratings


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table the text signals are computed from."""
    return prepared(spark, data_dir).features


def keyword_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each keyword name over known titles' lists."""
    t = prepared(spark, data_dir)
    kw = C.decoded_keywords(_sources(spark, data_dir).keywords, t.ids)
    return C.element_frequencies(kw, "keywords", "keyword")


def director_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each squashed director name over all credits rows."""
    return C.director_counts(_sources(spark, data_dir).credits) \
        .withColumnRenamed("element", "director")


def prune_singleton_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword lists of known titles without the names used once (no stemming)."""
    t = prepared(spark, data_dir)
    kw = C.decoded_keywords(_sources(spark, data_dir).keywords, t.ids)
    return C.prune_singletons(kw, "keywords").select("tmdb_id", "keywords")


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean rating (and its count) per user and rating id over all ratings."""
    return C.mean_ratings(_sources(spark, data_dir).ratings)


def credit_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names of every credits row (job contains 'director'), squashed."""
    cr = _sources(spark, data_dir).credits
    return cr.select("id", C.crew_directors(F.col("crew")).alias("directors"))


def lead_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten credited cast names of every credits row, squashed."""
    cr = _sources(spark, data_dir).credits
    return cr.select("id", C.lead_actor_names(F.col("cast")).alias("actors"))


def crew_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cast or crew record of every credits row."""
    return A.credit_records(_sources(spark, data_dir).credits)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter2 stem of every distinct overview word and kept keyword name."""
    words = overview_words(spark, data_dir).select(F.explode("words").alias("token"))
    names = prune_singleton_keywords(spark, data_dir).select(F.explode("keywords").alias("token"))
    tokens = words.unionByName(names).where(F.col("token").isNotNull()).distinct()
    return tokens.select("token", stem_token(F.col("token")).alias("stem"))


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned title: rating rows, distinct raters and mean of the ratings the
    cleaning keeps (rating ids taken as title ids, NULL ratings left out), before
    repeats are averaged; shows how unevenly ratings fall on titles."""
    t = prepared(spark, data_dir)
    rated = _sources(spark, data_dir).ratings.where(
        F.col("rating").isNotNull() & ~F.isnan("rating")).withColumnRenamed("movie_id", "tmdb_id")
    kept = C.restrict_to_keys(rated, t.ids, "tmdb_id")
    return kept.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("ratings"),
                                       F.countDistinct("user_id").alias("raters"),
                                       F.avg("rating").alias("mean_rating"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie id that is not a cleaned title id."""
    t = prepared(spark, data_dir)
    src = _sources(spark, data_dir)
    ids = t.ids.select(F.col("tmdb_id").alias("movie_id"))
    orphans = A.key_frequencies(src.ratings.join(ids, "movie_id", "left_anti"), "movie_id")
    linked = src.links.select("movie_id").distinct().withColumn("linked", F.lit(True))
    return (orphans.join(linked, "movie_id", "left")
            .select("movie_id", "row_count", F.coalesce("linked", F.lit(False)).alias("linked")))


def orphan_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword and credit rows per id that is not a cleaned title id."""
    t = prepared(spark, data_dir)
    src = _sources(spark, data_dir)
    ids = t.ids.select(F.col("tmdb_id").alias("id"))
    out = None
    for name, df in (("keywords", src.keywords), ("credits", src.credits)):
        part = A.key_frequencies(df.join(ids, "id", "left_anti"), "id") \
            .select(F.lit(name).alias("source"), "id", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def rating_id_space_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, titles and users reached with rating ids taken directly vs through links."""
    t = prepared(spark, data_dir)
    src = _sources(spark, data_dir)
    rated = src.ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    ids = t.ids
    direct = C.restrict_to_keys(rated.withColumnRenamed("movie_id", "tmdb_id"), ids, "tmdb_id")
    linked = C.restrict_to_keys(C.translate_rating_ids(rated, src.links), ids, "tmdb_id")
    out = None
    for mode, df in (("direct", direct), ("linked", linked)):
        part = df.agg(F.count(F.lit(1)).alias("ratings"),
                      F.countDistinct("tmdb_id").alias("titles"),
                      F.countDistinct("user_id").alias("users")) \
            .select(F.lit(mode).alias("mode"), "ratings", "titles", "users")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- vectorisation audits

TEXT_SIGNALS = ("genres", "crew", "content")


def _per_signal(build) -> DataFrame:
    """Union of ``build(signal)`` over the text signals, prepared concurrently.

    Preparing a signal runs Spark jobs of its own (checkpoints of its vectors),
    so the three are prepared from threads and their small stages overlap.
    """
    with ThreadPoolExecutor(max_workers=len(TEXT_SIGNALS)) as pool:
        frames = list(pool.map(build, TEXT_SIGNALS))
    return reduce(DataFrame.unionByName, frames)


def signal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres, crew and content document of every feature row."""
    f = prepared(spark, data_dir).features
    out = None
    for signal in TEXT_SIGNALS:
        part = V.signal_rows(f, signal).select("tmdb_id", F.lit(signal).alias("signal"),
                                                "document")
        out = part if out is None else out.unionByName(part)
    return out


def overview_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each content document after tokenising and stop-word removal."""
    docs = V.signal_rows(prepared(spark, data_dir).features, "content")
    return docs.select("tmdb_id", T.remove_stop_words(T.tokenize(F.col("document"))).alias("terms"))


def genre_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams and bigrams of each genre document."""
    docs = V.signal_rows(prepared(spark, data_dir).features, "genres")
    return docs.select("tmdb_id", T.analyze_text(F.col("document"), 2).alias("terms"))


def _vectors(spark: SparkSession, data_dir: str, signal: str) -> V.Vectors:
    return V.vectorize_signal(prepared(spark, data_dir).features, DEFAULT_CONFIG.signal(signal))


def signal_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept terms of each text signal with document frequency and idf."""
    f = prepared(spark, data_dir).features

    def build(signal: str) -> DataFrame:
        spec = DEFAULT_CONFIG.signal(signal)
        vocabulary = V.build_vocabulary(V.signal_rows(f, signal), spec.ngram_max, spec.min_df)
        return vocabulary.select(F.lit(signal).alias("signal"), "term", "df", "idf")
    return _per_signal(build)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every distinct (title, document) of each signal."""
    f = prepared(spark, data_dir).features

    def build(signal: str) -> DataFrame:
        v = V.vectorize_signal(f, DEFAULT_CONFIG.signal(signal))
        return (v.weights.join(v.members, "doc").join(v.documents.select("doc", "document"), "doc")
                .select(F.lit(signal).alias("signal"), "tmdb_id", "document", "term", "weight"))
    return _per_signal(build)


def raw_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title pair scoring at least 0.1 in each text signal, before top-k."""
    f = prepared(spark, data_dir).features

    def build(signal: str) -> DataFrame:
        return B.text_pairs(f, signal).select(F.lit(signal).alias("signal"), "movie1_id",
                                              "movie2_id", "similarity_score")
    return _per_signal(build)


def raw_pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every title pair with at least 7 co-raters."""
    return B.rating_pairs(prepared(spark, data_dir).ratings)


def approx_content_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content pairs scoring at least 0.1 among top-term candidates, with exact scores."""
    return X.top_term_cosine_join(_vectors(spark, data_dir, "content"))


def metadata_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-fields cosine over one document per feature row; every positive pair."""
    t = prepared(spark, data_dir)
    src = _sources(spark, data_dir)
    return M.metadata_pairs(t.movies, t.keywords, src.credits)


def metadata_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 titles most like each title by the all-fields cosine."""
    t = prepared(spark, data_dir)
    return M.metadata_neighbors(t.movies, t.keywords, _sources(spark, data_dir).credits)


# ---------------------------------------------------------------- model audits and sinks

def item_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges touching each title per signal, as first id, as second id and in total."""
    return M.item_degree(B.ensure_model(spark, data_dir))


def items_without_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-table titles that no stored edge touches."""
    return M.items_without_neighbors(B.ensure_model(spark, data_dir))


def signal_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, vocabulary, raw pairs and final edges of each signal."""
    return M.signal_sizes(B.ensure_model(spark, data_dir), prepared(spark, data_dir))


def export_cleaned_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the item table and edge tables as CSV; row counts read back from the files."""
    model = B.ensure_model(spark, data_dir)
    target = target or f"{B.model_root(spark, data_dir)}/export"
    # Each export is a new version of the target folder; its files are read back.
    tables = {ITEM_TABLE: model.items, **{EDGE_TABLES[s]: e for s, e in model.edges.items()}}
    paths = E.export_csv(tables, target)
    out = None
    for table, name in E.CSV_NAMES.items():
        part = E.read_exported_csv(spark, paths[name], table) \
            .agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("file"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def publish_serving_tables(spark: SparkSession, data_dir: str,
                           database: str = "movie_serving") -> DataFrame:
    """Drop, recreate and load the typed serving tables; row count of each."""
    model = B.ensure_model(spark, data_dir)
    location = f"{B.model_root(spark, data_dir)}/serving"
    counts = E.publish_tables(spark, model.items, model.edges, database, location)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count long")


def wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user x title matrix of cleaned ratings, user id first."""
    return Re.to_matrix(prepared(spark, data_dir).ratings, "user_id", "tmdb_id", "rating")


def wide_matrix_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre edges pivoted to a title x title matrix and turned back into pairs."""
    edges = B.ensure_model(spark, data_dir).edges["genres"]
    wide = Re.to_matrix(edges, "movie1_id", "movie2_id", "similarity_score")
    return Re.matrix_to_pairs(wide, "movie1_id")


def rating_matrix_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user x title rating matrix as sparse blocks of 1,000 by 1,000 cells, for numeric
    work on any number of titles (``reshape.from_blocks`` gives the ratings back)."""
    ratings = prepared(spark, data_dir).ratings
    return Re.to_blocks(ratings, "user_id", "tmdb_id", "rating")


# ---------------------------------------------------------------- refreshes

def content_edges_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content edges after titles got new texts; only pairs with such a title are scored."""
    t = prepared(spark, data_dir)
    names = C.decoded_keywords(_sources(spark, data_dir).keywords, t.ids)
    texts = Rf.updated_texts(read_later(spark, data_dir, "movie_text_updates"),
                             C.element_frequencies(names, "keywords"))
    edges = Rf.refresh_content_edges(t.signal_features("content"), t.item_ids, texts)
    return Rf.publish(spark, edges, f"{B.model_root(spark, data_dir)}/refreshed",
                      EDGE_TABLES["content"])


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges that differ once new ratings and texts are in, applied to the published ones."""
    root = B.model_root(spark, data_dir)
    old = B.model_edges(B.ensure_model(spark, data_dir))
    sources = Rf.updated_sources(_sources(spark, data_dir),
                                 read_later(spark, data_dir, "movie_ratings_new"),
                                 read_later(spark, data_dir, "movie_text_updates"))
    new = B.model_edges(B.build_model(spark, sources, f"{root}/updated"))
    current = Rf.published(spark, f"{root}/refreshed", "edges")
    changes = materialize(Rf.edge_changes(old, new))
    Rf.publish(spark, Rf.apply_changes(old if current is None else current, changes),
               f"{root}/refreshed", "edges")
    return changes


# ---------------------------------------------------------------- charts

def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-rated titles of every genre, for visitors without a seed title."""
    t = prepared(spark, data_dir)
    src = _sources(spark, data_dir)
    titles = C.weighted_rating(C.filter_catalog(src.catalog, src.links))
    return Ch.genre_charts(titles, C.known_rows(src.keywords, t.ids))


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, data_dir: str, name: str,
                 tables: tuple[str, ...] = ("movie_ratings",)) -> tuple[str, str]:
    root = B.stream_root(spark, data_dir, name, [table_path(data_dir, t) for t in tables])
    return f"{root}/output", f"{root}/checkpoint"


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events into the current mean rating per user and title."""
    t = prepared(spark, data_dir)
    out, ckpt = _stream_dirs(spark, data_dir, "ratings_ingest")
    return S.run_ratings_ingest(spark, table_path(data_dir, "movie_ratings"), t.ids, out, ckpt)


def stream_rating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events and keep the final rating edges current."""
    t = prepared(spark, data_dir)
    out, ckpt = _stream_dirs(spark, data_dir, "rating_edges")
    return S.run_rating_edges(spark, table_path(data_dir, "movie_ratings"), t.ids, t.items,
                              out, ckpt)


def stream_rating_edges_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rating edges current, with the ratings that arrived since as a later
    delivery; only pairs that share a user with a changed rating are formed again."""
    t = prepared(spark, data_dir)
    tables = ("movie_ratings", "movie_ratings_new")
    out, ckpt = _stream_dirs(spark, data_dir, "rating_edges_incremental", tables)
    later = table_path(data_dir, tables[1]).rsplit("/", 1)[1]
    return Pairs.run_incremental_edges(spark, f"{table_path(data_dir, tables[0])},{later}", t.ids,
                                       t.items, out, ckpt)


def entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship query: recommendations for title 7."""
    return recommend_similar(spark, data_dir, SEED)
