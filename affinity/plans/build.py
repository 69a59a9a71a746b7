"""The offline build: five raw tables in, one item table and four edge tables out.

Every step is a lazy DataFrame; the build writes the shared intermediates
(cleaned titles, the feature table) and the five outputs as Parquet tables in
a new run folder, so lineage is cut at each shared table and a lost executor
only recomputes from the last written table.  The run becomes current only
after all five outputs are written, when its commit marker is added: readers
take the newest committed run, so they never see a mix of two runs, a run
stopped half way is never read, and a rerun simply writes a fresh run folder.
Nothing earlier is deleted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, EDGE_TABLES, ITEM_TABLE, BuildConfig
from affinity.operators import cleaning as C
from affinity.operators.edges import EDGE_COLUMNS, finalize_edges
from affinity.operators.similarity import pearson_similarity_join
from affinity.operators.title_blocks import cosine_pairs
from affinity.operators.vectorize import vectorize_signal
from affinity.session import materialize, work_root
from affinity.sources import versions
from affinity.sources.raw import Sources, read_sources


# The feature columns that each text signal's documents are made of.
SIGNAL_COLUMNS = {"genres": ("genres",), "crew": ("director", "actors"),
                  "content": ("keywords", "overview")}


def _only(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``tmdb_id`` and those of ``columns`` that ``df`` has."""
    return df.select("tmdb_id", *[c for c in columns if c in df.columns])


class CleanTables:
    """The cleaned inputs of the similarity signals, from the raw tables as they are now.

    Each table is formed when it is first used, so a job opens and computes only what
    it needs.  Tables that several branches of a plan read are computed once.
    """

    def __init__(self, sources: Sources, linked_ratings: bool = False):
        self._sources = sources
        self._linked = linked_ratings

    @cached_property
    def ids(self) -> DataFrame:
        """``tmdb_id`` of every cleaned catalogue row."""
        s = self._sources
        return materialize(C.filter_catalog(s.catalog, s.links).select("tmdb_id"))

    @cached_property
    def movies(self) -> DataFrame:
        return C.clean_movies(self._sources.catalog, self._sources.links)

    @cached_property
    def keywords(self) -> DataFrame:
        return C.clean_keywords(self._sources.keywords, self.ids)

    @cached_property
    def credits(self) -> DataFrame:
        # Decoding the large cells is most of the work; the director counts and the kept
        # rows both read the decoded names.
        decoded = materialize(C.decode_credits(self._sources.credits))
        return C.clean_decoded_credits(decoded, self.ids)

    @cached_property
    def ratings(self) -> DataFrame:
        links = self._sources.links if self._linked else None
        return C.clean_ratings(self._sources.ratings, self.ids, links)

    @cached_property
    def features(self) -> DataFrame:
        return materialize(C.merge_features(self.movies, self.keywords, self.credits))

    def signal_features(self, signal: str) -> DataFrame:
        """The feature rows with only the columns that one text signal reads.

        The other tables still decide which rows there are and how often, but their texts
        are neither decoded nor stemmed.
        """
        s = self._sources
        movies = C.title_texts(C.filter_catalog(s.catalog, s.links), stem=signal == "content")
        keywords = self.keywords if signal == "content" else C.known_rows(s.keywords, self.ids)
        credits = self.credits if signal == "crew" else C.known_rows(s.credits, self.ids)
        columns = SIGNAL_COLUMNS[signal]
        rows = C.attach_optional(
            C.attach_required(_only(movies, columns), _only(keywords, columns)),
            _only(credits, columns), list_columns=[c for c in columns if c in credits.columns])
        return materialize(rows)

    @cached_property
    def item_ids(self) -> DataFrame:
        """``tmdb_id`` of the item table, which needs no texts and no scores."""
        known = C.known_rows(self._sources.keywords, self.ids)
        return materialize(C.restrict_to_keys(self.ids, known, "tmdb_id").distinct())

    @cached_property
    def items(self) -> DataFrame:
        s = self._sources
        titles = C.clean_movies(s.catalog, s.links, stem=False)
        return materialize(C.item_rows(titles, C.decoded_keywords(s.keywords, self.ids)))


def text_pairs(features: DataFrame, signal: str, config: BuildConfig = DEFAULT_CONFIG,
               min_score: float | None = None) -> DataFrame:
    """Raw cosine pairs of one text signal (movie1_id < movie2_id), unrounded."""
    vectors = vectorize_signal(features, config.signal(signal), config)
    return cosine_pairs(vectors, config.threshold if min_score is None else min_score, config=config)


def rating_pairs(ratings: DataFrame, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw Pearson pairs with at least the minimum number of co-raters."""
    return pearson_similarity_join(ratings, config.min_co_raters, "tmdb_id", config.block_rows)


def text_edges(features: DataFrame, items: DataFrame, signal: str,
               config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Final edges of a text signal."""
    spec = config.signal(signal)
    pairs = cosine_pairs(vectorize_signal(features, spec, config), config.threshold, spec.k, config)
    return finalize_edges(pairs, items, spec.k, config.threshold, config.store_decimals,
                          canonical=True)


def rating_edges(ratings: DataFrame, items: DataFrame,
                 config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Final rating edges: positive correlations, then the common finalisation."""
    pairs = rating_pairs(ratings, config).where(F.col("similarity_score") > 0)
    return finalize_edges(pairs.select(*EDGE_COLUMNS), items, config.rating_k, config.threshold,
                          config.store_decimals, canonical=True)


# ---------------------------------------------------------------- model folders

def _code_version() -> str:
    """A digest of this package's source, so a changed build never reuses old output."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for dirpath, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(dirpath, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


def _input_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of every file under ``path``, or of the file it names."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def stream_root(spark: SparkSession, data_dir: str, name: str, inputs: list[str]) -> str:
    """The folder of a stream's progress and state.

    It stays while files are only added to ``inputs``.  Once a file that was there before
    is replaced or gone, what the stream gathered no longer holds, and a fresh folder
    starts it anew.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    base = f"{work_root(spark)}/streams/{key}/{name}"
    files = {f for path in inputs for f in _input_files(spark, path)}
    root = versions.latest(spark, base, "stream")
    seen = {r.value for r in spark.read.text(f"{root}/files").collect()} if root else set()
    if not root or not seen <= files:
        version = versions.new_version()
        root, seen = f"{base}/{version}", set()
    if files - seen:
        spark.createDataFrame([(f,) for f in sorted(files - seen)], "value string").coalesce(1) \
            .write.mode("append").text(f"{root}/files")
    if root != versions.latest(spark, base, "stream"):
        versions.commit(spark, base, "stream", version, root)
    return root


def model_root(spark: SparkSession, data_dir: str, fmt: str = "parquet",
               variant: str = "default") -> str:
    """The folder holding the model runs built from ``data_dir`` as it is now."""
    key = hashlib.sha1(f"{chr(10).join(_input_files(spark, data_dir))}|{fmt}|{variant}|{_code_version()}"
                       .encode()).hexdigest()[:16]
    return f"{work_root(spark)}/models/{key}"


@dataclass(frozen=True)
class Model:
    """The five serving tables of one completed run."""

    items: DataFrame
    edges: dict[str, DataFrame]
    path: str


def run_concurrently(tasks: dict[str, Callable[[], None]]) -> None:
    """Run independent Spark jobs from threads so their stages share the cluster.

    Small stages (few partitions) leave cores idle; concurrent jobs fill them.
    The first failure is raised after all tasks finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]


def _write(df: DataFrame, path: str, sort_cols: list[str] | None = None) -> None:
    if sort_cols:
        df = df.sortWithinPartitions(*sort_cols)
    df.write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, root: str) -> Model | None:
    """The newest committed run of a model folder, or None when there is none."""
    path = versions.latest(spark, root, "model")
    if path is None:
        return None
    try:
        items = spark.read.parquet(f"{path}/{ITEM_TABLE}")
        edges = {s: spark.read.parquet(f"{path}/{t}") for s, t in EDGE_TABLES.items()}
    except AnalysisException:
        return None
    return Model(items, edges, path)


def build_model(spark: SparkSession, sources: Sources, root: str,
                config: BuildConfig = DEFAULT_CONFIG, linked_ratings: bool = False) -> Model:
    """Run the whole build into a new run folder of ``root`` and make it current."""
    version = versions.new_version()
    path = f"{root}/run-{version}"

    # Cleaned titles and decoded credits are independent; credit cells are large,
    # so they are decoded once for both the director counts and the kept rows.
    run_concurrently({
        "movies": lambda: _write(C.clean_movies(sources.catalog, sources.links),
                                 f"{path}/_clean_movies"),
        "credits": lambda: _write(C.decode_credits(sources.credits, config),
                                  f"{path}/_credits_decoded"),
    })
    movies = spark.read.parquet(f"{path}/_clean_movies")
    decoded = spark.read.parquet(f"{path}/_credits_decoded")
    keywords = C.clean_keywords(sources.keywords, movies)
    credits = C.clean_decoded_credits(decoded, movies, config)
    _write(C.merge_features(movies, keywords, credits), f"{path}/_features")
    features = spark.read.parquet(f"{path}/_features")

    _write(C.item_rows(movies, features.select("tmdb_id")), f"{path}/{ITEM_TABLE}", ["tmdb_id"])
    items = spark.read.parquet(f"{path}/{ITEM_TABLE}")

    def signal_task(signal: str) -> Callable[[], None]:
        if signal == "ratings":
            ratings = C.clean_ratings(sources.ratings, movies,
                                      sources.links if linked_ratings else None)
            return lambda: _write(rating_edges(ratings, items, config),
                                  f"{path}/{EDGE_TABLES[signal]}", ["movie1_id", "movie2_id"])
        return lambda: _write(text_edges(features, items, signal, config),
                              f"{path}/{EDGE_TABLES[signal]}", ["movie1_id", "movie2_id"])

    run_concurrently({s: signal_task(s) for s in ("content", "genres", "crew", "ratings")})

    versions.commit(spark, root, "model", version, path)
    model = load_model(spark, root)
    assert model is not None
    return model


def ensure_model(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 config: BuildConfig = DEFAULT_CONFIG, linked_ratings: bool = False) -> Model:
    """The current model built from ``data_dir``, building it when there is none."""
    variant = "linked" if linked_ratings else "default"
    if config != DEFAULT_CONFIG:
        variant += "-" + hashlib.sha1(repr(config).encode()).hexdigest()[:8]
    root = model_root(spark, data_dir, fmt, variant)
    model = load_model(spark, root)
    if model is not None:
        return model
    return build_model(spark, read_sources(spark, data_dir, fmt), root, config, linked_ratings)


def model_edges(model: Model) -> DataFrame:
    """The four edge tables as one table tagged by signal."""
    out = None
    for signal, df in model.edges.items():
        tagged = df.select(F.lit(signal).alias("signal"), *EDGE_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out
