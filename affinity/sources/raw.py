"""Read the five raw inputs with declared schemas.

Columns are chosen by name and cast to the declared types; extra columns are
ignored and a missing required column is an error that names it.  Nothing is
inferred and no row is dropped.  Every table also gets its input order as two
columns, ``_file`` and ``_row`` (file path, row position in the file), so that
"first row" rules do not depend on partitioning or file splits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

ORDER_COLUMNS = ("_file", "_row")
# Tables with rules that depend on input order ("first row", per-row list pruning).
ORDERED_TABLES = ("movie_catalog", "movie_keywords", "movie_credits")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D = StringType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "movie_catalog": _schema(
        ("id", S), ("imdb_id", S), ("title", S), ("original_title", S), ("genres", S),
        ("tagline", S), ("overview", S), ("vote_count", D), ("vote_average", D),
        ("release_date", S), ("runtime", D), ("popularity", S), ("adult", S),
        ("original_language", S), ("status", S), ("belongs_to_collection", S)),
    "movie_links": _schema(("movie_id", L), ("imdb_id", S), ("tmdb_id", S)),
    "movie_keywords": _schema(("id", L), ("keywords", S)),
    "movie_credits": _schema(("id", L), ("cast", S), ("crew", S)),
    "movie_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D),
                             ("rated_at", TimestampType())),
}
# What arrives after the raw tables: ratings of the same form, and titles' texts from now on.
LATER_SCHEMAS = {
    "movie_ratings_new": SCHEMAS["movie_ratings"],
    "movie_text_updates": _schema(("id", L), ("tagline", S), ("overview", S), ("keywords", S)),
}

# Columns the build needs; the rest of a declared schema is optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    "movie_catalog": ("id", "imdb_id", "title", "genres", "tagline", "overview",
                      "vote_count", "vote_average"),
    "movie_links": ("movie_id", "tmdb_id"),
    "movie_keywords": ("id", "keywords"),
    "movie_credits": ("id", "cast", "crew"),
    "movie_ratings": ("user_id", "movie_id", "rating"),
}

TABLES = tuple(SCHEMAS)

# The public movie dataset's CSV files and column names, mapped to ours.
CSV_FILES = {
    "movie_catalog": ("movies_metadata.csv", {}),
    "movie_links": ("links_small.csv", {"movieId": "movie_id", "imdbId": "imdb_id",
                                        "tmdbId": "tmdb_id"}),
    "movie_keywords": ("keywords.csv", {}),
    "movie_credits": ("credits.csv", {}),
    "movie_ratings": ("ratings_small.csv", {"userId": "user_id", "movieId": "movie_id",
                                            "timestamp": "rated_at"}),
}


# Cell texts of the CSV files that stand for a missing value, besides the empty text.
MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


class MissingColumnError(ValueError):
    """A required input column is absent."""


class Sources:
    """The five raw tables of one build, each opened when it is first used.

    A job that reads two of the tables so runs where the other three are absent.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table

    @cached_property
    def catalog(self) -> DataFrame:
        return self._open("movie_catalog")

    @cached_property
    def links(self) -> DataFrame:
        return self._open("movie_links")

    @cached_property
    def keywords(self) -> DataFrame:
        return self._open("movie_keywords")

    @cached_property
    def credits(self) -> DataFrame:
        return self._open("movie_credits")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._open("movie_ratings")

    def as_dict(self) -> dict[str, DataFrame]:
        return {"movie_catalog": self.catalog, "movie_links": self.links,
                "movie_keywords": self.keywords, "movie_credits": self.credits,
                "movie_ratings": self.ratings}


def conform(df: DataFrame, table: str, keep_optional: bool = True) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their types."""
    present = set(df.columns)
    missing = [c for c in REQUIRED[table] if c not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    types = dict(df.dtypes)
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in present:
            src = F.col(f"`{f.name}`")
            if f.name == "rated_at" and types.get(f.name) in ("bigint", "int", "double", "string"):
                # Rating times may arrive as epoch seconds (numbers or numeric text).
                seconds = src.try_cast("double")
                src = F.coalesce(F.timestamp_seconds(seconds), src.try_cast("timestamp")) \
                    if types[f.name] == "string" else F.timestamp_seconds(src)
            # try_cast: a junk value becomes NULL instead of failing the scan.
            cols.append(src.try_cast(f.dataType).alias(f.name))
        elif keep_optional:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in ORDER_COLUMNS if c in present]
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               renames: dict[str, str] | None = None) -> DataFrame:
    """Read one raw table, conform it to its declared schema and, for the tables
    whose rules depend on it, add its input order."""
    ordered = table in ORDERED_TABLES
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        if ordered:
            raw = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_row"))
    elif fmt == "csv":
        # multiLine CSV cannot be split, so one file is read in order by one task and
        # the increasing id follows file order within it.
        raw = (spark.read.option("header", True).option("multiLine", True)
               .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
        missing = ("", *MISSING_WORDS)
        raw = raw.select(F.col("_metadata.file_path").alias("_file"), *[
            F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")).alias(c) for c in raw.columns])
        if ordered:
            raw = raw.withColumn("_row", F.monotonically_increasing_id())
        else:
            raw = raw.drop("_file")
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    for old, new in (renames or {}).items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    return conform(raw, table)


# Tables whose rows carry long text cells that are parsed row by row.
TEXT_TABLES = ("movie_catalog", "movie_keywords", "movie_credits")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than cores.

    Large inputs already arrive in many splits and are left alone; a small file
    of long text cells (one Parquet row group, or one unsplittable CSV) would
    otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    base = data_dir.rstrip("/")
    if fmt == "csv":
        return f"{base}/{CSV_FILES[table][0]}"
    return f"{base}/{table}.parquet"


def read_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Sources:
    """The five raw tables of ``data_dir`` (Parquet by table name, or the CSV files)."""
    def open_table(table: str) -> DataFrame:
        renames = CSV_FILES[table][1] if fmt == "csv" else None
        df = read_table(spark, table_path(data_dir, table, fmt), table, fmt, renames)
        return spread(df) if table in TEXT_TABLES else df

    return Sources(open_table)


def read_later(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the tables of later arrivals, with its declared columns and types."""
    return spark.read.schema(LATER_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw Parquet table exactly as stored (no schema applied), for profiling."""
    return spark.read.parquet(table_path(data_dir, table))


def source_row_counts(sources: Sources) -> DataFrame:
    """One row per raw table with its row count (one scan per table)."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("source"), "row_count")
              for name, df in sources.as_dict().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
