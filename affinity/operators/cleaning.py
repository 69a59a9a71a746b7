"""Cleaning of the raw tables into the build's inputs.

Every step is a DataFrame-to-DataFrame function.  "First row" rules use the
input order columns ``_file``/``_row`` added by the reader, and are computed as
grouped minimums (hash-partitioned with a map-side partial step) rather than
sorts, so a key that holds a large share of the rows does not land whole in one
task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, BuildConfig
from affinity.functions.literals import CAST_RECORD, CREW_RECORD, decode_literal_list, literal_names
from affinity.functions.stemming import stem_token, stem_tokens
from affinity.functions.text import (empty_strings, merge_text, repeat_tokens, split_words,
                                     squash_whitespace, strip_punctuation)
from affinity.sources.raw import ORDER_COLUMNS

# A decimal number with optional sign, fraction and exponent, with edge white space.
_NUMBER = (r"^(?U)[\s\x1c-\x1f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
           r"[\s\x1c-\x1f]*$")


# ---------------------------------------------------------------- projections

def parse_id(text: Column) -> Column:
    """Text id to bigint: a decimal number, truncated toward zero; otherwise NULL."""
    number = F.regexp_extract(text, _NUMBER, 1)
    return F.when(number != "", number.try_cast("double").try_cast("bigint"))


def coerce_ids(df: DataFrame, column: str = "id", out: str = "tmdb_id") -> DataFrame:
    """Add the parsed id as ``out`` and drop rows whose id is not a number."""
    return df.withColumn(out, parse_id(F.col(column))).where(F.col(out).isNotNull())


def conform_columns(df: DataFrame, rename: dict[str, str] | None = None,
                    drop: Iterable[str] = ()) -> DataFrame:
    """Rename and drop columns, ignoring names that are absent."""
    present = set(df.columns)
    renames = {k: v for k, v in (rename or {}).items() if k in present}
    if renames:
        df = df.withColumnsRenamed(renames)
    return df.drop(*[c for c in drop if c in df.columns])


def _missing(c: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    if dtype == "string":
        return c.isNull() | (c == "")
    return c.isNull()


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns`` (NULL, NaN, or empty text)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~_missing(F.col(c), types[c])
    return df.where(cond)


def lookup_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


# ---------------------------------------------------------------- joins

def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Semi join: rows of ``df`` whose ``on`` value occurs in ``keys``."""
    k = keys.select(F.col(key_col or on).alias(on)).where(F.col(on).isNotNull())
    return df.join(k, on, "left_semi")


def orphan_keys(df: DataFrame, parent: DataFrame, on: str, parent_col: str | None = None) -> DataFrame:
    """Anti join: rows of ``df`` whose non-NULL ``on`` value has no row in ``parent``."""
    p = parent.select(F.col(parent_col or on).alias(on)).where(F.col(on).isNotNull())
    return df.where(F.col(on).isNotNull()).join(p, on, "left_anti")


# ---------------------------------------------------------------- dedupe and priors

def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per ``keys`` (NULL equals NULL): the first in ``order``."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order],
                    *[F.col(f"_first.{c}").alias(c) for c in payload]))


# Distinct values up to which a quantile's histogram is read whole.
MAX_LOCAL_VALUES = 100_000


def exact_quantile(df: DataFrame, column: str, q: float,
                   max_local_values: int | None = None) -> float | None:
    """The q-quantile of a numeric column, exact, with linear interpolation between
    the order statistics at positions floor(q*(n-1)) and the next (counted from 0).

    Rows are counted per distinct value.  When there are at most
    ``MAX_LOCAL_VALUES`` distinct values (counted first), that histogram is small
    enough to read and walk directly; otherwise a running count over the values
    (range-partitioned, see :func:`positions_within`) gives each value its rank
    interval, and only the two needed order statistics reach the driver.
    """
    from affinity.operators.similarity import positions_within
    c = F.col(column)
    values = (df.where(c.isNotNull() & ~F.isnan(c)).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_w")).withColumn("_g", F.lit(0)))
    stats = values.agg(F.sum("_w").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n = stats["n"]
    if not n:
        return None
    position = q * (n - 1)
    lo = int(math.floor(position))
    t = position - lo
    hi = min(lo + 1, n - 1)
    limit = MAX_LOCAL_VALUES if max_local_values is None else max_local_values
    if stats["k"] <= limit:
        found, seen = {}, 0
        for r in sorted(values.select(column, "_w").collect(), key=lambda r: r[column]):
            for i in (lo, hi):
                if seen <= i < seen + r["_w"]:
                    found[i] = float(r[column])
            seen += r["_w"]
    else:
        placed = positions_within(values, "_g", [column], F.col("_w"))
        found = {r["_i"]: float(r[column]) for r in placed.select(
            column, F.explode(F.array(F.lit(lo), F.lit(hi))).alias("_i"), "_pos", "_w")
            .where((F.col("_pos") - F.col("_w") <= F.col("_i")) & (F.col("_i") < F.col("_pos")))
            .select("_i", column).collect()}
    a, b = found[lo], found[hi]
    # Linear interpolation written as numerical libraries do it: from the nearer end.
    return b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t


def vote_priors(items: DataFrame, q: float = DEFAULT_CONFIG.vote_quantile) -> DataFrame:
    """One row: m, the q-quantile of vote_count (linear interpolation), and c, the mean vote."""
    m = exact_quantile(items, "vote_count", q)
    c = items.where(F.col("vote_average").isNotNull() & ~F.isnan("vote_average")) \
        .agg(F.avg("vote_average")).first()[0]
    return items.sparkSession.createDataFrame([(m, c)], "m double, c double")


def weighted_rating(items: DataFrame, priors: DataFrame | None = None,
                    q: float = DEFAULT_CONFIG.vote_quantile) -> DataFrame:
    """Add ``imdb_score`` = (v*R + m*c) / (v + m) when v >= m, else NULL.

    The two priors are computed first (one aggregate) and enter as constants.
    """
    row = (priors if priors is not None else vote_priors(items, q)).first()
    m = F.lit(row["m"]).cast("double") if row is not None else F.lit(None).cast("double")
    c = F.lit(row["c"]).cast("double") if row is not None else F.lit(None).cast("double")
    v, r = F.col("vote_count"), F.col("vote_average")
    return items.withColumn("imdb_score", F.when(v >= m, F.try_divide(v * r + m * c, v + m)))


# ---------------------------------------------------------------- list helpers

def element_frequencies(df: DataFrame, array_col: str, out: str = "element") -> DataFrame:
    """Occurrences of each list element over all rows (repeats count)."""
    return (df.select(F.explode(F.col(array_col)).alias(out)).where(F.col(out).isNotNull())
            .groupBy(out).agg(F.count(F.lit(1)).alias("occurrences")))


def prune_singletons(df: DataFrame, array_col: str, row_key: Sequence[str] = ORDER_COLUMNS,
                     counts: DataFrame | None = None, keep_first: int | None = None) -> DataFrame:
    """Remove list elements that occur exactly once overall, keeping order and repeats.

    ``counts`` (element, occurrences) may come from a wider table than ``df``.
    Elements are exploded with their positions, filtered against the non-singleton
    set by a join, and regrouped per source row; ``keep_first`` then cuts each list.
    """
    key = list(row_key)
    if counts is None:
        counts = element_frequencies(df, array_col)
    kept_names = counts.where(F.col("occurrences") > 1).select(F.col("element").alias("_elem"))
    exploded = df.select(*key, F.posexplode(F.col(array_col)).alias("_pos", "_elem"))
    kept = exploded.join(kept_names, "_elem", "left_semi")
    regrouped = (kept.groupBy(*key)
                 .agg(F.array_sort(F.collect_list(F.struct("_pos", "_elem"))).alias("_items"))
                 .select(*key, F.transform("_items", lambda x: x["_elem"]).alias("_pruned")))
    out = (df.join(regrouped, key, "left")
           .withColumn(array_col, F.coalesce(F.col("_pruned"), empty_strings())).drop("_pruned"))
    if keep_first is not None:
        out = out.withColumn(array_col, F.slice(F.col(array_col), 1, keep_first))
    return out


# ---------------------------------------------------------------- catalogue

def overview_words(tagline: Column, overview: Column) -> Column:
    """Words of 'tagline overview', each stripped of ASCII punctuation at both ends."""
    return strip_punctuation(split_words(merge_text(tagline, overview)))


def linked_ids(links: DataFrame) -> DataFrame:
    """Parsed, non-NULL title ids of the links table."""
    return links.select(parse_id(F.col("tmdb_id")).alias("tmdb_id")).where(F.col("tmdb_id").isNotNull())


def filter_catalog(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Parsed ids, linked titles only, first row per (imdb_id, tmdb_id), complete rows."""
    parsed = coerce_ids(catalog, "id", "tmdb_id")
    linked = restrict_to_keys(parsed, linked_ids(links), "tmdb_id")
    deduped = dedupe_first(
        linked.select("tmdb_id", "imdb_id", "title", "genres", "tagline", "overview",
                      "vote_count", "vote_average", *ORDER_COLUMNS),
        ["imdb_id", "tmdb_id"])
    return require_fields(deduped, ["vote_count", "vote_average", "title"])


def title_texts(rows: DataFrame, stem: bool = True) -> DataFrame:
    """Filtered catalogue rows with genre names and overview words decoded."""
    words = overview_words(F.col("tagline"), F.col("overview"))
    return rows.select(
        "tmdb_id", "title", literal_names(F.col("genres")).alias("genres"),
        (stem_tokens(words) if stem else words).alias("overview"),
        "vote_count", "vote_average", *ORDER_COLUMNS)


def clean_movies(catalog: DataFrame, links: DataFrame, stem: bool = True) -> DataFrame:
    """Cleaned catalogue rows: tmdb_id, title, genres, overview (stemmed words), imdb_score.

    The input order columns are kept for rules that pick a title's first row.
    """
    return weighted_rating(title_texts(filter_catalog(catalog, links), stem)) \
        .drop("vote_count", "vote_average")


def item_rows(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """Final item table: first cleaned row of every title that has a keyword row."""
    with_kw = restrict_to_keys(movies, keywords.select("tmdb_id"), "tmdb_id")
    firsts = dedupe_first(with_kw.select("tmdb_id", "title", "imdb_score", *ORDER_COLUMNS),
                          ["tmdb_id"])
    return firsts.select("tmdb_id", "title", "imdb_score")


# ---------------------------------------------------------------- keywords

def known_rows(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """``tmdb_id`` of every row of a keyword or credits table that names a known title."""
    return restrict_to_keys(rows.select(F.col("id").alias("tmdb_id")), movies, "tmdb_id")


def decoded_keywords(keywords: DataFrame, movies: DataFrame) -> DataFrame:
    """Keyword rows of known titles, names decoded; repeated rows stay."""
    kept = restrict_to_keys(keywords.withColumnRenamed("id", "tmdb_id"), movies, "tmdb_id")
    return kept.select("tmdb_id", literal_names(F.col("keywords")).alias("keywords"),
                       *ORDER_COLUMNS)


def clean_keywords(keywords: DataFrame, movies: DataFrame, stem: bool = True) -> DataFrame:
    """tmdb_id, keywords: names used more than once overall, each stemmed as one string."""
    pruned = prune_singletons(decoded_keywords(keywords, movies), "keywords")
    if stem:
        pruned = pruned.withColumn("keywords", stem_tokens(F.col("keywords")))
    return pruned


# ---------------------------------------------------------------- credits

def names_by_role(crew: Column, role: str = "director") -> Column:
    """Names of crew records whose lowercased job contains ``role``, white space removed."""
    records = F.coalesce(decode_literal_list(crew, CREW_RECORD),
                         F.array().cast(f"array<{CREW_RECORD.simpleString()}>"))
    chosen = F.filter(records, lambda r: F.coalesce(F.lower(r["job"]).contains(role.lower()),
                                                    F.lit(False)))
    names = F.transform(chosen, lambda r: squash_whitespace(r["name"]))
    return F.filter(names, lambda n: n.isNotNull())


def crew_directors(crew: Column) -> Column:
    """Director names: crew records whose job contains 'director' in any case."""
    return names_by_role(crew, "director")


def lead_actor_names(cast: Column, n: int = DEFAULT_CONFIG.max_actors,
                     require_character: bool = True) -> Column:
    """First n cast names (with a present, non-empty character key when required)."""
    records = F.coalesce(decode_literal_list(cast, CAST_RECORD),
                         F.array().cast("array<map<string,string>>"))
    if require_character:
        records = F.filter(records, lambda r: F.map_contains_key(r, "character")
                           & ~F.coalesce(r["character"] == "", F.lit(False)))
    names = F.transform(F.slice(records, 1, n), lambda r: squash_whitespace(r["name"]))
    return F.filter(names, lambda x: x.isNotNull())


def director_counts(credits: DataFrame) -> DataFrame:
    """Occurrences of each squashed director name over all credits rows."""
    return element_frequencies(credits.select(crew_directors(F.col("crew")).alias("d")), "d")


def decode_credits(credits: DataFrame, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every credits row decoded once: tmdb_id, lead actors and all director names."""
    return credits.select(F.col("id").alias("tmdb_id"),
                          lead_actor_names(F.col("cast"), config.max_actors).alias("actors"),
                          crew_directors(F.col("crew")).alias("director"), *ORDER_COLUMNS)


def clean_decoded_credits(decoded: DataFrame, movies: DataFrame,
                          config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Director pruning and the title filter over :func:`decode_credits` output."""
    counts = element_frequencies(decoded, "director")
    rows = restrict_to_keys(decoded, movies, "tmdb_id")
    pruned = prune_singletons(rows, "director", counts=counts, keep_first=config.max_directors)
    return pruned.withColumn("director", repeat_tokens(F.col("director"), config.director_repeat))


def clean_credits(credits: DataFrame, movies: DataFrame,
                  config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """tmdb_id, actors, director for known titles; repeated rows stay.

    Director singletons are counted over all credits rows before the title filter.
    """
    return clean_decoded_credits(decode_credits(credits, config), movies, config)


# ---------------------------------------------------------------- ratings

def mean_ratings(ratings: DataFrame, item_col: str = "movie_id") -> DataFrame:
    """One mean rating per (user_id, item) over non-NULL ratings, with their count."""
    return (ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
            .groupBy("user_id", item_col)
            .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_ratings")))


def translate_rating_ids(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each rating's movie_id by its linked, parsed title id (unlinked rows drop)."""
    link_map = links.select("movie_id", parse_id(F.col("tmdb_id")).alias("tmdb_id")) \
        .where(F.col("tmdb_id").isNotNull())
    return ratings.join(link_map, "movie_id", "inner").drop("movie_id")


def clean_ratings(ratings: DataFrame, movies: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One mean rating per (user_id, tmdb_id) of a cleaned title.

    Without ``links`` the rating's movie_id is taken as the title id as it is; with
    ``links`` it is translated through the links table first.
    """
    if links is None:
        rows = ratings.withColumnRenamed("movie_id", "tmdb_id")
    else:
        rows = translate_rating_ids(ratings, links)
    rows = restrict_to_keys(rows.select("user_id", "tmdb_id", "rating"), movies, "tmdb_id")
    return mean_ratings(rows, "tmdb_id").drop("n_ratings")


# ---------------------------------------------------------------- features

def attach_required(items: DataFrame, features: DataFrame, on: str = "tmdb_id") -> DataFrame:
    """Inner equi-join: items without a feature row disappear, repeats multiply."""
    return items.join(features, on, "inner")


def attach_optional(items: DataFrame, features: DataFrame, on: str = "tmdb_id",
                    list_columns: Sequence[str] = ()) -> DataFrame:
    """Left equi-join; unmatched list columns become []."""
    out = items.join(features, on, "left")
    for c in list_columns:
        out = out.withColumn(c, F.coalesce(F.col(c), empty_strings()))
    return out


def merge_features(movies: DataFrame, keywords: DataFrame, credits: DataFrame) -> DataFrame:
    """Titles inner-joined to keywords, then left-joined to credits ([] when none)."""
    m = movies.select("tmdb_id", "title", "imdb_score", "genres", "overview")
    k = keywords.select("tmdb_id", "keywords")
    c = credits.select("tmdb_id", "actors", "director")
    merged = attach_optional(attach_required(m, k), c, list_columns=("actors", "director"))
    return merged.select("tmdb_id", "title", "imdb_score", "genres", "overview", "keywords",
                         "actors", "director")


def stem_names(df: DataFrame, column: str) -> DataFrame:
    """Stem a string column as whole strings."""
    return df.withColumn(column, stem_token(F.col(column)))
