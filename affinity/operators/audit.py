"""Data audits: key frequencies, duplicates, orphans, table profiles, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.literals import CAST_RECORD, decode_literal_list


def key_frequencies(df: DataFrame, key: str, min_count: int = 1) -> DataFrame:
    """Rows per non-NULL key, keeping keys with at least ``min_count`` rows."""
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("row_count")))
    return counts.where(F.col("row_count") >= min_count) if min_count > 1 else counts


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs in more than one row."""
    dup = key_frequencies(df, key, 2).select(key)
    return df.join(dup, key, "left_semi")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, data_type, non_null, row_count for every column (one scan)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)]))
    return (agg.select(F.col("_rows").alias("row_count"), stacked.alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name", "_c.data_type",
                    "_c.non_null", "row_count"))


def sorted_preview(df: DataFrame, by: Sequence[Column], n: int | None = None,
                   position: str = "position") -> DataFrame:
    """Sort ascending by ``by`` (a top-n when ``n`` is given) and number the rows from 1."""
    ordered = df.orderBy(*by)
    if n is not None:
        ordered = ordered.limit(int(n))
        # Only the n kept rows reach the numbering window.
        w = Window.orderBy(*by)
        return ordered.select(F.row_number().over(w).cast("int").alias(position), *df.columns)
    w = Window.orderBy(*by)
    return df.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def credit_records(credits: DataFrame) -> DataFrame:
    """One row per cast or crew record: id, part, position, name, job, character, has_character."""
    cast = decode_literal_list(F.col("cast"), CAST_RECORD)
    crew = decode_literal_list(F.col("crew"), CAST_RECORD)
    cast_rows = credits.select("id", F.posexplode(cast).alias("position", "r")).select(
        "id", F.lit("cast").alias("part"), F.col("position").cast("int").alias("position"),
        F.col("r")["name"].alias("name"), F.lit(None).cast("string").alias("job"),
        F.col("r")["character"].alias("character"),
        F.map_contains_key("r", "character").alias("has_character"))
    crew_rows = credits.select("id", F.posexplode(crew).alias("position", "r")).select(
        "id", F.lit("crew").alias("part"), F.col("position").cast("int").alias("position"),
        F.col("r")["name"].alias("name"), F.col("r")["job"].alias("job"),
        F.lit(None).cast("string").alias("character"),
        F.lit(None).cast("boolean").alias("has_character"))
    return cast_rows.unionByName(crew_rows)
