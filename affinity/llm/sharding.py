"""Deal documents into shards that all have the corpus's mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked; the rank as a fraction
of the source's size orders all rows together.  Equal cuts of that order hold each
source in proportion.  Ranks are counted in many small bins, so neither a large
source nor the whole table is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize

SHARDS = 16
SEED = 1301
_BIN_ROWS = 20_000


def _with_rank(rows: DataFrame, group: str, order: list[Column], bin_column: str) -> DataFrame:
    """``rows`` with ``rank`` from 0 within ``group``; bins follow the order."""
    counts = rows.groupBy(group, bin_column).count()
    offsets = counts.select(group, bin_column, F.coalesce(F.sum("count").over(
        Window.partitionBy(group).orderBy(bin_column).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, bin_column).orderBy(*order)) - 1
    return rows.withColumn("_within", within).join(offsets, [group, bin_column]).withColumn(
        "rank", F.col("_before") + F.col("_within")).drop("_before", "_within", bin_column)


def interleave_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs(doc_id, source, text)``.

    Shards differ by one row at most, and ``slot`` numbers a shard's rows from 0.
    ``size`` is the text's length in UTF-8 bytes plus one; a null text counts as
    empty.  A null source is a source of its own, repeated rows are dealt one by
    one, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "source").alias("shuffled"))
    sources = docs.groupBy(F.xxhash64(
        F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("source")).agg(
            F.count("*").alias("of"))
    total = docs.count()
    bins = total // _BIN_ROWS + 1
    ranked = materialize(_with_rank(
        rows.withColumn("_bin", F.floor((F.col("shuffled") / 2.0 ** 64 + 0.5) * bins)),
        "source", [F.col("shuffled"), F.col("doc_id"), F.col("text_crc32")], "_bin"
    ).join(sources, "source").withColumn("fraction", (F.col("rank") + 0.5) / F.col("of")))
    placed = _with_rank(
        ranked.drop("rank").withColumns({"_all": F.lit(0), "_bin": F.floor(F.col("fraction") * bins)}),
        "_all", [F.col("fraction"), F.col("source"), F.col("shuffled"), F.col("doc_id"),
                 F.col("text_crc32")], "_bin")
    shard = F.expr(f"(rank * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - first).cast("long").alias("slot"))
