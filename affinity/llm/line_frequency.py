"""Text quality rules, and removal of lines that many documents of a host share.

Lines are compared after lower-casing and closing up white space.  A line that too
many different texts of one host hold is boilerplate; a document that keeps too
little without such lines is rejected.  For short lines, which prose repeats by
chance, the limit grows with the host; for longer ones it is fixed.  Exact copies count as one text, so a
document is never rejected for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize

#: A line is boilerplate in more than this many of a host's texts.
MIN_TEXTS = 20
#: A line of fewer words than this must also be in more than this share of them.
LONG_LINE_WORDS = 8
MAX_SHARE = 0.05
#: Share of a text's characters that must remain.
LEAST_REMAINING = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SPACES = " \t\n\x0b\f\r"
_GAP = r"[ \t-\r]+"


def _counted(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, source, text)`` with the counts that the rules of a single text use."""
    bare = F.btrim("text", F.lit(_SPACES))
    out = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _GAP)))
    out = out.select(
        "doc_id", "source", "text", F.size("words").alias("n"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "").alias("lines"))
    # The low bits of a window's hash hold its place, so that sorting brings equal windows together.
    out = out.withColumn("place", F.expr("shiftleft(1L, length(bin(n))) - 1"))
    window = F.transform(F.sequence(F.lit(0), F.col("n") - 3), lambda i: F.xxhash64(
        F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)
    ).bitwiseAND(F.bitwise_not("place")).bitwiseOR(i.cast("long")))
    out = out.withColumn("windows", F.when(F.col("n") >= 3, F.sort_array(window)).otherwise(
        F.array().cast("array<bigint>"))).drop("hashes")

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y) <= F.col("place"), F.lit(False)) & (x.bitwiseXOR(y) >= 0)

    repeated = F.transform("windows", lambda x, i: F.when(
        same(x, F.get("windows", i + 1)) | ((i > 0) & same(x, F.get("windows", F.greatest(i - 1, F.lit(0))))),
        x.bitwiseAND(F.col("place"))))
    out = out.withColumn("repeated", F.sort_array(F.filter(repeated, lambda x: x.isNotNull())))
    covered = F.transform("repeated", lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("repeated", i + 1) - p, F.lit(3).cast("long"))))
    return out.select(
        "doc_id", "source", "text", F.col("n").cast("long").alias("n_words"), "word_chars",
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
        "lines")


def boilerplate_lines(texts: DataFrame) -> DataFrame:
    """``host, line``: normalised lines over their limit, from ``texts(host, lines)``."""
    totals = texts.groupBy("host").agg((F.count("*") * MAX_SHARE).alias("limit"))
    counts = texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line")).groupBy(
        "host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > MIN_TEXTS)
    long = F.col("line").bitwiseAND(F.lit(1)) == 1
    return counts.join(totals, "host").where(long | (F.col("texts") > F.col("limit"))).select("host", "line")


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, source, text)``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, removed_lines``.  The last numbers the boilerplate lines of
    the text, from 0, among its lines that hold a word.  ``base_failed`` marks texts
    of fewer than 50 words or with over half of them in repeated three-word
    windows.  Null and empty texts fail; a null source is a host of its own;
    repeated rows get the same verdict; other columns are ignored.
    """
    def key(line: Column) -> Column:
        # The low bit of a line's hash tells whether the line is a long one.
        bare = F.btrim(line, F.lit(_SPACES))
        long = F.size(F.split(bare, _GAP, LONG_LINE_WORDS)) == LONG_LINE_WORDS
        return F.xxhash64(F.lower(F.regexp_replace(bare, _GAP, " "))).bitwiseAND(
            F.lit(-2)).bitwiseOR(long.cast("long"))

    line = F.transform("lines", lambda x, i: F.struct(
        i.alias("number"), F.char_length(x).alias("size"), key(x).alias("line")))
    counted = materialize(_counted(docs).select(
        "doc_id", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("host"),
        F.xxhash64("text").alias("text_key"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", line.alias("lines")))
    texts = counted.groupBy("host", "text_key").agg(F.any_value("lines").alias("lines"))
    removed = texts.select("host", "text_key", F.inline("lines")).join(
        boilerplate_lines(texts), ["host", "line"]).groupBy("host", "text_key").agg(
            F.sum("size").alias("removed_size"), F.sort_array(F.collect_list("number")).alias("removed_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    total = F.aggregate("lines.size", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.withColumn("total", total).drop("lines").join(
        removed, ["host", "text_key"], "left").select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (F.col("total") - F.coalesce("removed_size", F.lit(0))
                        >= LEAST_REMAINING * F.col("total"))).alias("kept"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
