"""Near-duplicate texts: all pairs whose five-word shingles overlap by a Jaccard of 0.8.

1. Texts with equal shingle sets become one entry.
2. Bands of MinHash values bring candidates together.  The values are compared
   step by step, and a pair is dropped as soon as it is improbable, after what was
   seen, that it reaches the threshold.
3. Surviving pairs form groups.  Within a group every pair is verified on the full
   shingle sets, so links and their numbers are exact.

Groups of any size are split into blocks, and a pair of blocks is one unit of
work; a task hands on at most one link per text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.llm.grouped import frames, overlaps, spanning_pairs, whole_groups
from affinity.llm.words import mix, shingles, slices
from affinity.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
#: Pairs are dropped when the threshold is less probable than this.
TOLERANCE = 0.001
_VALUES = BANDS * ROWS
_STEP = 25
#: Texts that are unpacked at a time, which bounds a task's memory.
_TEXTS = 256
_CANDIDATE_BLOCK = 2048
_VERIFY_BLOCK = 256
_LOW_BITS = np.uint64(0xFFFF)
_rng = np.random.default_rng(77)
_FACTORS = _rng.integers(1, 1 << 63, _VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, the fewest matches that keep a pair.

    Starting from all similarities being equally likely, m matches of n leave a
    Beta(m + 1, n - m + 1) belief; fewer matches make the threshold too improbable.
    """
    grid = np.linspace(0, 1, 4001)[1:-1]
    fewest = {}
    for n in range(_STEP, _VALUES + 1, _STEP):
        for m in range(n + 1):
            belief = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid)
                            - (m * np.log(max(m, 1) / n) + (n - m) * np.log(max(n - m, 1) / n)))
            if belief[grid >= threshold].sum() >= tolerance * belief.sum():
                fewest[n] = m
                break
    return fewest


def _plausible(one: np.ndarray, others: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """Which of ``others`` may reach the threshold with ``one``, by their MinHash values."""
    left = np.arange(len(others))
    matches = np.zeros(len(others), np.int64)
    for n, least in fewest.items():
        matches = matches + (others[left, n - _STEP:n] == one[n - _STEP:n]).sum(axis=1)
        stay = matches >= least
        left, matches = left[stay], matches[stay]
    return left


def _spanning_links(values: np.ndarray, fewest: dict[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """(a text, texts linked to it): enough plausible pairs to connect all that belong together."""
    left = np.arange(len(values))
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            hit = _plausible(values[one], values[left], fewest)
            if len(hit):
                yield one, left[hit]
                frontier.extend(left[hit])
                left = np.delete(left, hit)


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, entry, minhash`` of every text; the last two are null without a word.

    ``entry`` is a hash of the whole shingle set, equal for texts with equal sets.
    """
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _TEXTS):
            for first, found, sizes in shingles(batch["text"].to_pylist(), SHINGLE_WORDS):
                own = batch.slice(first, len(sizes))
                rows = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[rows]
                values = np.empty((len(rows), _VALUES), np.uint16)
                for i, factor in enumerate(_FACTORS if len(rows) else ()):
                    values[:, i] = mix(np.minimum.reduceat(found * factor, starts)) & _LOW_BITS
                sums = np.add.reduceat(mix(found + np.uint64(1)), starts) if len(rows) else found
                entry = np.zeros(len(sizes), np.int64)
                entry[rows] = mix(sums + sizes[rows].astype(np.uint64)).view(np.int64)
                minhash: list[bytes | None] = [None] * len(sizes)
                for row, v in zip(rows.tolist(), values):
                    minhash[row] = v.tobytes()
                yield pa.record_batch({"doc_id": own["doc_id"], "text_key": own["text_key"],
                                       "entry": pa.array(entry, mask=sizes == 0),
                                       "minhash": pa.array(minhash, pa.binary())})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        fingerprint, "doc_id long, text_key long, entry long, minhash binary")


def _in_blocks(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """``rows`` once for every pair of blocks (``low``, ``high``) of its group it is part of.

    A group of up to ``block_rows`` rows is one block; larger ones are split by hash.
    ``block`` is the row's own block.
    """
    sizes = rows.groupBy(group).count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / F.lit(block_rows)).cast("int")).drop("count")
    own = F.pmod(F.xxhash64(F.lit(5), member), F.col("blocks")).cast("int")
    return (rows.join(sizes, group).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "_other"))
            .withColumn("high", F.greatest("block", "_other")).drop("_other", "blocks"))


def _candidate_links(entries: DataFrame) -> DataFrame:
    """``a, b``: pairs of entries that may reach the threshold, enough to connect each group."""
    fewest = least_matches()

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = _FACTORS[:ROWS]
        for batch in batches:
            values = np.frombuffer(b"".join(batch["minhash"]), np.uint16).reshape(-1, BANDS, ROWS)
            keys = mix((values.astype(np.uint64) + np.uint64(1)) @ weights
                       + np.arange(BANDS, dtype=np.uint64)[None])
            yield pd.DataFrame({"bucket": keys.ravel().view(np.int64),
                                "entry": np.repeat(batch["entry"].to_numpy(), BANDS)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for group in whole_groups(batches, ["bucket", "low", "high"]):
                if len(group) > 1:
                    values = np.frombuffer(b"".join(group["minhash"]), np.uint16)
                    entry = group["entry"].to_numpy()
                    for one, others in _spanning_links(values.reshape(len(group), -1), fewest):
                        yield np.full(len(others), entry[one]), entry[others]
        yield from frames(links(), ["a", "b"])

    postings = entries.select("entry", "minhash").mapInPandas(bands, "bucket long, entry long")
    shared = _in_blocks(postings, "bucket", "entry", _CANDIDATE_BLOCK).drop("block")
    return (shared.join(entries.select("entry", "minhash"), "entry")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .select("bucket", "low", "high", "entry", "minhash")
            .mapInPandas(compare, "a long, b long"))


def _verified(members: DataFrame) -> DataFrame:
    """For ``members(component, entry, copies, text)``: links and their number, exactly.

    Rows ``(a, b, n)``: a link with n null, or entry a with n linked documents.
    """
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def results() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for group in whole_groups(batches, ["component", "low", "high"]):
                entry, copies = group["entry"].to_numpy(), group["copies"].to_numpy()
                sets = []
                for _, found, sizes in shingles(list(group["text"]), SHINGLE_WORDS):
                    sets += np.split(found, np.cumsum(sizes)[:-1])
                block = group["block"].to_numpy()
                left = np.flatnonzero(block == group["low"].iloc[0])
                right = np.flatnonzero(block == group["high"].iloc[0])
                if not len(left) or not len(right):
                    continue
                n = np.array([len(s) for s in sets], float)
                both = overlaps(sets, left, right)
                linked = both >= THRESHOLD * (n[left][:, None] + n[right][None] - both) - 1e-9
                linked &= entry[left][:, None] != entry[right][None]
                yield entry[left], entry[left], linked @ copies[right]
                if group["low"].iloc[0] != group["high"].iloc[0]:
                    yield entry[right], entry[right], copies[left] @ linked
                for a, b in spanning_pairs(linked, left, right):
                    yield entry[a], entry[b], np.full(len(a), -1)
        yield from frames(results(), ["a", "b", "n"])

    return (_in_blocks(members, "component", "entry", _VERIFY_BLOCK)
            .repartition("component", "low", "high")
            .sortWithinPartitions("component", "low", "high")
            .select("component", "low", "high", "block", "entry", "copies", "text")
            .mapInPandas(verify, "a long, b long, n long"))


def jaccard_join(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, copy_id, n_links`` for every row of ``docs(doc_id, text)``.

    Documents joined by a chain of links share ``class_id``, the smallest ``doc_id``
    of the class.  Those with equal shingle sets also share ``copy_id``.  ``n_links``
    counts the other documents whose similarity is at least 0.8, copies included.
    Null and empty texts and those without a word have no links and stand alone, as
    do rows whose ``doc_id`` is null.  Rows that repeat a ``doc_id`` count as copies
    if their texts are equal.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = materialize(_fingerprints(docs))
    able = F.col("doc_id").isNotNull() & F.col("entry").isNotNull()
    entries = materialize(prints.where(able).groupBy("entry").agg(
        F.min(F.struct("doc_id", "text_key", "minhash")).alias("first"),
        F.count("*").alias("copies")
    ).select("entry", "first.doc_id", "first.text_key", "first.minhash", "copies"))

    groups = connected_components(_candidate_links(entries))
    members = groups.withColumnRenamed("node", "entry").join(entries.drop("minhash"), "entry")
    with_text = docs.withColumn("text_key", F.xxhash64("text")).join(
        members, ["doc_id", "text_key"]).dropDuplicates(["entry"])
    verified = materialize(_verified(with_text))

    classes = connected_components(verified.where("n < 0")).withColumnRenamed("node", "entry")
    links = verified.where("n >= 0").groupBy(F.col("a").alias("entry")).agg(
        F.sum("n").alias("n"))
    described = entries.select("entry", F.col("doc_id").alias("copy_id"), "copies").join(
        classes, "entry", "left").join(links, "entry", "left")
    names = described.where("component is not null").groupBy("component").agg(
        F.min("copy_id").alias("class_id"))
    described = described.join(names, "component", "left").select(
        "entry", F.coalesce("class_id", "copy_id").alias("class_id"), "copy_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = prints.where(able).select("doc_id", "entry").join(described, "entry").drop("entry")
    return found.union(prints.where(~able).select(
        "doc_id", "doc_id", "doc_id", F.lit(0).cast("long")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class of ``docs``, with all its columns.

    The row with the smallest ``doc_id`` stays.  Rows that stand alone all stay,
    among them those with a null ``doc_id``.
    """
    first = jaccard_join(docs).where("doc_id = class_id").select("doc_id").distinct()
    chosen = docs.join(first, "doc_id", "left_semi").withColumn(
        "_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"])
    return chosen.drop("_text_key").select(*docs.columns).union(docs.where("doc_id is null"))
