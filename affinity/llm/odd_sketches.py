"""Groups of near-duplicate texts, by odd sketches of their MinHash samples.

1. Texts with equal sets of shingles become one entry.  Each gets MinHash samples, in
   bands, and an odd sketch: a bitmap in which every sample flips one bit.  Where two
   entries share most samples, the flips cancel out, so the population count of the two
   bitmaps' XOR tells a high similarity precisely.
2. Entries that share a band stand in one bucket.  Whichever shares the most bands with
   others, as the original of many copies does, becomes a centre: all that its sketch
   calls similar, even loosely, are its neighbours, and those it calls rather similar
   leave the bucket; then the next one does the same.  Two linked entries are always
   neighbours of one centre, or one is the other's centre: their distances to it
   differ by at most the small distance between them.  A centre that would take few
   with it leaves alone, and has only those as neighbours that may be linked to it.
3. Neighbours are compared with their centre on the full sets.  Only those that are not
   linked to it are then compared with its other neighbours, by what each set has and the
   centre's lacks, or the reverse: for near duplicates, a few shingles.

Every step hands on at most a few rows for each entry and band, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.llm.grouped import frames, overlaps, spanning_pairs, whole_groups
from affinity.llm.words import mix, shingles
from affinity.session import materialize

SHINGLE_WORDS = 5
#: Linked texts share at least this percentage of their shingles.
PERCENT = 85
BANDS, ROWS = 28, 6
SKETCH_BITS = 512
_SAMPLES = BANDS * ROWS
#: Buckets with more entries find their first centres by joins instead of in one task.
LARGEST_BUCKET = 20_000
#: Entries of one neighbourhood that are compared with each other in one task.
_BLOCK = 1024
_rng = np.random.default_rng(101)
_FACTORS = _rng.integers(1, 1 << 63, _SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def expected_bits(similarity: float) -> int:
    """Differing bits of two sketches whose sets have this Jaccard similarity."""
    flips = 2 * _SAMPLES * (1 - similarity)
    return round(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS)))


#: Entries this near to a centre leave the bucket; up to LOOSE, they are its neighbours.
TIGHT, LOOSE = expected_bits(0.75), expected_bits(0.4)
#: Linked entries are hardly ever further apart than this.
DIRECT = expected_bits(0.7)


def sketches(samples: np.ndarray) -> np.ndarray:
    """Odd sketches, as 64-bit words, of the rows of MinHash samples."""
    bits = mix(samples * np.uint64(_SAMPLES) + np.arange(_SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    places = np.arange(len(samples))[:, None] * SKETCH_BITS + bits.astype(np.int64)
    flips = np.bincount(places.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A column of lists of 64-bit numbers, which ``values`` holds one after the other."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel().view(np.int64)))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n, entry, bands, sketch``; without a word, ``entry`` is null."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _FACTORS[:ROWS]
        for batch in batches:
            for first, found, sizes in shingles(batch["text"].to_pylist(), SHINGLE_WORDS, spaced=True):
                able = sizes > 0
                keys, bits = np.empty(0, np.uint64), np.empty(0, np.uint64)
                entry = np.zeros(len(sizes), np.int64)
                if able.any():
                    starts = (np.cumsum(sizes) - sizes)[able]
                    samples = np.stack([mix(np.minimum.reduceat(found * f, starts)) for f in _FACTORS], 1)
                    keys = mix(samples.reshape(-1, BANDS, ROWS) @ factors + np.arange(BANDS, dtype=np.uint64))
                    bits = sketches(samples)
                    sums = np.add.reduceat(mix(found + np.uint64(1)), starts)
                    entry[able] = mix(sums + sizes[able].astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(first, len(sizes)) for c in ("doc_id", "text_key")]
                    + [pa.array(sizes.astype(np.int64)), pa.array(entry, mask=~able),
                       _lists(keys, able * BANDS), _lists(bits, able * (SKETCH_BITS // 64))],
                    ["doc_id", "text_key", "n", "entry", "bands", "sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        fingerprint, "doc_id long, text_key long, n long, entry long, bands array<long>, sketch array<long>")


def _apart(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, n: total + n)


def _centre(apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are neighbours of the first one, and which stay in its bucket."""
    near, leaving = apart <= LOOSE, apart <= TIGHT
    if 2 * leaving.sum() < near.sum():
        near, leaving = apart <= DIRECT, np.zeros(len(apart), bool)
    near[0], leaving[0] = False, True
    return near, ~leaving


def _first_centres(large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(centre, entry) for the first centre of each bucket, and the rows that stay, in blocks."""
    first = large.groupBy("bucket").agg(F.min(F.struct("rank", "entry", "sketch")).alias("first"))
    measured = materialize(large.join(first, "bucket").withColumn(
        "apart", _apart(F.col("sketch"), F.col("first.sketch"))).where("entry <> first.entry"))
    left = measured.where(F.col("apart") > TIGHT).drop("first", "apart", "size")
    blocks = left.groupBy("bucket").agg(F.ceil(F.count("*") / LARGEST_BUCKET).cast("int").alias("blocks"))
    split = (left.join(blocks, "bucket")
             .withColumn("block", F.pmod(F.xxhash64(F.lit(9), "entry"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return measured.where(F.col("apart") <= LOOSE).select(F.col("first.entry").alias("centre"), "entry"), split


def _neighbours(entries: DataFrame) -> DataFrame:
    """``centre, entry``: pairs that share a band and may be linked, or have a linked entry in common."""
    def centres(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for group in whole_groups(batches, ["bucket", "low", "high"]):
                entry, block = group["entry"].to_numpy(), group["block"].to_numpy()
                sketch = np.stack(group["sketch"].to_numpy()).view(np.uint64)
                if group["low"].iloc[0] != group["high"].iloc[0]:
                    right = block == group["high"].iloc[0]
                    for i in np.flatnonzero(~right):
                        near = right & (np.bitwise_count(sketch ^ sketch[i]).sum(axis=1) <= DIRECT)
                        yield np.full(near.sum(), entry[i]), entry[near]
                    continue
                while len(entry) > 1:
                    near, stay = _centre(np.bitwise_count(sketch ^ sketch[0]).sum(axis=1))
                    yield np.full(near.sum(), entry[0]), entry[near]
                    entry, sketch = entry[stay], sketch[stay]
        yield from frames(pairs(), ["centre", "entry"])

    postings = entries.select("entry", F.explode("bands").alias("bucket"))
    sizes = postings.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = postings.join(sizes, "bucket")
    ranks = shared.groupBy("entry").agg((-F.sum("size")).alias("rank"))
    rows = materialize(shared.join(ranks.join(entries.select("entry", "sketch"), "entry"), "entry"))
    near, split = _first_centres(rows.where(F.col("size") > LARGEST_BUCKET))
    keys, columns = ["bucket", "low", "high"], ["block", "rank", "entry", "sketch"]
    whole = rows.where(F.col("size") <= LARGEST_BUCKET).select(
        "bucket", *(F.lit(0).alias(c) for c in ("low", "high", "block")), "rank", "entry", "sketch")
    return (whole.unionByName(split.select(*keys, *columns)).repartition(*keys)
            .sortWithinPartitions(*keys, "rank", "entry").select(*keys, *columns)
            .mapInPandas(centres, "centre long, entry long").union(near).distinct())


def _sets(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """``entry, members``: the whole shingle sets of ``entries(entry, doc_id, text_key)``."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, sizes in shingles(batch["text"].to_pylist(), SHINGLE_WORDS, spaced=True):
                yield pa.RecordBatch.from_arrays(
                    [batch["entry"].slice(first, len(sizes)), _lists(found, sizes)], ["entry", "members"])

    return (docs.withColumn("text_key", F.xxhash64("text")).join(entries, ["doc_id", "text_key"])
            .dropDuplicates(["entry"]).select("entry", "text").mapInArrow(
                shingle, "entry long, members array<long>"))


def _linked(both, one, other):
    """Whether sets of sizes ``one`` and ``other`` that share ``both`` shingles are linked."""
    return 100 * both >= PERCENT * (one + other - both)


def _links_beside_centres(compared: DataFrame) -> DataFrame:
    """``a, b``: links among the neighbours of each centre that it is not itself part of.

    Enough of them to connect all that belong together.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for group in whole_groups(batches, ["centre", "seeker", "offer"]):
                entry, size = group["entry"].to_numpy(), group["size"].to_numpy()
                seeks = group["seeks"].to_numpy()
                left, right = np.flatnonzero(seeks), np.flatnonzero(~seeks)
                if not len(left) or not len(right):
                    continue
                changes = list(group["changes"])
                count = np.array([len(c) for c in changes])
                apart = (count[left][:, None] + count[right][None]
                         - 2 * np.rint(overlaps(changes, left, right)).astype(np.int64))
                one, other = size[left][:, None], size[right][None]
                linked = _linked((one + other - apart) // 2, one, other)
                linked &= entry[left][:, None] != entry[right][None]
                for a, b in spanning_pairs(linked, left, right):
                    yield entry[a], entry[b]
        yield from frames(links(), ["a", "b"])

    open_centres = compared.groupBy("centre").agg(
        F.ceil(F.count_if(~F.col("linked")) / _BLOCK).cast("int").alias("seekers"),
        F.ceil(F.count("*") / _BLOCK).cast("int").alias("offers"), F.count("*").alias("all")
    ).where("seekers > 0 and all > 1").drop("all")
    rows = compared.join(open_centres, "centre").withColumn("mixed", F.xxhash64(F.lit(3), "entry"))

    def own(blocks: str) -> Column:
        return F.pmod("mixed", F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    columns = ["entry", "size", "changes"]
    seeking = rows.where(~F.col("linked")).select(
        "centre", own("seekers").alias("seeker"), every("offers").alias("offer"), *columns,
        F.lit(True).alias("seeks"))
    offering = rows.select("centre", every("seekers").alias("seeker"), own("offers").alias("offer"),
                           *columns, F.lit(False).alias("seeks"))
    keys = ["centre", "seeker", "offer"]
    return (seeking.unionByName(offering).repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Words are what white space separates, A to Z in lower case.  Two texts are linked
    if they share 85 % of their distinct five-word shingles or more; a text of one to
    four words is one shingle.  ``component_id`` is the smallest ``doc_id`` that links
    lead to, ``kept`` whether it is the row's own.  Null and empty texts and those
    without a word have no shingles, no links and stand alone, as do rows whose
    ``doc_id`` is null.  Rows that repeat a ``doc_id`` count as texts of their own.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = materialize(_fingerprints(docs))
    able = F.col("doc_id").isNotNull() & F.col("entry").isNotNull()
    entries = materialize(prints.where(able).groupBy("entry").agg(
        F.min(F.struct("doc_id", "text_key", "bands", "sketch")).alias("first")
    ).select("entry", "first.*"))

    near = materialize(_neighbours(entries))
    used = near.select("entry").union(near.select("centre")).distinct()
    sets = materialize(_sets(docs, entries.select("entry", "doc_id", "text_key").join(used, "entry")))
    centres = sets.select(F.col("entry").alias("centre"), F.col("members").alias("middle"))
    size, middle = F.size("members"), F.size("middle")
    compared = materialize(near.join(sets, "entry").join(centres, "centre").select(
        "centre", "entry", size.alias("size"),
        _linked(F.size(F.array_intersect("members", "middle")), size, middle).alias("linked"),
        F.concat(F.array_except("members", "middle"), F.array_except("middle", "members")).alias("changes")))
    links = compared.where("linked").select(F.col("centre").alias("a"), F.col("entry").alias("b")).union(
        _links_beside_centres(compared))

    groups = connected_components(links).withColumnRenamed("node", "entry")
    named = entries.select("entry", "doc_id").join(groups, "entry", "left").withColumn(
        "component", F.coalesce("component", "entry"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = named.join(smallest, "component").select("entry", "component_id")
    found = prints.where(able).join(known, "entry").select("doc_id", "n", "component_id").union(
        prints.where(~able).select("doc_id", "n", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
