"""Approximate nearest neighbours with an index of pivot permutations.

Every vector is described by the order in which it sees a fixed set of pivots.
Near vectors see them in nearly the same order.  The index is split into shards.
Each shard posts its vectors in the files of their nearest pivots; a query opens
the files of its own nearest pivots, ranks what it finds by the footrule distance
between the orders, and measures the best part exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize

PIVOTS = 128
#: Files that a vector is posted in, and that a query opens.
POSTED, OPENED = 16, 16
#: Share of a shard that is measured exactly, by footrule.
MEASURED_SHARE = 0.08
_LEAST_MEASURED = 200
_SHARD_ROWS = 8192


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that have a direction.

    Left out are null and all-zero vectors, those holding a null or a value that is
    not finite, those without ``vec_id``, and those of another length than most.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0)")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order, nearest first."""
    distance = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    places = np.empty(distance.shape, np.int16)
    np.put_along_axis(places, np.argsort(distance, axis=1, kind="stable"),
                      np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return places


class _Shard:
    """The distinct vectors of one shard, the ids of each, and their inverted pivot files."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        copies: dict[bytes, list[int]] = {}
        for row in np.argsort(ids, kind="stable"):
            copies.setdefault((vectors[row] + 0.0).tobytes(), []).append(row)  # -0.0 equals 0.0
        self.rows = len(ids)
        self.ids = [ids[rows] for rows in copies.values()]
        self.vectors = vectors[[rows[0] for rows in copies.values()]]
        self.places = _orders(self.vectors, pivots)
        self.files = [np.flatnonzero(self.places[:, p] < POSTED) for p in range(len(pivots))]

    def nearest(self, query: int, vector: np.ndarray, places: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        opened = np.flatnonzero(places < OPENED)
        found = np.unique(np.concatenate([self.files[p] for p in opened]))
        # One more than asked for, here and below, as the query may find itself.
        keep = max(_LEAST_MEASURED, k, int(MEASURED_SHARE * self.rows)) + 1
        if len(found) < min(keep, len(self.vectors)):  # too few files in common
            found = np.arange(len(self.vectors))
        if len(found) > keep:
            footrule = np.abs(self.places[found] - places).sum(axis=1, dtype=np.int64)
            # Vectors stand in the order of their smallest ids, which decide between equal footrules.
            found = np.sort(found[np.argpartition(footrule * len(self.vectors) + found, keep - 1)[:keep]])
        distance = np.sqrt(((self.vectors[found] - vector) ** 2).sum(axis=1))
        best = np.argsort(distance, kind="stable")[:k + 1]
        copies = [self.ids[v][:k + 1] for v in found[best]]
        ids, distance = np.concatenate(copies), np.repeat(distance[best], [len(c) for c in copies])
        order = np.lexsort((ids, distance))
        order = order[ids[order] != query][:k]
        return ids[order], distance[order]


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest rows of ``table`` to each query.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the exact Euclidean
    distance; equal distances go to the smaller ``vec_id``.  A query never finds
    rows with its own ``vec_id``.  Repeated rows count once.  Unusable vectors (see
    :func:`usable_vectors`) neither search nor are found; with fewer than ``k``
    others, all are returned.
    """
    vectors = materialize(usable_vectors(table).dropDuplicates(["vec_id"]))
    total = vectors.count()
    # Copies of one vector would make equal pivots, which tell nothing apart.
    draw = F.xxhash64(F.lit(3), "vec_id")
    drawn = [r["draw"] for r in vectors.groupBy(F.xxhash64("vector")).agg(
        F.min(draw).alias("draw")).orderBy("draw").limit(PIVOTS).collect()]
    pivots = np.array([r["vector"] for r in vectors.where(draw.isin(drawn)).orderBy(draw).collect()])
    shards = total // _SHARD_ROWS + 1
    index = vectors.select(
        F.pmod(F.xxhash64(F.lit(4), "vec_id"), F.lit(shards)).cast("int").alias("shard"),
        F.lit(0).alias("kind"), "vec_id", "vector")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.lit(1).alias("kind"), "vec_id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[pd.DataFrame]] = {}
        shard = at = None
        for batch in batches:
            for (number, kind), rows in batch.groupby(["shard", "kind"]):
                if kind == 0:
                    held.setdefault(number, []).append(rows)
                    continue
                if number != at:
                    own = held.pop(number, [])
                    held.clear()
                    at, shard = number, None
                    if own:
                        own = pd.concat(own)
                        shard = _Shard(own["vec_id"].to_numpy(), np.stack(own["vector"]), pivots)
                if shard is None or len(shard.vectors[0]) != len(rows["vector"].iloc[0]):
                    continue
                values = np.stack(rows["vector"])
                for query, vector, places in zip(rows["vec_id"], values, _orders(values, pivots)):
                    ids, distance = shard.nearest(query, vector, places, k)
                    yield pd.DataFrame({"query_id": query, "vec_id": ids, "score": distance})

    found = index.union(asked).repartition(shards, "shard").sortWithinPartitions(
        "shard", "kind", "vec_id").mapInPandas(search, "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
