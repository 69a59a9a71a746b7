"""Exact cosine pairs of titles, scored block against block.

Titles are dealt into blocks by id.  A task holds one block of rows and meets the columns
one part after the other, each through an index of its terms.  What a task holds depends
on the sizes of blocks and parts alone, not on how common a term is or how many titles
share a text.  Only the pairs that are asked for leave a task: scored pairs are never
shuffled to be summed, and where each title's best k are wanted, no more than k are returned.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.config import DEFAULT_CONFIG, BuildConfig
from affinity.functions.scores import COMPARE_DECIMALS
from affinity.operators.similarity import cosine_similarity_join
from affinity.operators.vectorize import Vectors
from affinity.session import materialize

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a task, and the titles and terms of the columns that it meets at a time.
ROWS, COLUMNS, COLUMN_TERMS = 32_768, 131_072, 2_000_000
# The same where every pair is returned, and the pairs that a task gathers before handing them on.
ALL_ROWS, ALL_COLUMNS, PAIRS = 32_768, 131_072, 1_000_000
# Fewer titles are dealt into this many blocks, of so many rows at least, to keep all cores busy.
BLOCKS, SOME_ROWS = 32, 512
SCALE = 10.0 ** COMPARE_DECIMALS
PAIR_SCHEMA = "movie1_id long, movie2_id long, similarity_score double"


def title_vectors(weights: DataFrame, members: DataFrame) -> DataFrame:
    """``tmdb_id, vector``: the terms (as 64-bit hashes) and weights of each title's documents.

    Where ``weights`` marks some terms in a column ``main``, only titles with documents that
    share a main term are partners.
    """
    term = F.struct(F.xxhash64("term").alias("term"), "weight",
                    *[c for c in weights.columns if c == "main"])
    documents = weights.groupBy("doc").agg(F.collect_list(term).alias("vector"))
    return documents.join(members, "doc").select("tmdb_id", "vector")


@dataclass(frozen=True)
class Documents:
    """Titles' documents, with all terms and weights one after the other."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @staticmethod
    def read(table: pa.Table) -> tuple[Documents, Documents | None]:
        """The documents, and if main terms are marked, the documents with these alone."""
        vectors = pa.concat_arrays(table["terms"].chunks)
        flat = vectors.flatten()
        whole = Documents(table["title"].to_numpy(), vectors.value_lengths().to_numpy(),
                          flat.field("term").to_numpy(), flat.field("weight").to_numpy())
        if flat.type.get_field_index("main") < 0:
            return whole, None
        main = flat.field("main").to_numpy(zero_copy_only=False)
        owners = np.repeat(np.arange(len(whole.ids)), whole.lengths)[main]
        return whole, Documents(whole.ids, np.bincount(owners, minlength=len(whole.ids)),
                                whole.terms[main], whole.weights[main])

    def by_title(self) -> tuple[np.ndarray, list[list[tuple[np.ndarray, np.ndarray]]]]:
        """The distinct titles, and the terms and weights of each one's documents; ``ids`` ascend."""
        titles, starts = np.unique(self.ids, return_index=True)
        ends = np.cumsum(self.lengths)
        spans = [slice(a, b) for a, b in zip((ends - self.lengths).tolist(), ends.tolist())]
        bounds = np.append(starts, len(self.ids)).tolist()
        return titles, [[(self.terms[d], self.weights[d]) for d in spans[a:b]]
                        for a, b in zip(bounds, bounds[1:])]


class TermIndex:
    """The columns of a block, by term; ``ids`` ascend."""

    def __init__(self, documents: Documents):
        ids, lengths = documents.ids, documents.lengths
        terms, weights = documents.terms, documents.weights
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        by_term = np.argsort(terms, kind="stable")
        self.terms, starts = np.unique(terms[by_term], return_index=True)
        self.bounds = np.append(starts, len(terms)).tolist()
        self.columns = np.repeat(place, lengths)[by_term]
        self.weights = weights[by_term]
        # A title with several documents counts by its best one, at its first column.
        self.repeated = np.flatnonzero(self.ids[1:] == self.ids[:-1]) + 1
        self.first = np.searchsorted(self.ids, self.ids[self.repeated])

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The cosine of one document with every column."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        spans = [(self.bounds[t], self.bounds[t + 1], w)
                 for t, w in zip(at[known].tolist(), weights[known].tolist())]
        if not spans:
            return np.zeros(len(self.ids))
        dots = np.bincount(np.concatenate([self.columns[a:b] for a, b, _ in spans]),
                           np.concatenate([self.weights[a:b] * w for a, b, w in spans]),
                           len(self.ids))
        if len(self.repeated):
            np.maximum.at(dots, self.first, dots[self.repeated])
            dots[self.repeated] = 0.0
        return dots

    def best_scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The best cosine of a title's documents with every column."""
        return reduce(np.maximum, (self.scores(*d) for d in documents))


def _best(scores: np.ndarray, k: int | None, min_score: float | None) -> np.ndarray:
    """Places of the scores to keep, ascending; equal scores go to the smaller place."""
    found = np.flatnonzero(scores > (0.0 if min_score is None else min_score - 1e-6))
    level = np.rint(scores[found] * SCALE)
    if min_score is not None:
        enough = level / SCALE >= min_score
        found, level = found[enough], level[enough]
    if k is None or len(found) <= k:
        return found
    last = np.partition(level, len(level) - k)[len(level) - k]
    keep = level > last
    keep[np.flatnonzero(level == last)[:k - np.count_nonzero(keep)]] = True
    return found[keep]


def _columns(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Batches sorted by title as tables of bounded size; a title's documents stay together."""
    held = pa.table({"title": pa.array([], pa.int64())})
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held.num_rows else table
        if held.num_rows >= most or pc.sum(pc.list_value_length(held["terms"])).as_py() >= COLUMN_TERMS:
            ids = held["title"].to_numpy()
            last = int(np.searchsorted(ids, ids[-1]))
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
    if held.num_rows:
        yield held


class _Rows:
    """The titles of a block, each with its documents and the best partners met so far."""

    def __init__(self, batches: list[pa.RecordBatch]):
        whole, main = Documents.read(pa.Table.from_batches(batches))
        self.titles, self.documents = whole.by_title()
        self.main = main and main.by_title()[1]
        self.best: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(self.titles)

    def scores(self, index: TermIndex, main: TermIndex | None,
               upward: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Each title's place and its cosine with every column, 0 where none is asked for."""
        own = np.searchsorted(index.ids, self.titles)
        after = np.searchsorted(index.ids, self.titles, "right")
        for i, documents in enumerate(self.documents):
            if upward and after[i] == len(index.ids):
                continue
            dots = index.best_scores(documents)
            if main:
                dots[main.best_scores(self.main[i]) <= 0.0] = 0.0
            dots[0 if upward else own[i]:after[i]] = 0.0
            yield i, dots

    def improve(self, i: int, index: TermIndex, dots: np.ndarray, k: int,
                min_score: float | None) -> None:
        """Keep the k best of a title's partners so far and these columns, whose ids are larger."""
        met = self.best[i]
        if met is not None and len(met[0]) == k:
            least = np.rint(met[1].min() * SCALE) / SCALE
            min_score = least if least > 1e-6 else min_score
        found = _best(dots, k, min_score)
        if len(found):
            ids, scores = index.ids[found], dots[found]
            if met is not None:
                ids, scores = np.append(met[0], ids), np.append(met[1], scores)
                kept = _best(scores, k, None)
                ids, scores = ids[kept], scores[kept]
            self.best[i] = ids, scores


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(ids) for _, ids, _ in found]
    return pa.record_batch({
        "movie1_id": np.repeat(np.array([title for title, _, _ in found], np.int64), sizes),
        "movie2_id": np.concatenate([ids for _, ids, _ in found]),
        "similarity_score": np.minimum(np.concatenate([scores for _, _, scores in found]), 1.0)})


def _in_batches(found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for one in found:
        held.append(one)
        size += len(one[1])
        if size >= PAIRS:
            yield _pairs(held)
            held, size = [], 0
    if held:
        yield _pairs(held)


def _score_block(k: int | None, min_score: float | None, upward: bool, count: bool) -> Callable:
    most = ALL_COLUMNS if k is None and not count else COLUMNS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[pa.RecordBatch] = []

        def columns() -> Iterator[pa.RecordBatch]:
            # The block's rows come first.
            for batch in batches:
                rows = len(batch) - np.count_nonzero(batch["side"])
                if rows:
                    own.append(batch.slice(0, rows))
                if rows < len(batch):
                    yield batch.slice(rows)

        def found() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            block, total = None, 0
            for table in _columns(columns(), most):
                if not own:
                    continue
                block = block or _Rows(own)
                whole, some = Documents.read(table)
                index = TermIndex(whole)
                for i, dots in block.scores(index, some and TermIndex(some), upward):
                    if k is not None:
                        block.improve(i, index, dots, k, min_score)
                        continue
                    at = _best(dots, None, min_score)
                    total += len(at)
                    if len(at) and not count:
                        yield block.titles[i], index.ids[at], dots[at]
            if count:
                yield 0, np.array([total]), np.zeros(1)
            elif block and k is not None:
                yield from ((title, *best) for title, best in zip(block.titles, block.best) if best)
        yield from _in_batches(found())
    return score


def _block(ids: Column, bounds: list[float]) -> Column:
    """How many of ``bounds`` lie below an id."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < ids))


def _bounds(df: DataFrame, blocks: int) -> list[float]:
    """Ids that part the rows into so many blocks of about equal size."""
    return df.approxQuantile("tmdb_id", [i / blocks for i in range(1, blocks)],
                             0.1 / blocks) if blocks > 1 else []


def _score(rows: DataFrame, columns: DataFrame, k: int | None, min_score: float | None,
           upward: bool, count: bool = False) -> DataFrame:
    n = rows.count()
    size = ALL_ROWS if k is None and not count else ROWS
    bounds = _bounds(rows, max(1, -(-n // size), min(BLOCKS, n // SOME_ROWS)))
    block = _block(F.col("tmdb_id"), bounds)
    # Only larger ids are partners upwards, so about half of the blocks meet a column.
    met = F.sequence(F.lit(0), block if upward else F.lit(len(bounds)))

    def dealt(df: DataFrame, to: Column, side: int) -> DataFrame:
        return df.select(to.alias("block"), F.lit(side).alias("side"),
                         F.col("tmdb_id").alias("title"), F.col("vector").alias("terms"))
    return (dealt(rows, block, 0).unionByName(dealt(columns, F.explode(met), 1))
            .repartitionById(len(bounds) + 1, "block").sortWithinPartitions("side", "title")
            .mapInArrow(_score_block(k, min_score, upward, count), PAIR_SCHEMA))


def larger_partners(rows: DataFrame, columns: DataFrame, k: int | None,
                    min_score: float | None) -> DataFrame:
    """Pairs of a title of ``rows`` and one of ``columns`` with a larger id, each pair once.

    Both inputs are :func:`title_vectors`, computed once by the caller.  With ``k``, at
    least the k best partners of each title are among the pairs; without, all are there.
    ``min_score`` keeps scores at or above it, None every positive one.
    """
    return _score(rows, columns, k, min_score, upward=True)


def all_partners(vectors: DataFrame, k: int) -> DataFrame:
    """Like :func:`larger_partners` of one table with itself, with partners of any id."""
    return _score(vectors, vectors, k, None, upward=False)


def is_small(vectors: Vectors, config: BuildConfig = DEFAULT_CONFIG) -> bool:
    """Whether all pairs of titles are few enough to be joined by their terms."""
    return vectors.members.count() ** 2 <= config.direct_expansion_rows


def cosine_pairs(vectors: Vectors, min_score: float | None, k: int | None = None,
                 config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs movie1_id < movie2_id with their unrounded score, each pair once.

    With ``k``, pairs that are not among the k best of their smaller id may be missing.
    """
    if is_small(vectors, config):
        return cosine_similarity_join(vectors, min_score, config.block_rows)
    titles = materialize(title_vectors(vectors.weights, vectors.members))
    return larger_partners(titles, titles, k, min_score)


def pair_count(vectors: Vectors, min_score: float | None) -> int:
    """How many pairs :func:`cosine_pairs` gives; none of them leaves its task."""
    titles = materialize(title_vectors(vectors.weights, vectors.members))
    counts = _score(titles, titles, None, min_score, upward=True, count=True)
    return counts.agg(F.coalesce(F.sum("movie2_id"), F.lit(0))).first()[0]
