"""Pack tokenised documents into as few training sequences as possible.

Every partition packs its own pieces best-fit first.  Sequences that came out
nearly full are done; the underfull ones meet those of other partitions in a tree
of rounds, where each is one item to be packed again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.byte_bpe import SPLIT_PATTERN
from affinity.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SEPARATOR = 2
#: Sequences with fewer free places than this are not looked at again.
NEARLY_FULL = 8
_FAN_IN = 16
#: tiktoken's pattern matcher gives up on a run of white space of about a million characters.
_SPACE_RUN = 500_000
_encoders: dict[str, Callable[[str], bytes]] = {}


def _worker_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Text to little-endian 32-bit ids; one encoder per worker process, kept between tasks.

    tiktoken encodes with the vocabulary of the tokenizer file, several times faster
    than the tokenizers library and to the same ids.  Special tokens' strings in a text
    are ordinary text.
    """
    if tokenizer not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer)
        library.encode_special_tokens = True
        special = {t.content for t in library.get_added_tokens_decoder().values()}
        fast = tiktoken.Encoding(
            "packing", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={token_bytes(token): rank for token, rank
                             in library.get_vocab().items() if token not in special})
        space_run = re.compile(rf"\s{{{_SPACE_RUN}}}")

        def encode(text: str) -> bytes:
            if len(text) >= _SPACE_RUN and space_run.search(text):
                ids = library.encode(text, add_special_tokens=False).ids
                return np.array(ids, "<u4").tobytes()
            return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

        _encoders.clear()
        _encoders[tokenizer] = encode
    return _encoders[tokenizer]


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level tokenizer files write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_BYTE_OF = _byte_characters()


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level tokenizer file stands for."""
    return bytes(map(_BYTE_OF.__getitem__, token))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, tokens`` for every row of ``docs(doc_id, text)``.

    ``tokens`` holds the ids of the whole text and a separator, as little-endian
    32-bit numbers.  A null text counts as empty: it is a separator alone.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = SEPARATOR.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _worker_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                tokens = [ids_of(t.as_py() or "") + end for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, tokens binary")


def cut_pieces(tokenized: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, tokens``: documents over ``size`` tokens are cut.

    All pieces of such a document are full but the first.
    """
    n = (F.octet_length("tokens") / 4).cast("long")
    first = (n - 1) % size + 1
    pieces = tokenized.select("doc_id", "tokens", n.alias("_n"), first.alias("_first")).select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / size).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(
        F.col("_first") + (F.col("piece") - 1) * size).cast("long")
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(size)).cast("long")
    return pieces.withColumns({"start": start, "length": length}).select(
        "doc_id", "piece", "start", "length",
        F.substring("tokens", (F.col("start") * 4 + 1).cast("int"),
                    (F.col("length") * 4).cast("int")).alias("tokens"))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, each into the fullest bin that takes it."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by free places
    sizes = 0  # bit r is set while a bin with r free places is open
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = sizes >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                sizes ^= 1 << free
        else:
            free, chosen, count = size, count, count + 1
        bins[item], offsets[item] = chosen, size - free
        if free > need:
            open_bins[free - need].append(chosen)
            sizes |= 1 << (free - need)
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, by their column ``length`` (1 to ``size``).

    Each sequence is filled from offset 0 without gaps.  A partition's lengths are
    held by its task.  After the first round, a partition has at most one sequence
    that is half empty or emptier, and only those can still move into others; so no
    more sequences than partitions of each kind are handed on.
    """
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    names = [f.name for f in fields]

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        held = [b for b in batches if len(b)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            bins, offsets = best_fit(rows["length"].to_numpy(), size)
            yield rows.assign(sequence_id=bins + (part << 32), offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    placed = materialize(pieces.select(*names).mapInPandas(
        pack_partition, f"{schema}, sequence_id long, offset long"))
    moves = _merge_underfull(placed, size)
    return placed.join(moves, "sequence_id", "left").select(
        *names, F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def _merge_underfull(placed: DataFrame, size: int) -> DataFrame:
    """``sequence_id, target, shift`` of the sequences that move into others."""
    def merge(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in groups if len(b)]
        if not held:
            return
        for _, rows in pd.concat(held).groupby("part"):
            rows = rows.sort_values("sequence_id", ignore_index=True)
            bins, offsets = best_fit(rows["fill"].to_numpy(), size)
            hosts = pd.Series(rows["sequence_id"].to_numpy()[offsets == 0], bins[offsets == 0])
            yield pd.DataFrame({"sequence_id": rows["sequence_id"], "part": rows["part"],
                                "fill": rows["fill"], "target": hosts.loc[bins].to_numpy(),
                                "shift": offsets})

    fills = materialize(placed.groupBy("sequence_id").agg(F.sum("length").alias("fill")).where(
        F.col("fill") <= size - NEARLY_FULL).withColumn(
            "part", F.shiftright("sequence_id", 32)))
    parts = fills.select(F.count_distinct("part")).first()[0]
    order = F.row_number().over(Window.partitionBy("part").orderBy("fill", "sequence_id"))
    moves = None
    while parts > 1:
        emptiest = fills.withColumn("_rank", order).where(
            F.col("_rank") <= parts + 1).drop("_rank")
        parts = -(-parts // _FAN_IN)
        merged = materialize(
            emptiest.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts)))
            .repartition(min(parts, 200), "part")
            .mapInPandas(merge, "sequence_id long, part long, fill long, target long, shift long"))
        new = merged.where("shift > 0").select("sequence_id", "target", "shift")
        moves = new if moves is None else _follow(moves, new)
        fills = materialize(merged.groupBy(F.col("target").alias("sequence_id"), "part").agg(
            F.sum("fill").alias("fill")).where(F.col("fill") <= size - NEARLY_FULL))
    return moves if moves is not None else placed.sparkSession.createDataFrame(
        [], "sequence_id long, target long, shift long")


def _follow(moves: DataFrame, new: DataFrame) -> DataFrame:
    """Earlier moves carried on where their target moved as well, and the new ones."""
    later = new.select(F.col("sequence_id").alias("target"), F.col("target").alias("_target"),
                       F.col("shift").alias("_shift"))
    return moves.join(later, "target", "left").select(
        "sequence_id", F.coalesce("_target", "target").alias("target"),
        (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift")).union(new)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document in training sequences of at most 1024 tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  The checksum of a piece's ids lets a writer prove that it copied
    them right.  Null and empty texts are a separator alone.  Repeated rows are
    packed one by one; other columns are ignored.
    """
    pieces = cut_pieces(tokenize(docs, tokenizer_dir))
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
