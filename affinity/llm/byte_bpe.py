"""Byte-level BPE encoding and decoding with a trie of all tokens.

Bytes are mapped to Latin-1 characters, so that a character trie holds every
token.  The encoder takes the longest token at each position and steps back to a shorter one when two neighbours could not have come
out of the merges side by side.  That gives exactly the result of merging by
rank, in linear time even for a piece of millions of characters.
"""

from __future__ import annotations

import base64
import gc
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.unit_cache import UnitCache

#: Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"


class BytePairEncoder:
    """Encodes texts by a rank file: one line per token, base64 bytes and rank."""

    def __init__(self, rank_file: bytes, memo_limit: int = 1_000_000):
        rows = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        top = max(ranks.values()) + 1
        self.tokens: list[bytes] = [b""] * top
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._whole = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._size = [len(t) for t in self.tokens]
        self._trie = ahocorasick.Automaton()
        # A node's branches are searched in the order they were added: frequent merges first.
        for text, rank in sorted(self._whole.items(), key=lambda x: (len(x[0]) == 1, x[1])):
            self._trie.add_word(text, rank)
        self._reach = max(map(len, self._whole))
        self._shorter = [-1] * top
        self._halves = [(r, r) for r in range(top)]
        self._merged: dict[tuple[int, int], int] = {}
        self._memo: dict[int, bool] = {}
        self._memo_limit = memo_limit
        for rank in sorted(ranks.values()):
            self._add_merge(rank, ranks)
        self._memo.clear()
        self._pieces = regex.compile(SPLIT_PATTERN)

    def _add_merge(self, rank: int, ranks: dict[bytes, int]) -> None:
        token = self.tokens[rank]
        cuts = [(ranks.get(token[:i], top := len(self.tokens)), ranks.get(token[i:], top))
                for i in range(len(token) - 1, 0, -1)]
        self._shorter[rank] = next((a for a, _ in cuts if a < len(self.tokens)), -1)
        for a, b in cuts:
            if max(a, b) < rank and self._stay_apart(a, b):
                self._halves[rank] = (a, b)
                self._merged[a, b] = rank
                return

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether the merges leave token a followed by token b as they are.

        Goes back through the merges that built both, latest first, and looks for
        an earlier merge that would have joined the parts that touch.
        """
        limit = len(self.tokens)
        while True:
            if self._merged.get((a, b), limit) < limit:
                return False
            inner_a, inner_b = self._halves[a][1], self._halves[b][0]
            if inner_a == a and inner_b == b:
                return True
            if inner_b == b or (a > b and inner_a != a):
                limit, a = a, inner_a
            else:
                limit, b = b + 1, inner_b

    def _compatible(self, a: int, b: int) -> bool:
        if len(self._memo) >= self._memo_limit:
            self._memo.clear()
        known = self._memo[a << 32 | b] = self._stay_apart(a, b)
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 characters for its bytes."""
        if (whole := self._whole.get(piece)) is not None:
            return [whole]
        size, shorter, memo, whole_token = self._size, self._shorter, self._memo, self._whole.get
        reach, path_length, n = self._reach, self._trie.longest_prefix, len(piece)
        usable = bytearray(b"\1") * (n + 1)
        ids: list[int] = []
        at, token, last = 0, None, -1
        while at < n:
            if token is None:  # the longest token that starts here
                ahead = piece[at:at + reach]
                length = path_length(ahead)
                while (token := whole_token(ahead[:length])) is None:
                    length -= 1
            end = at + size[token]
            if usable[end] and (last < 0 or (fits := memo.get(last << 32 | token))
                                or (fits is None and self._compatible(last, token))):
                ids.append(token)
                at, last, token = end, token, None
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                usable[at] = 0
                token = ids.pop()
                at -= size[token]
                last = ids[-1] if ids else -1
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens' strings are ordinary text."""
        ids: list[int] = []
        for piece in self._pieces.findall(text):
            ids += self.encode_piece(piece.encode().decode("latin-1"))
        return ids


def read_rank_file(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


_encoders: dict[bytes, tuple[BytePairEncoder, UnitCache, pa.Array]] = {}


def _worker_encoder(rank_file: bytes) -> tuple[BytePairEncoder, UnitCache, pa.Array]:
    """One encoder per worker process, kept between tasks."""
    if rank_file not in _encoders:
        encoder = BytePairEncoder(rank_file)
        cache = UnitCache(lambda units: map(encoder.encode, units))
        _encoders.clear()
        _encoders[rank_file] = encoder, cache, pa.array(encoder.tokens, pa.large_binary())
        gc.freeze()  # the tables stay: spare the collector from walking them
    return _encoders[rank_file]


def _offsets(lengths: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def encode_documents(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs(doc_id, text)``.

    The whole text is encoded; a null text counts as empty and has no ids.  Rows
    with repeated or null ``doc_id`` are kept as they are; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_rank_file())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache, _ = _worker_encoder(shared.value)
        for batch in batches:
            for part in _slices(batch, 1):
                data = [cache.ids(t.as_py() or "") for t in part.column(1)]
                flat = pa.Array.from_buffers(
                    pa.int32(), sum(map(len, data)) // 4, [None, pa.py_buffer(b"".join(data))])
                ids = pa.ListArray.from_arrays(
                    pa.array(_offsets([len(d) // 4 for d in data]), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded`` (binary): the bytes that ``ids`` stand for.

    Null ids count as empty.  An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks or read_rank_file())
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, tokens = _worker_encoder(shared.value)
        for batch in batches:
            for part in _slices(batch, at):
                ids = part.column(at)
                taken = tokens.take(ids.flatten())
                ends = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
                lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                cuts = ends[_offsets(lengths)]
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(ids),
                    [None, pa.py_buffer(cuts.astype(np.int32).tobytes()), taken.buffers()[2]])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, decoded], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in encoded.schema.fields if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(decode, f"{fields}, decoded binary")


def _slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Zero-copy parts of a batch whose ``column`` holds about ``limit`` bytes or one row."""
    rows = max(1, int(limit * batch.num_rows // max(1, batch.column(column).nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
