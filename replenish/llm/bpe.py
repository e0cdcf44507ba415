"""Byte-level BPE encoding and decoding with a two-tier lookup.

First tier: a minimal perfect hash over the vocabulary resolves a pre-token
that is a token as a whole, which most are. Second tier: other pre-tokens
start as a linked list of bytes, and a heap gives the pair with the lowest
rank to merge next, in n log n steps for a piece of n bytes.

``encode`` and ``decode`` are column expressions; the texts stay where Spark
has them and each task reads them in small batches.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.pretokens import PATTERN, PieceEncoder


class MinimalPerfectHash:
    """Numbers n distinct byte strings from 0 to n-1 without storing the strings.

    Keys fall into buckets by their hash; each bucket gets the first
    displacement that sends all its keys to free numbers. A string that isn't a
    key also gets a number, so the caller compares the key found there.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashes = self.hashes(keys)
        if len(np.unique(hashes)) < self.n:
            raise ValueError("the keys must differ")
        self.shift = np.zeros(max(1, self.n // 3), np.uint64)
        buckets = hashes % np.uint64(len(self.shift))
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(np.diff(buckets[order], prepend=np.uint64(len(self.shift))))
        groups = sorted(np.split(hashes[order], starts[1:]), key=len, reverse=True) if self.n else []
        free = np.ones(self.n, bool)
        tries = np.arange(1, 257, dtype=np.uint64)
        for g in groups:
            first = 0
            while True:  # many displacements at a time
                at = self._slots(g[None, :], tries[:, None] + np.uint64(first))
                fits = free[at].all(axis=1)
                if len(g) > 1:
                    s = np.sort(at, axis=1)
                    fits &= (s[:, 1:] != s[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(fits.argmax())
                    free[at[k]] = False
                    self.shift[int(g[0]) % len(self.shift)] = first + k + 1
                    break
                first += len(tries)

    @staticmethod
    def hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _slots(self, h: np.ndarray, shift: np.ndarray) -> np.ndarray:
        x = (h ^ (shift * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(max(1, self.n))).astype(np.int64)

    def __call__(self, keys: list[bytes]) -> np.ndarray:
        h = self.hashes(keys)
        return self._slots(h, self.shift[(h % np.uint64(len(self.shift))).astype(np.int64)])


class ByteBPE:
    """A byte-level vocabulary: token bytes by rank, which is also the token's id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.number = MinimalPerfectHash(list(ranks))
        self.keys: list[bytes] = [b""] * len(ranks)
        for slot, key in zip(self.number(list(ranks)), ranks):
            self.keys[slot] = key
        self.tokens = {i: t for t, i in ranks.items()}
        self.encode_texts = PieceEncoder(self._encode_pieces, np.int32, pattern)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [p.encode("utf-8", "replace") for p in pieces]
        out = []
        for piece, slot in zip(raw, self.number(raw).tolist() if self.keys else ()):
            key = self.keys[slot]
            out.append((self.ranks[key],) if key == piece else self.merge(piece))
        return np.fromiter(chain.from_iterable(out), np.int32), np.fromiter(map(len, out), np.int64)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a piece that is no token: merge the lowest-ranked pair, leftmost first, until none is left."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, n))  # where the part before starts
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def codec(spark: SparkSession, path: str, pattern: str = PATTERN):
    """Two functions of a column: text to ids (array of int), and ids to bytes.

    ``path`` is read on the driver only; a vocabulary has a fixed size and is
    sent to each executor once. A null text encodes to no ids.
    """
    vocabulary = spark.sparkContext.broadcast(ByteBPE(read_ranks(path), pattern))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        done = list(vocabulary.value.encode_texts(texts))
        if not done:
            return pa.array([], pa.list_(pa.int32()))
        ids, lengths = (np.concatenate(x) for x in zip(*done))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        token = vocabulary.value.tokens.__getitem__
        return pd.Series([b"".join(map(token, x.tolist())) for x in ids], dtype=object)

    return encode, decode


def round_trips(docs: DataFrame, path: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (bytes) of every row of ``docs`` (``doc_id``, ``text``).

    Encodes and decodes in the same task, a few megabytes of text at a time.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ByteBPE(read_ranks(path), pattern))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.tokens.__getitem__
        for batch in batches:
            done = 0
            for ids, lengths in vocabulary.value.encode_texts(batch.column(1)):
                ends = np.cumsum(lengths)
                decoded = [b"".join(map(token, x.tolist())) for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[done:done + len(lengths)],
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids)),
                    pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
                done += len(lengths)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, ids array<int>, decoded binary")
