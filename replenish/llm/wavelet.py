"""Token-id files: a corpus as ids, each shard one wavelet matrix in a compressed file.

A wavelet matrix stores a sequence of ids as bit-planes, from the highest bit
to the lowest, each reordered by the bits above it. With running counts of
ones it answers, without unpacking the sequence, which id stands at a
position, how often an id occurs, and where its k-th occurrence is.

``write_shards`` range-sorts the documents by id, encodes them and writes one
Parquet file per shard; there are as many as shuffle partitions. A shard holds segments of about SEGMENT_IDS ids, each
with whole documents; this bounds the memory of a task, whatever a shard's
size. Spark commits the files, so a lost executor only repeats its own tasks.
"""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replenish.llm.common import lookup
from replenish.llm.pretokens import PieceEncoder

SEGMENT_IDS = 4_000_000
BLOCK = 512  # bits between two running counts


class WaveletMatrix:
    """``planes[k]`` holds bit k from the top, packed; ``ones[k]`` the ones before each block."""

    def __init__(self, n: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.n, self.planes, self.ones = n, planes, ones
        self.zeros = [n - int(o[-1]) for o in ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        for k in range(bits - 1, -1, -1):
            bit = ((ids >> k) & 1).astype(bool)
            packed = np.packbits(bit)
            packed = np.pad(packed, (0, -len(packed) % (BLOCK // 8)))
            per_block = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            planes.append(packed)
            ones.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32))
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
        return cls(len(ids), planes, ones)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, len(self.planes)], "<u8").tobytes()
        return head + b"".join(x.astype(x.dtype.newbyteorder("<"), copy=False).tobytes()
                               for x in [*self.planes, *self.ones])

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        n, bits = map(int, np.frombuffer(raw, "<u8", 2))
        blocks = -(-n // BLOCK)
        at = 16 + bits * blocks * (BLOCK // 8)
        planes = np.frombuffer(raw, np.uint8, at - 16, 16).reshape(bits, blocks * (BLOCK // 8))
        ones = np.frombuffer(raw, "<u4", bits * (blocks + 1), at).reshape(bits, blocks + 1)
        return cls(n, list(planes), list(ones))

    def _rank(self, level: int, i: int) -> int:
        """Ones before position i of a plane."""
        block, rest = divmod(i, BLOCK)
        start = block * (BLOCK // 8)
        inside = np.unpackbits(self.planes[level][start:start + (rest + 7) // 8], count=rest)
        return int(self.ones[level][block]) + int(inside.sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of a bit in a plane."""
        ones = self.ones[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        start = block * (BLOCK // 8)
        inside = np.unpackbits(self.planes[level][start:start + BLOCK // 8]) == bit
        return block * BLOCK + int(np.flatnonzero(inside)[k - int(before[block])])

    def access(self, i: int) -> int:
        """The id at position i."""
        out = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1
            before = self._rank(level, i)
            i = self.zeros[level] + before if bit else i - before
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before position ``end`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, end
        for level in range(len(self.planes)):
            a, b = self._rank(level, low), self._rank(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs, before position ``end`` if given."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of an id."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, bit, i - self.zeros[level] if bit else i)
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for k, level in enumerate(range(len(self.planes) - 1, -1, -1)):
            bit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[:self.zeros[level]]
            above[np.flatnonzero(bit)] = out[self.zeros[level]:] | kind(1 << k)
            out = above
        return out


class LibraryEncoder:
    """Ids as the tokenizers library gives them without added special tokens.

    Strings of special tokens inside a text are handled as the library does by
    default; such texts go through it whole, others by their pre-tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.kind = np.uint16 if self.bits <= 16 else np.uint32
        # Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        other = iter(range(0x100, 0x200))
        self.letters = "".join(chr(b if b in plain else next(other)) for b in range(256))
        self.by_piece = PieceEncoder(self._encode_pieces, self.kind, remembered=2_000_000, batch_bytes=8_000_000)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # No UTF-8 text holds the byte FF, so all pieces can be turned into letters at once.
        raw = b"\xff".join([p.encode("utf-8", "replace") for p in pieces])
        words = charmap_decode(raw, "strict", self.letters)[0].split(self.letters[255]) if pieces else []
        ids, lengths, number = array("I"), array("q"), attrgetter("id")
        for found in map(self.tokenizer.model.tokenize, words):
            ids.extend(map(number, found))
            lengths.append(len(found))
        return np.array(ids, self.kind), np.array(lengths, np.int64)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        whole = pc.fill_null(pc.match_substring_regex(texts, "|".join(map(re.escape, self.special)) or "$^"), False)
        i = 0
        for ids, lengths in self.by_piece(pc.if_else(whole, "", texts)):
            for part in np.split(ids, np.cumsum(lengths)[:-1]):
                if whole[i].as_py():
                    part = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, self.kind)
                yield part
                i += 1


SHARD_FIELDS = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("matrix", pa.binary())])


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0,
                 segment_ids: int = SEGMENT_IDS) -> None:
    """Write all texts of ``docs`` (``doc_id``, ``text``) as ids, in ascending ``doc_id`` order, to a new folder.

    ``end_id`` follows each document; a null text has only that id. Null
    ``doc_id`` come first; rows of the same id lie together in order of text.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer))

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, segment = encoder.value, TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            end = np.array([end_id], encode.kind)
            ids = np.concatenate([x for p in parts for x in (p, end)])
            matrix = WaveletMatrix.build(ids, encode.bits).to_bytes()
            row = [shard, segment, len(ids), doc_ids, [len(p) + 1 for p in parts], matrix]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, SHARD_FIELDS)], schema=SHARD_FIELDS)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids) + 1
                if size >= segment_ids:
                    yield packed()
                    doc_ids, parts, size, segment = [], [], 0, segment + 1
        if parts:
            yield packed()

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (chosen.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, "shard int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, matrix binary")
     .write.option("compression", "lz4_raw").parquet(path))


def _segment_starts(stored: DataFrame) -> DataFrame:
    """``segment_start``, the ids of all segments before, per ``shard`` and ``segment``."""
    before = lambda *order: W.orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    sizes = stored.select("shard", "segment", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(  # one row per shard
        "shard", F.coalesce(F.sum("n").over(before("shard")), F.lit(0)).alias("shard_start"))
    return lookup(sizes.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.coalesce(
        F.sum("n_ids").over(before("segment").partitionBy("shard")), F.lit(0))).alias("segment_start")), sizes.count())


def ids_at(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """``position`` and ``id`` at each of the stated positions of the corpus that a folder of shards holds.

    Only the segments with a stated position are read, and none is unpacked.
    Positions beyond the end have no row.
    """
    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix, start, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                m = WaveletMatrix.from_bytes(matrix)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted, pa.int64()), pa.array([m.access(p - start) for p in wanted], pa.int64())],
                    ["position", "id"])

    stored = spark.read.parquet(path)
    stated = F.array(*[F.lit(p).cast("long") for p in positions]) if positions else F.array().cast("array<long>")
    begin, end = F.col("segment_start"), F.col("segment_start") + F.col("n_ids")
    mine = _segment_starts(stored).join(stored.select("shard", "segment", "n_ids"), ["shard", "segment"]).select(
        "shard", "segment", "segment_start", F.filter(stated, lambda p: (p >= begin) & (p < end)).alias("wanted"))
    return (stored.join(mine.filter(F.size("wanted") > 0), ["shard", "segment"])
            .select("matrix", "segment_start", "wanted").mapInArrow(look_up, "position long, id long"))


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where an id occurs in the corpus: ``shard``, ``segment``, ``n`` and ``positions``, for each segment that has it.

    Found by rank and select in the stored matrices, without unpacking them;
    the sum of ``n`` is the id's count.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, segment, start, matrix in zip(*(c.to_pylist() for c in batch.columns)):
                m = WaveletMatrix.from_bytes(matrix)
                if n := m.count(token):
                    row = [shard, segment, n, [start + m.locate(token, k) for k in range(n)]]
                    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(row, kinds)], ["shard", "segment", "n", "positions"])

    stored = spark.read.parquet(path)
    return stored.join(_segment_starts(stored), ["shard", "segment"]).select(
        "shard", "segment", "segment_start", "matrix").mapInArrow(
        find, "shard int, segment int, n long, positions array<long>")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of shards: ``doc_id``, ``start``, ``n_ids`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers, the end id included.
    """
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, doc_ids, lengths, matrix = (c[row] for c in batch.columns)
                ids = WaveletMatrix.from_bytes(matrix.as_py()).ids().astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                offsets = pa.array(np.concatenate([[0], ends * 4]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, shard.as_py()), pa.int32()), pa.array(np.full(n, segment.as_py()), pa.int32()),
                    doc_ids.values, pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), n, [None, offsets.buffers()[1], pa.py_buffer(ids.tobytes())]),
                ], ["shard", "segment", "doc_id", "inside", "n_ids", "ids"])

    stored = spark.read.parquet(path)
    segments = _segment_starts(stored)
    documents = stored.select("shard", "segment", "doc_ids", "lengths", "matrix").mapInArrow(
        unpack, "shard int, segment int, doc_id long, inside long, n_ids long, ids binary")
    return documents.join(segments, ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("inside")).alias("start"), "n_ids", "ids")
