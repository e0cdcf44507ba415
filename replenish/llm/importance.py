"""Importance resampling: draw the documents that most resemble a target corpus.

Every run of one to three words is a feature, and features are counted in
buckets by checksum, over all documents and over the target texts. A bucket
that is more frequent in the target has a gain, and a document's weight is the
sum of its features' gains. Random noise with a Gumbel distribution is added to
the weights: the highest sums are then a draw without replacement, in which a
document's chance follows its weight.

A text is scanned once for all its features. The scan stores the checksum of
the text up to the end of each word, and the checksum of any run of words
follows from two of these: bytes before the run act on a CRC as if zeros had
been appended to them, which is a linear map over GF(2), so they cancel out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.common import checkpoint
from replenish.operators.ranking import global_row_number

BUCKETS = 10_000
LONGEST_RUN = 3
#: Gains and noise are whole thousandths.
UNIT = 1000

#: Bytes of ASCII digits and letters (in lower case) and of all other characters beyond ASCII; the rest is space.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                   for b in range(256))
#: Bytes of text that are scanned together; a text is only cut between words.
SLICE = 4_000_000
#: Lengths that one level of the shift tables covers; longer ones take a level for each digit to this base.
SPAN = 64


def _shift(tables: np.ndarray, length: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """Apply the map for each ``length`` (below SPAN), stored by byte of the checksum, and add up the four results."""
    flat, at = tables.reshape(-1), np.asarray(length, np.intp) * 1024
    return (flat[at + (crc & 255)] ^ flat[at + 256 + (crc >> 8 & 255)]
            ^ flat[at + 512 + (crc >> 16 & 255)] ^ flat[at + 768 + (crc >> 24)])


@cache
def _shift_tables(level: int) -> np.ndarray:
    """For 0 to SPAN - 1 times SPAN ** level zero bytes: what each byte of a checksum becomes."""
    maps = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)]
    if level:
        lower = _shift_tables(level - 1)
        once = lambda crc: _shift(lower, 1, _shift(lower, SPAN - 1, crc))
    else:
        of_byte = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
        once = lambda crc: of_byte[crc & 255] ^ crc >> 8
    return np.stack(list(accumulate(range(SPAN - 1), lambda m, _: once(m), initial=np.stack(maps))))


def shifted(crc: np.ndarray, length: np.ndarray, level: int = 0) -> np.ndarray:
    """What each checksum contributes to that of its bytes with ``length`` more bytes behind them."""
    out = _shift(_shift_tables(level), length % SPAN, crc)
    far = np.flatnonzero(length >= SPAN)
    if len(far):
        out[far] = shifted(out[far], length[far] // SPAN, level + 1)
    return out


def _slices(texts: Iterable[bytes | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Numbers of texts, and these texts or parts of them with a space before each word, SLICE bytes at a time."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        plain, begin = (text or b"").translate(WORD_BYTES), 0
        while begin < len(plain):
            end = plain.find(b" ", begin + SLICE) if len(plain) - begin > SLICE else -1
            end = len(plain) if end < 0 else end
            numbers.append(i)
            parts.append(b" ".join([b"", *plain[begin:end].split()]))
            size += end - begin
            begin = end
            if size >= SLICE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def features(texts: Iterable[bytes | None], longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The number of the text, the CRC-32 and the words of every run of up to ``longest`` words, repeats included."""
    last, done = 0, 0
    held = [np.empty(0, np.int64), np.empty(0, np.uint32), np.empty(0, np.uint32), np.empty(0, np.int64)]
    for numbers, parts in _slices(texts):
        joined = b"".join(parts)
        if not joined:
            continue
        # The checksum of all words so far, after each word.
        words = joined.replace(b" ", b"\n ").split(b"\n")[1:]
        ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=last), np.uint32, len(words) + 1)
        starts = shifted(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
        begins = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + done + 1
        owner = np.repeat(numbers, [p.count(b" ") for p in parts])
        last, done = int(ends[-1]), done + len(joined)

        old = len(held[0])
        owner, starts, ends, begins = map(np.concatenate, zip(held, (owner, starts, ends[1:], begins)))
        stops = np.append(begins[1:] - 1, done)
        for n in range(1, longest + 1):
            end = np.arange(max(old, n - 1), len(owner))
            end = end[owner[end] == owner[end - n + 1]]
            begin = end - n + 1
            yield owner[end], ends[end] ^ shifted(starts[begin], stops[end] - begins[begin]), n
        held = [x[len(x) - min(len(x), longest - 1):] for x in (owner, starts, ends, begins)]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, crc, _ in features(batch.column(0).to_pylist()):
                total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.encode(text, "UTF-8")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket
        out[row.bucket] = row.n
    return out


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target, as a logarithm; one is added to every count."""
    n, m, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(UNIT * math.log((t + 1) * (n + buckets) / ((s + 1) * (m + buckets))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row; a null text has no features and weight 0."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, n_features, weight = (np.zeros(size, np.int64) for _ in range(3))
            for owner, crc, n in features(batch.column(1).to_pylist()):
                counts = np.bincount(owner, minlength=size)
                n_features += counts
                n_words += counts * (n == 1)
                # Sums of whole numbers below 2 ** 53 are exact in floating point.
                weight += np.bincount(owner, gain[crc % np.uint32(len(gain))], size).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                ["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.encode(text, "UTF-8")).mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = 42) -> Column:
    """Gumbel noise that depends on the id and the seed only; rows without an id share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-UNIT * F.log(-F.log((h + 0.5) / float(1 << 32))))


def draw(weighed: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Add ``score``, and ``rank`` to the drawn ``percent`` of the rows with ``least_words``; the others' rank is null.

    Ties go to the smaller ``doc_id``, and to rows with an id first.
    """
    scored = checkpoint(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    open_to = F.col("n_words") >= least_words
    n = scored.filter(open_to).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("n_words")]
    place = global_row_number(scored.filter(open_to), order, "rank")
    return place.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank"))).unionByName(
        scored.filter(~open_to).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", percent: int = 5,
             least_words: int = 20, buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """Weigh all ``docs`` (``doc_id`` and a text) by their likeness to ``target``, and draw from them.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` of every row, in no order; repeated ids are rows of their own. With
    an empty target the gains only tell how rare a bucket is.
    """
    gain = gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))
    return draw(weights(docs, gain, text), percent, least_words, seed)
