"""Token counts of texts of any length, exactly as the whole text would encode.

A piece tokenizer reads a text as one sequence, so its time and memory grow
with the longest document. Huge texts are encoded in overlapping chunks. Two
neighbouring chunks are spliced at a position where both have a token boundary
and that is proven stable: no piece of the vocabulary holds the two characters
that meet there, so no merge can ever cross it, whatever stands around it. If
an overlap has no such position it is widened, in the end to the whole text.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128
#: Characters of ordinary texts that are encoded together.
BATCH_CHARS = 1_000_000
SPACE = "▁"


class TokenCounter:
    """Counts tokens of a sentencepiece BPE model without begin, end or added special tokens."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.chunk, self.overlap = chunk, overlap
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size())
                  if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i)))
        #: Pairs of characters that some piece holds side by side.
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        out, batch, chars = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                out[i] = self.count_long(text)
                continue
            batch.append(i)
            chars += len(text)
            if chars >= BATCH_CHARS:
                self._count(texts, batch, out)
                batch, chars = [], 0
        self._count(texts, batch, out)
        return out

    def _count(self, texts: list[str], batch: list[int], out: list[int]) -> None:
        for i, ids in zip(batch, self.model.encode([texts[i] for i in batch], num_threads=1)):
            out[i] = len(ids)

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of text[begin:end] start in the text, in order."""
        pieces = self.model.encode(text[begin:end], return_type="proto").pieces
        raw = np.frombuffer(text[begin:end].encode("utf-8", "replace"), np.uint8)
        char = np.append(np.cumsum((raw & 0xC0) != 0x80) - 1, end - begin)  # of each byte
        return (begin + char[np.fromiter((p.begin for p in pieces), np.int64, len(pieces))]).tolist()

    def _splice(self, text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
        """A stable position where both chunks start a token, from the middle of their overlap on."""
        common = set(left).intersection(right[bisect_left(right, begin + 1):])
        stable = [p for p in common if begin < p < end
                  and text[p - 1:p + 1].replace(" ", SPACE) not in self.joined]
        return min(stable, key=lambda p: abs(2 * p - begin - end), default=None)

    def count_long(self, text: str) -> int:
        """Tokens of a text longer than a chunk; ``done`` is the splice up to which they are counted."""
        total, done, begin, end = 0, 0, 0, min(len(text), self.chunk)
        left = self._starts(text, begin, end)
        while end < len(text):
            overlap, at = self.overlap, None
            stop = min(len(text), end + max(self.chunk, end - begin))
            while at is None:
                start = max(end - overlap, done)
                right = self._starts(text, start, stop)
                at = self._splice(text, left, right, start, end)
                if start == done:
                    break
                overlap *= 4
            if at is None:  # no stable position since the last splice: encode both chunks as one
                left, end = self._starts(text, begin, stop), stop
                continue
            total += bisect_left(left, at) - bisect_left(left, done)
            left, begin, done, end = right, start, at, stop
        return total + len(left) - bisect_left(left, done)


def counter(spark: SparkSession, path: str, chunk: int = CHUNK_CHARS):
    """A function of a text column that gives its number of tokens; a null text has none."""
    with open(path, "rb"):
        pass  # a wrong path fails here, not in a task
    shared = spark.sparkContext.broadcast(TokenCounter(path, chunk))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.counts(texts.tolist()), dtype="int64")

    def counted(text: Column) -> Column:
        return count(F.coalesce(text, F.lit("")))

    return counted
