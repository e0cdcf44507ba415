"""Compress vectors to a few bytes: product quantization, learned by Lloyd's algorithm on whole numbers.

A vector is cut into parts, and each part is stored as the number of the
nearest entry in that part's codebook. Entries start as vectors of the data and
move to the middle of the parts assigned to them, round by round.

Most entries stop moving early, so a round doesn't compare everything again.
Every part keeps its entry and its exact distance to it. If that entry did not
move, the only entries that can have become nearer are those that moved, and
only these are compared; the other parts are compared with all entries. With
whole numbers the result is exactly that of full comparisons, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.common import checkpoint, lookup

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Distances held at a time.
BLOCK = 1 << 20


@dataclass
class Codebooks:
    """``entries[p]`` are part p's entries, one a row; ``moved[p]`` the numbers of those that moved last."""

    entries: list[np.ndarray]
    moved: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(str(int(v)) for e in self.entries for v in e.flat).encode()).hexdigest()


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of whole numbers the nearest entry, the first of several, and its exact squared distance."""
    code, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    most = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    step = max(1, BLOCK // max(1, len(entries)))
    if 4 * x.shape[1] * most ** 2 < 1 << 53:  # exact in floating point, where matrix products are fast
        e = entries.astype(np.float64)
        lengths = (e ** 2).sum(axis=1)
        for i in range(0, len(x), step):
            part = x[i:i + step].astype(np.float64)
            apart = lengths - 2 * (part @ e.T)
            code[i:i + step] = best = apart.argmin(axis=1)
            distance[i:i + step] = apart[np.arange(len(part)), best] + (part ** 2).sum(axis=1)
        return code, distance
    step = max(1, step // max(1, x.shape[1]))
    for i in range(0, len(x), step):
        apart = ((x[i:i + step, None] - entries) ** 2).sum(axis=2)
        code[i:i + step] = best = apart.argmin(axis=1)
        distance[i:i + step] = apart[np.arange(len(apart)), best]
    return code, distance


def assign(x: np.ndarray, books: Codebooks, part: int, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring the entries and distances of one part of all vectors up to date; ``code`` is -1 before the first time."""
    entries, moved = books.entries[part], books.moved[part]
    stayed = (code >= 0) & ~np.isin(code, moved)
    scan = np.flatnonzero(~stayed)
    code[scan], distance[scan] = nearest(x[scan], entries)
    stay = np.flatnonzero(stayed)
    if len(moved) and len(stay):
        near, apart = nearest(x[stay], entries[moved])
        near = moved[near]
        better = (apart < distance[stay]) | (apart == distance[stay]) & (near < code[stay])
        code[stay[better]], distance[stay[better]] = near[better], apart[better]


def bounds(dim: int, parts: int) -> list[int]:
    """Where the parts of a vector begin and end; the last ones are shorter if ``dim`` can't be divided."""
    size = -(-dim // parts)
    return [min(dim, p * size) for p in range(parts + 1)]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def _numbers(vectors: pa.Array, dim: int, scale: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale).astype(np.int64).reshape(len(vectors), dim)


def _step(rows: DataFrame, books: Codebooks, dim: int, scale: int) -> DataFrame:
    """All rows with entries and distances for ``books``."""
    cut = bounds(dim, len(books.entries))

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _numbers(batch.column("vector"), dim, scale)
            codes, distances = (batch.column(c).flatten().to_numpy().reshape(len(x), len(books.entries)).copy()
                                for c in ("codes", "distances"))
            for p in range(len(books.entries)):
                assign(x[:, cut[p]:cut[p + 1]], books, p, codes[:, p], distances[:, p])
            new = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * y.shape[1], y.ravel())
                   for y in (codes, distances)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], batch.schema.names)

    return rows.mapInArrow(update, rows.schema)


def _moved(rows: DataFrame, books: Codebooks, dim: int, scale: int) -> Codebooks:
    """Each entry moved to the middle of its parts, rounded down; unused entries stay.

    Every task adds up its own parts, so that a sum per entry and place travels, not the vectors.
    """
    cut = bounds(dim, len(books.entries))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]  # last: how many
        for batch in batches:
            x = _numbers(batch.column("vector"), dim, scale)
            codes = batch.column("codes").flatten().to_numpy().reshape(len(x), len(sums))
            for p, total in enumerate(sums):
                part = np.column_stack([x[:, cut[p]:cut[p + 1]], np.ones(len(x), np.int64)])
                order = np.argsort(codes[:, p], kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                if len(used):
                    total[used] += np.add.reduceat(part[order], first, axis=0)
        for p, total in enumerate(sums):
            entry, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), p)), pa.array(entry), pa.array(place), pa.array(total[entry, place])],
                ["part", "entry", "place", "value"])

    added = rows.select("vector", "codes").mapInArrow(add_up, "part long, entry long, place long, value long")
    sums = [np.zeros((len(e), e.shape[1] + 1), object) for e in books.entries]
    # A row for each place of each entry; decimals can't overflow.
    for part, entry, place, value in added.groupBy("part", "entry", "place").agg(
            F.sum(F.col("value").cast("decimal(20,0)"))).collect():
        sums[part][entry, place] = int(value)
    new, moved = [], []
    for old, total in zip(books.entries, sums):
        used = total[:, -1] > 0
        middle = old.copy()
        middle[used] = total[used, :-1] // total[used, -1:]
        new.append(middle)
        moved.append(np.flatnonzero((middle != old).any(axis=1)))
    return Codebooks(new, moved)


def compress(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, Codebooks]:
    """The rows with usable vectors, with ``codes`` and ``distances`` per part, and the codebooks.

    Returns ``row`` (all columns but the vector), ``codes`` and ``distances``.
    Components count as whole numbers of 1 / ``scale``, rounded down. The first
    entries are the vectors with the smallest ``vec_id``, of equal ids the
    smaller vector; fewer vectors make fewer entries. Rows whose vector is null,
    or holds null or anything but finite numbers, are left out. All vectors must
    have as many components as most have; others, and components so large that
    distances wouldn't fit 64 bits, are returned with null codes and distances.
    """
    good = vectors.filter(usable(F.col(vector)))
    sizes = good.groupBy(F.size(vector).alias("dim")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("dim")).first()
    dim = common.dim if common else 0
    largest = isqrt((1 << 61) // max(1, dim)) // scale
    fits = (F.size(vector) == dim) & F.forall(vector, lambda x: F.abs(x) < largest)
    others = [c for c in vectors.columns if c != vector]
    no_code = F.array_repeat(F.lit(-1).cast("long"), parts)
    rows = good.filter(fits).select(F.struct(*others).alias("row"), F.col(vector).alias("vector"),
                                    no_code.alias("codes"), no_code.alias("distances"))
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector").limit(entries)
             .select("vector").collect()]
    start = np.floor(np.array(first, np.float64).reshape(len(first), dim) * scale).astype(np.int64)
    cut = bounds(dim, parts)
    books = Codebooks([start[:, a:b] for a, b in zip(cut, cut[1:])], [np.arange(len(first))] * parts)
    for _ in range(rounds if first else 0):
        rows = checkpoint(_step(rows, books, dim, scale))
        books = _moved(rows, books, dim, scale)
    if first:
        rows = checkpoint(_step(rows, books, dim, scale))
    null = F.lit(None).cast("array<long>")
    unfit = good.filter(~fits).select(F.struct(*others).alias("row"), null.alias("codes"), null.alias("distances"))
    return rows.drop("vector").unionByName(unfit), books


def with_group_total(rows: DataFrame, group: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows with an equal ``group``, nulls together."""
    totals = checkpoint(rows.groupBy(F.col(group).alias("__group")).agg(F.sum(amount).alias(name)))
    return rows.join(lookup(totals), F.col(group).eqNullSafe(F.col("__group"))).drop("__group")


def code_text(codes: Column) -> Column:
    """Codes as text, two hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 2, "0")), ""))
