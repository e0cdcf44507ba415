"""Vector codes against plain loops over small vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from replenish.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(vectors: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int, scale: int):
    """Lloyd's algorithm with full comparisons."""
    rows = [(i, [math.floor(scale * x) for x in v]) for i, v in sorted(vectors)]
    size = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for turn in range(rounds + 1):
        got = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in rows}
        if turn == rounds:
            digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
            return {i: ([k for _, k in x], [d for d, _ in x]) for i, x in got.items()}, digest
        for p, book in enumerate(books):
            for k in range(len(book)):
                mine = [cut(v, p) for i, v in rows if got[i][p][1] == k]
                if mine:
                    book[k] = [sum(x) // len(mine) for x in zip(*mine)]


@pytest.mark.parametrize("scale", [4, 1024, 1 << 24])  # few values and many ties; usual; too large for floating point
def test_codes_equal_plain_loops(spark, scale):
    r = random.Random(scale)
    number = lambda: float(np.float32(r.choice([r.gauss(0, 1), r.randrange(-2, 3)])))
    vectors = [(i * 7 % 211, [number() for _ in range(8)]) for i in range(200)]
    vectors[5:9] = [(i, vectors[5][1]) for i, _ in vectors[5:9]]
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors]
    odd = [(-1, None, 1, None), (-2, [None] * 8, 1, None), (-3, [float("nan")] * 8, 1, None), (-4, [float("-inf")] * 8, 1, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    coded, books = vector_codes.compress(docs, entries=16, scale=scale)
    want, digest = plain(vectors, 4, 16, 4, scale)
    assert {x.row.vec_id: (x.codes, x.distances) for x in coded.collect()} == want
    assert coded.count() == 200 and books.digest() == digest


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], None, "a"), (1, [1.0, 2.0, 3.0], 1, "b"), (None, [0.0, 0.0, 0.5], None, "c"),
            (2, [1.0], 1, "d"), (3, [], 1, "e"), (4, [3e38, 0.0, 0.0], 1, "f")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    got = {x.row.codes: (x.codes, x.distances) for x in coded.collect()}
    assert got == {"a": ([0, 0, 0, 0], [0] * 4), "b": ([0, 0, 0, 0], [0] * 4), "c": ([2, 2, 2, 0], [0] * 4),
                   "d": (None, None), "e": (None, None), "f": (None, None)}
    assert [len(e) for e in books.entries] == [3] * 4
    none, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert none.collect() == [] and books.digest() == hashlib.sha256(b"").hexdigest()


def test_group_totals_keep_nulls_together(spark):
    rows = spark.createDataFrame([(1, 2), (1, 3), (None, 4), (None, 5)], "k int, n long")
    got = vector_codes.with_group_total(rows, "k", "n", "total").orderBy("n").collect()
    assert [tuple(x) for x in got] == [(1, 2, 5), (1, 3, 5), (None, 4, 9), (None, 5, 9)]
    assert spark.range(1).select(vector_codes.code_text(F.array(F.lit(0), F.lit(255)))).first()[0] == "00ff"
