"""The language model on texts made up for the tests."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from replenish.llm import log_bilinear

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts in two invented languages, and odd ones."""
    r = random.Random(7)
    made = lambda letters, n: ["".join(r.choices(letters, k=r.randrange(2, 6))) for _ in range(n)]
    languages = made("abcdefgh", 300), made("stuvwxyz", 300)
    plain = [" ".join(r.choice(languages[i % 2]) for _ in range(r.randrange(5, 90))) for i in range(800)]
    return plain + [None, "", " \n", "  One\x0bÉÉ  one\t\n", "never seen words", "\xa0  ", "w " * 3000]


@pytest.mark.parametrize("common", [200_000, 40])  # with few common words, the others' counts come by a join
def test_scores(spark, texts, monkeypatch, common):
    monkeypatch.setattr(log_bilinear, "BROADCAST_ROWS", common)
    monkeypatch.setattr(log_bilinear, "WORDS", 30)
    rows = [*enumerate(texts), (None, "a b c"), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, number string").repartition(3)
    got = log_bilinear.score(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows)

    tokens = lambda t: (t or "").translate(LOWER).encode().split() + [None]  # bytes: ASCII white space only
    counts = Counter(w for i, t in rows if i and i % 5 for w in tokens(t))
    n, v = counts.total(), len(counts)
    want = Counter((i, bool(i and i % 5), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
                    round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for i, t in rows)
    assert Counter((*x[:5], round(x.base_score, 6)) for x in got) == want
    held_out = [x for x in got if not x.training and x.doc_id is not None and x.doc_id < 800]
    gain = sum(x.score - x.base_score for x in held_out) / sum(x.n_tokens for x in held_out)
    assert gain > 0.15  # of the 0.3 that the language of a text tells


def test_probabilities_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "WORDS", 3)
    monkeypatch.setattr(log_bilinear, "ENDINGS", 2)
    texts = spark.createDataFrame([("aa ba aa ca dd ed aa ff",), ("ba ge aa bb",)], "text string")
    known = log_bilinear.vocabulary(log_bilinear.count_words(texts), 2)
    r = np.random.default_rng(1)
    model = log_bilinear.LogBilinear.start(known.chances)
    model.parameters += r.standard_normal(model.parameters.shape)
    words = [*known.common.to_pylist(), "zz!", *(f"zz{e}" for e in known.endings.to_pylist())]  # also unseen ones
    _, _, seen, mass, units, _ = known.encode(pa.array(["", *words]))
    ends = np.log10(known.masses[-1])
    total = 0.0
    for s, m, u in zip(seen.to_pylist(), mass.to_pylist(), units.to_pylist()):
        first = model.log_chances(np.frombuffer(u, np.uint16))[0]
        total += math.exp(first) * 10 ** (s - (m - ends))
    assert total == pytest.approx(1, abs=1e-5)


def test_equally_frequent_words_beyond_the_broadcast_limit_get_units(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(log_bilinear, "WORDS", 30)
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(50)),)], "text string")
    known = log_bilinear.vocabulary(log_bilinear.count_words(texts), 1)
    assert known.n_words == len(known.common) == 30


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert log_bilinear.score(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    one = log_bilinear.score(spark.createDataFrame([(1, "a b")], schema), F.lit(False)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens, one.base_score) == (3, 0, 0, 0) and one.score <= 0
