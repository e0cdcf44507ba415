"""Importance resampling against plain loops over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from zlib import crc32

from replenish.llm import importance

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def odd_texts() -> list[str | None]:
    r = random.Random(4)
    return [None, "", " \n", "One", "a-b_c  D", "É é ß\x00x", "日本語 🙂", "x" * 9000 + " y " + "z" * 70, "w " * 500] + [
        "".join(r.choice("  aB\n.9é-z") for _ in range(r.randrange(120))) for _ in range(200)]


def test_checksums_of_runs_equal_those_of_their_bytes(monkeypatch):
    for size in (importance.SLICE, 7):  # also with texts cut into many slices
        monkeypatch.setattr(importance, "SLICE", size)
        texts = odd_texts()
        found = [[] for _ in texts]
        for owner, crc, _ in importance.features([None if t is None else t.encode() for t in texts]):
            for i, c in zip(owner.tolist(), crc.tolist()):
                found[i].append(c)
        assert [Counter(f) for f in found] == [Counter(plain_features(t)) for t in texts]


def test_draw_equals_plain_loops(spark):
    r = random.Random(5)
    words = ["".join(r.choices(string.ascii_letters, k=5)) for _ in range(60)]
    texts = odd_texts() + [" ".join(r.choices(words, k=r.randrange(15, 60))) for _ in range(300)]
    target = [" ".join(r.choices(words[:9], k=30)) for _ in range(20)] + [None]
    rows = [*enumerate(texts), (None, texts[-1]), (300, texts[300]), (300, texts[300])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, rank string").repartition(5)
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=500).collect()

    s, t = Counter(), Counter()
    for count, of in ((s, [x for _, x in rows]), (t, target)):
        for text in of:
            count.update(c % 500 for c in plain_features(text))
    n, m = s.total() + 500, t.total() + 500
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m)))
    want = []
    for i, text in rows:
        f = plain_features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(c % 500) for c in f)
        n_words = (len(f) + 3) // 3 if len(f) > 3 else (0, 1, 1, 2)[len(f)]
        want.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((x for x in want if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0]))
    ranked = [(*x, k + 1) for k, x in enumerate(able[:len(able) * 5 // 100])]
    assert Counter(tuple(x)[:5] for x in got) == Counter(want)
    assert sorted((tuple(x) for x in got if x.rank), key=lambda x: x[5]) == ranked


def test_draw_from_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).collect() == []
    one = spark.createDataFrame([(1, "w " * 30)], "doc_id long, text string")
    assert [(x.n_words, x.rank) for x in importance.resample(one, none, percent=100).collect()] == [(30, 1)]
