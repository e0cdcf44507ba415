"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest
import xxhash

from replenish.llm import simhash
from replenish.llm.components import components


def groups(nodes, linked):
    """Smallest node of each node's component, by search."""
    root = {}
    for n in sorted(nodes):
        todo = [n]
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = n
                todo += [y for y in nodes if y not in root and linked(x, y)]
    return root


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("group_rows", [50_000, 20, 1])
def test_links_connect_what_all_pairs_connect(spark, group_rows):
    r = random.Random(5)
    fps = {r.getrandbits(64) for _ in range(60)} | {0, 1, (1 << 64) - 1}
    for base in list(fps)[:12]:  # families a few bits apart, some in chains
        x = base
        for _ in range(12):
            x ^= 1 << r.randrange(64)
            x ^= 1 << r.randrange(64) if r.random() < 0.6 else 0
            fps.add(x)
            fps.add(base ^ 1 << r.randrange(40, 64))
    want = groups({signed(x) for x in fps}, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    rows = spark.createDataFrame([(signed(x),) for x in fps], "fingerprint long")
    got = {r.node: r.root for r in components(simhash.linked_fingerprints(rows, 2, group_rows)).collect()}
    assert {n: got.get(n, n) for n in want} == want


def test_fingerprint_by_definition():
    text = "The the cat\tsat\n on É the mat the cat sat"
    words = text.encode().lower().decode().replace("É", "É").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) == want
    assert simhash.text_fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def test_odd_rows(spark):
    rows = [(3, "same text here now", "x"), (2, "Same text here now", "y"), (2, "Same text here now", "y"),
            (7, None, None), (5, " ", ""), (None, "alone with no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(False, 2, 2), (False, 2, 2), (False, 3, 2), (False, 5, 5), (False, 7, 5), (True, 0, None)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
