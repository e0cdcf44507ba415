"""SimHash near-duplicates by a self-join of binary tries.

Every text gets a 64-bit fingerprint. To find all pairs within ``max_bits``
differing bits, fingerprints are kept in binary tries. The join walks a trie
against itself: it takes pairs of nodes of the same depth, adds up the bits
in which their paths differ, and drops a pair as soon as the sum exceeds the
budget.

To spread the walk, the bits are cut into ``max_bits`` + 1 blocks, and there is
one trie per block with that block on top. Any two fingerprints within the
budget agree in one block at least, so in each trie only equal top nodes have
to meet, and these are the groups that Spark deals out. A group that is too
large for one task is walked further down as a DataFrame first, into pairs of
smaller nodes. Texts with equal fingerprints count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.common import checkpoint, lookup
from replenish.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints that one task joins at a time; larger groups are split down the trie.
GROUP_ROWS = 50_000
#: Trie levels by which a large group is split at a time.
STEP = 8
#: Shingle hashes held at a time, and node pairs walked at a time.
HASHES, PAIRS = 1 << 18, 1 << 20


def text_fingerprint(text: str | None, width: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """Bit i is set if it is set in more than half of the hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    n = max(1, len(words) - width + 1)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)])) if len(words) >= width else [b" ".join(words)]
    hashes = map(lambda s: xxhash.xxh64_intdigest(s, seed), shingles)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, HASHES):
        part = np.fromiter(hashes, ">u8", min(HASHES, n - start))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long; a null or blank text has 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_links(v: np.ndarray, nodes: list[np.ndarray], depth: int, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of positions in ``v`` whose values differ in at most ``max_bits`` bits.

    ``v`` is sorted within each node. ``nodes`` are five arrays: begin and end
    of the left node, begin and end of the right node, and the bits in which
    their paths differ. ``depth`` levels have been walked; on these the paths of
    one node's values are equal. All node pairs of a level are walked at once.
    """
    todo = [(depth, nodes)]
    while todo:
        level, (a0, a1, b0, b1, bits) = todo.pop()
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaf], b0[leaf]
        near = (i != j) & (np.bitwise_count(v[i] ^ v[j]) <= max_bits)
        yield np.stack([i[near], j[near]])
        if leaf.all() or level == 64:
            continue
        a0, a1, b0, b1, bits = (x[~leaf] for x in (a0, a1, b0, b1, bits))
        if len(a0) > PAIRS:
            half = len(a0) // 2
            todo += [(level, [x[s] for x in (a0, a1, b0, b1, bits)]) for s in (slice(half), slice(half, None))]
            continue
        ones = np.concatenate([[0], np.cumsum((v >> np.uint64(63 - level)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        apart = a0 != b0  # a node with itself meets its two halves once
        children = [np.concatenate(x) for x in zip(
            (a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1),
            tuple(x[apart] for x in (am, a1, b0, bm, bits + 1)))]
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((level + 1, [x[keep] for x in children]))


def forest(n: int, links: Iterable[np.ndarray]) -> np.ndarray:
    """The smallest position that each of n is linked with, directly or through others."""
    root = np.arange(n)
    for a, b in links:
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _joined(batches: Iterable[pd.DataFrame], depths: list[int], max_bits: int) -> Iterator[pd.DataFrame]:
    """Join the groups of a partition, which come sorted by tree, left, right and value."""
    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        v = rows["value"].to_numpy(np.int64).view(np.uint64)
        found = []
        for tree in rows["tree"].unique():
            of = np.flatnonzero(rows["tree"].to_numpy() == tree)
            x, left, right = v[of], rows["left"].to_numpy()[of], rows["right"].to_numpy()[of]
            own = x >> np.uint64(64 - depths[tree])
            cut = np.flatnonzero((np.diff(left) != 0) | (np.diff(right) != 0)) + 1
            begin, end = np.concatenate([[0], cut]), np.concatenate([cut, [len(of)]])
            # In a group of two nodes the values of each lie together.
            turn = np.concatenate([[0], np.cumsum(np.diff(own) != 0)])
            two = left[begin] != right[begin]
            middle = np.where(two, np.searchsorted(turn, turn[begin], side="right"), end)
            full = np.where(two, middle < end, end - begin > 1)
            begin, middle, end, two = (y[full] for y in (begin, middle, end, two))
            path = np.bitwise_count(own[begin] ^ own[end - 1]).astype(np.int64)
            nodes = [begin, middle, np.where(two, middle, begin), end, path]
            root = forest(len(of), near_links(x, nodes, depths[tree], max_bits))
            linked = np.flatnonzero(root != np.arange(len(of)))
            fps = rows["fingerprint"].to_numpy()[of]
            found.append(pd.DataFrame({"a": fps[linked], "b": fps[root[linked]]}))
        return pd.concat(found)

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < 2 * GROUP_ROWS:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = rows.iloc[-1]
        open_group = (rows["tree"] == last["tree"]) & (rows["left"] == last["left"]) & (rows["right"] == last["right"])
        held = [rows[open_group]]
        if not open_group.all():
            yield walk(rows[~open_group])
    if held:
        yield walk(pd.concat(held, ignore_index=True))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` within ``max_bits``, directly or through others."""
    blocks = max_bits + 1
    starts = [64 * i // blocks for i in range(blocks + 1)]
    depths = [b - a for a, b in zip(starts, starts[1:])]
    turned = lambda s: (F.col("fingerprint") if s == 0 else F.shiftleft("fingerprint", s).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - s)))
    rows = fingerprints.select("fingerprint", F.inline(F.array(*[F.struct(
        F.lit(i).alias("tree"), turned(s).alias("value"),
        F.shiftrightunsigned(turned(s), 64 - d).alias("left")) for i, (s, d) in enumerate(zip(starts, depths))])))
    rows, found = rows.withColumn("right", F.col("left")), []
    while True:
        group = ["tree", "left", "right"]
        large = checkpoint(rows.groupBy(*group).count().filter(F.col("count") > group_rows).drop("count"))
        n = large.count() if max(depths) < 64 else 0
        small = rows.join(lookup(large, n), group, "left_anti") if n else rows
        found.append(small.repartition(*group).sortWithinPartitions(*group, "value").mapInPandas(
            lambda batches, depths=tuple(depths): _joined(batches, depths, max_bits), "a long, b long"))
        if not n:
            break
        rows, depths = _split(rows.join(lookup(large, n), group, "left_semi"), depths, max_bits)
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _split(rows: DataFrame, depths: list[int], max_bits: int) -> tuple[DataFrame, list[int]]:
    """Walk large groups down by some levels: each value meets the nodes that its budget can reach."""
    steps = [min(STEP, 64 - d) for d in depths]
    own_before = F.expr(f"shiftrightunsigned(value, {_by_tree([64 - d for d in depths])})")
    depths = [d + s for d, s in zip(depths, steps)]
    own = F.expr(f"shiftrightunsigned(value, {_by_tree([64 - d for d in depths])})")
    other = F.when(F.col("left") == own_before, F.col("right")).otherwise(F.col("left"))
    flips = [sum(1 << b for b in c) for k in range(max_bits + 1) for c in combinations(range(STEP), k)]
    low = F.expr(f"cast({_by_tree([(1 << s) - 1 for s in steps])} as long)")  # the bits of these levels
    met = (rows.withColumn("own", own).withColumn("other", other)
           .withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
           .filter(F.col("flip") <= low)
           .withColumn("node", F.expr(f"shiftleft(other, {_by_tree(steps)})").bitwiseOR(
               F.col("own").bitwiseAND(low).bitwiseXOR(F.col("flip"))))
           .filter(F.bit_count(F.col("own").bitwiseXOR(F.col("node"))) <= max_bits))
    return met.select("fingerprint", "tree", "value", F.least("own", "node").alias("left"),
                      F.greatest("own", "node").alias("right")), depths


def _by_tree(values: list[int]) -> str:
    return f"element_at(array({', '.join(map(str, values))}), tree + 1)"


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links between
    fingerprints; texts without words share fingerprint 0 and are linked like
    any other. Null ids are never the smallest unless there is no other.
    """
    marked = checkpoint(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")))
    distinct = checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(linked_fingerprints(distinct.select("fingerprint"), max_bits, group_rows))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(member, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
