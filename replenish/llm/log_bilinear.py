"""Score texts by a neural language model: log-bilinear, trained by noise-contrastive estimation.

The model predicts the next unit of a text from the units before it. Each unit
has a vector as context and one as prediction. The context vectors, weighted by
their place, are added up, and the sum's products with all prediction vectors
are the units' log-probabilities up to a constant. Training tells real units
from random ones, which needs no sum over all units; scoring normalises over
all of them.

Frequent words are units of their own. The others are grouped by their last
character, which tells much about language and form; within such a unit a word
has the share of its count. All words are counted, and the probabilities of all
words and of an unseen one in each unit add up to one.

Texts are encoded once and stored as units. Each task then trains on its own
texts, starting from the same parameters, and these are averaged by Spark,
several times during one pass over all training texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.common import BROADCAST_ROWS, checkpoint

#: Units before the predicted one, numbers per vector, and units drawn as noise for each step.
CONTEXT, WIDTH, NOISE = 6, 16, 64
#: Frequent words and last characters with a unit of their own.
WORDS, ENDINGS = 250, 100
#: Texts are trained on side by side: STEP units of each of LANES stretches at a time.
LANES, STEP = 32, 32
#: How far vectors move at most, and the squared gradient that they are taken to have had before the first step.
RATE, FIRST_SQUARE = 0.1, 10.0
#: Averages of the tasks' parameters during the pass over the training texts.
ROUNDS = 4
#: Units that a task trains on together.
CHUNK = 2_000_000


class LogBilinear:
    """Parameters in one matrix: context vectors, weights of places, and prediction vectors with a constant each.

    Unit numbers run from 0; ``pad``, one more, stands before and between texts.
    """

    def __init__(self, parameters: np.ndarray, chances: np.ndarray):
        self.parameters, self.chances, self.pad = parameters, chances, len(chances)
        self.before, self.places, self.after = self._tables(parameters)
        self.squares = np.full_like(parameters, FIRST_SQUARE)  # sums of squared gradients

    def _tables(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return matrix[:self.pad + 1, :-1], matrix[self.pad + 1:-self.pad, :-1], matrix[-self.pad:]

    @classmethod
    def start(cls, chances: np.ndarray, seed: int = 1) -> LogBilinear:
        """A model that gives every unit its own chance, whatever stands before it."""
        n = len(chances)
        parameters = np.zeros((2 * n + 1 + CONTEXT, WIDTH + 1), np.float32)
        model = cls(parameters, chances)
        model.before[:] = np.random.default_rng(seed).standard_normal(model.before.shape) / 10
        model.places[:] = 1 / CONTEXT
        model.after[:, -1] = np.log(chances)
        return model

    def _expected(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Context vectors of lanes ``x``, and their weighted sums for all units but the first CONTEXT, with a 1."""
        r = self.before[x[:, :-1]]
        n = x.shape[1] - CONTEXT
        q = np.ones((len(x), n, WIDTH + 1), np.float32)
        q[..., :-1] = sum(w * r[:, k:k + n] for k, w in enumerate(self.places))
        return r, q

    def train(self, units: np.ndarray, seed: int = 1) -> None:
        """One pass over ``units``: texts with ``pad`` between them."""
        random = np.random.default_rng(seed)
        size = max(STEP, -(-len(units) // LANES))
        lanes = np.full(LANES * size, self.pad, np.uint16)
        lanes[:len(units)] = units
        lanes = np.pad(lanes.reshape(LANES, size), ((0, 0), (CONTEXT, 0)), constant_values=self.pad)
        level = np.log(NOISE * self.chances).astype(np.float32)
        up_to = np.cumsum(self.chances)
        of_before, of_places, of_after = self._tables(self.squares)
        for begin in range(0, size, STEP):
            x = lanes[:, begin:begin + STEP + CONTEXT]
            r, q = self._expected(x)
            q = q.reshape(-1, WIDTH + 1)
            real = x[:, CONTEXT:].ravel()
            counted = (real != self.pad).astype(np.float32)
            real = np.where(real == self.pad, 0, real)
            drawn = np.minimum(np.searchsorted(up_to, random.random(NOISE) * up_to[-1]), self.pad - 1).astype(np.uint16)
            target, noise = self.after[real], self.after[drawn]
            # How far each unit is from being recognised as real, and each drawn one from being seen through.
            miss = counted / (1 + np.exp(np.einsum("ij,ij->i", q, target) - level[real]))
            taken = -counted[:, None] / (1 + np.exp(level[drawn] - q @ noise.T))
            pull = (miss[:, None] * target + taken @ noise)[:, :-1].reshape(len(x), -1, WIDTH)
            of_context = np.zeros_like(r)
            n = pull.shape[1]
            of_place = np.empty_like(self.places)
            for k, w in enumerate(self.places):
                of_context[:, k:k + n] += w * pull
                of_place[k] = np.einsum("ijk,ijk->k", pull, r[:, k:k + n])
            self._move(self.after, of_after, np.concatenate([real, drawn]),
                       np.concatenate([miss[:, None] * q, taken.T @ q]))
            self._move(self.before, of_before, x[:, :-1].ravel(), of_context.reshape(-1, WIDTH))
            self._move(self.places, of_places, np.arange(CONTEXT), of_place)

    @staticmethod
    def _move(vectors: np.ndarray, squares: np.ndarray, which: np.ndarray, gradient: np.ndarray) -> None:
        """Move vectors along the sum of their gradients, the less the more they have moved (AdaGrad)."""
        order = np.argsort(which, kind="stable")
        which = which[order]
        first = np.flatnonzero(np.concatenate([[True], which[1:] != which[:-1]]))
        total, which = np.add.reduceat(gradient[order], first, axis=0), which[first]
        squares[which] += total ** 2
        vectors[which] += RATE * total / np.sqrt(squares[which])

    def log_chances(self, units: np.ndarray) -> np.ndarray:
        """Natural logarithm of the normalised probability of each unit, given those before it; 0 for ``pad``."""
        out = np.zeros(len(units))
        padded = np.concatenate([np.full(CONTEXT, self.pad, np.uint16), units])
        for begin in range(0, len(units), 1024):
            x = padded[None, begin:begin + 1024 + CONTEXT]
            scores = self._expected(x)[1][0] @ self.after.T
            real = x[0, CONTEXT:]
            own = scores[np.arange(len(real)), np.minimum(real, self.pad - 1)]
            most = scores.max(axis=1)
            np.exp(np.subtract(scores, most[:, None], out=scores), out=scores)
            out[begin:begin + 1024] = np.where(real == self.pad, 0, own - most - np.log(scores.sum(axis=1)))
        return out


@dataclass
class Vocabulary:
    """What tasks need to know of the counted words; its size is bounded."""

    common: pa.Array  #: the most frequent words, at most BROADCAST_ROWS and WORDS
    counts: np.ndarray  #: how often each of them occurs in training texts
    endings: pa.Array  #: last characters with a unit of their own
    chances: np.ndarray  #: by unit: words, endings, all other endings, end of text
    masses: np.ndarray  #: by unit: what its words' counts, each plus one, add up to
    n_words: int  #: of the common words, those with a unit of their own
    n_tokens: int  #: all training tokens, ends of texts included
    n_distinct: int

    def encode(self, texts: pa.Array) -> tuple[pa.Array, ...]:
        """Per text: tokens, known ones, log10 of counts plus one and of masses, both added up, units, other words."""
        lower = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        flat, offsets = lower.flatten(), lower.offsets.to_numpy() - lower.offsets[0].as_py()
        real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
        coded = flat.filter(pa.array(real)).dictionary_encode()
        place, words = coded.indices.to_numpy(), coded.dictionary
        known = pc.fill_null(pc.index_in(words, self.common), -1).to_numpy()
        ending = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words, -1), self.endings), len(self.endings)).to_numpy()
        unit = np.where((known >= 0) & (known < self.n_words), known, self.n_words + ending)
        seen = np.where(known >= 0, np.log10(self.counts[known] + 1.0), 0) if len(self.counts) else np.zeros(len(words))
        mass, end = np.log10(self.masses), len(self.masses) - 1

        n = len(texts)
        add = lambda amounts: np.bincount(owner, amounts, n)
        sizes = np.bincount(owner, minlength=n)
        units = np.full(len(owner) + n, end, np.uint16)
        units[np.arange(len(owner)) + owner] = unit[place]
        ends = np.concatenate([[0], np.cumsum(sizes + 1)]) * 2
        other = known[place] < 0
        others = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[other], minlength=n))]), pa.int32()),
            words.take(pa.array(place[other])))
        return (pa.array(sizes + 1), pa.array(add(known[place] >= 0).astype(np.int64)), pa.array(add(seen[place])),
                pa.array(add(mass[unit[place]]) + mass[end]),
                pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(units)]),
                pc.binary_join(others, " "))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every lower-case word in the texts, which are the only column."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(pc.ascii_split_whitespace(pc.ascii_lower(batch.column(0))).flatten())
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    return (texts.mapInArrow(count, "word string, n long").filter("word <> ''")
            .groupBy("word").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """Choose the units from the counts of all words in ``n_texts`` training texts."""
    level = F.floor(8 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, held = 1 << 30, 0
    for x in sorted(levels, reverse=True):
        held += x.words
        if held > BROADCAST_ROWS:
            break
        least = x.level
    # Words as frequent as many others may lie beyond the limit; the first of them get their units all the same.
    first = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    common = sorted({(x.n, x.word) for x in [*first, *counts.filter(level >= least).collect()]},
                    key=lambda x: (-x[0], x[1]))
    own = common[:WORDS]
    ending = F.right("word", F.lit(1))
    rest = (counts.filter(~F.col("word").isin([w for _, w in own])).groupBy(ending.alias("ending"))
            .agg(F.sum("n").alias("n"), F.count("*").alias("words")))
    total = rest.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    top = rest.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    n_other, words_other = total[0] - sum(x.n for x in top), total[1] - sum(x.words for x in top)
    uses = np.array([*(n for n, _ in own), *(x.n for x in top), n_other, n_texts], np.float64)
    # A unit of several words also has a place for an unseen one.
    masses = [*(n + 1 for n, _ in own), *(x.n + x.words + 1 for x in top), n_other + words_other + 1, n_texts + 1]
    return Vocabulary(
        pa.array([w for _, w in common], pa.string()), np.array([n for n, _ in common], np.int64),
        pa.array([x.ending for x in top], pa.string()), (uses + 1) / (uses + 1).sum(), np.array(masses, np.float64),
        len(own), sum(x.n for x in levels) + n_texts, sum(x.words for x in levels) + (n_texts > 0))


def _sequence(texts: pa.Array, pad: int) -> np.ndarray:
    """The units of all texts, with ``pad`` between them."""
    gap = np.full(CONTEXT, pad, np.uint16).tobytes()
    return np.frombuffer(b"".join(x for t in texts.to_pylist() for x in (t, gap)), np.uint16)


def fit(units: DataFrame, chances: np.ndarray) -> LogBilinear:
    """Train on all texts, given as ``units`` and a ``number`` that deals them out over the rounds."""
    model = LogBilinear.start(chances)
    values = [f"v{i}" for i in range(WIDTH + 1)]
    for turn in range(ROUNDS):
        start = model.parameters

        def learn(batches: Iterable[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, seen, held, size = LogBilinear(start.copy(), chances), 0, [], 0
            for batch in batches:
                held.append(_sequence(batch.column(0), own.pad))
                size += len(held[-1])
                if size >= CHUNK:
                    own.train(np.concatenate(held))
                    seen, held, size = seen + size, [], 0
            if size:
                own.train(np.concatenate(held))
            if weight := seen + size:
                weighted = own.parameters.astype(np.float64).T * weight
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(weighted.shape[1])), pa.array(np.full(weighted.shape[1], weight)),
                     *map(pa.array, weighted)], ["place", "weight", *values])

        mine = units.filter(F.pmod(F.xxhash64("number"), F.lit(ROUNDS)) == turn).select("units")
        learned = mine.mapInArrow(learn, "place long, weight long, " + ", ".join(f"{v} double" for v in values))
        # One row per vector of the model.
        rows = learned.groupBy("place").agg(F.sum("weight"), *[F.sum(v) for v in values]).orderBy("place").collect()
        if rows:
            sums = np.array([x[1:] for x in rows])
            model = LogBilinear((sums[:, 1:] / sums[:, :1]).astype(np.float32), chances)
    return model


def score(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Learn from the rows for which ``training`` holds, and score every row of ``docs`` (``doc_id`` and a text).

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (of these, in training texts), ``train_tokens`` (all of these texts'),
    ``base_score`` (by single words' counts, each plus one) and ``score`` (by the
    model), both log10 probabilities of the whole text. A null text is empty and
    has its end only; repeated ids are rows of their own.
    """
    named = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    learned_from = named.filter("training")
    counts = checkpoint(count_words(learned_from.select("text")))
    known = vocabulary(counts, learned_from.count())
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *shared.value.encode(batch.column(2))],
                                             [*batch.schema.names[:-1], *fields])

    fields = {"n_tokens": "long", "n_known": "long", "seen": "double", "mass": "double", "units": "binary",
              "others": "string"}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = checkpoint(named.mapInArrow(
        encode, f"doc_id {id_type}, training boolean, " + ", ".join(f"{k} {t}" for k, t in fields.items()))
        .withColumn("number", F.monotonically_increasing_id()))
    model = fit(encoded.filter("training").select("units", "number"), known.chances)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("units")).to_numpy() // 2 + CONTEXT
            chances = model.log_chances(_sequence(batch.column("units"), model.pad))
            total = np.add.reduceat(chances, np.cumsum(sizes) - sizes) if len(sizes) else chances
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total / np.log(10))],
                                             [*batch.schema.names[:-1], "by_units"])

    slim = ["number", "doc_id", "training", "n_tokens", "n_known", "seen", "mass"]
    judged = encoded.select(*slim, "units").mapInArrow(
        judge, f"number long, doc_id {id_type}, training boolean, n_tokens long, n_known long, seen double, mass double, by_units double")
    # Words beyond the common ones meet their counts in a join; those that no training text has add nothing.
    rare = (encoded.filter("others <> ''").select("number", F.explode(F.split("others", " ")).alias("word"))
            .join(counts, "word").groupBy("number")
            .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_seen")))
    seen = F.col("seen") + F.coalesce("more_seen", F.lit(0.0))
    ends_known = int(known.chances.size > 0 and known.masses[-1] > 1)
    return judged.join(rare, "number", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + ends_known).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (seen + float(np.log10(known.masses[-1]))
         - F.col("n_tokens") * float(np.log10(known.n_tokens + known.n_distinct + 1))).alias("base_score"),
        (F.col("by_units") + seen + float(np.log10(known.masses[-1])) - F.col("mass")).alias("score"))
