"""Quality rules: a decision list over text statistics, learned from labelled documents.

``with_statistics`` measures every text with built-in column functions.
``learn_rules`` runs sequential covering on labelled examples: it grows a
conjunction of thresholds that covers bad documents, prunes it on held-out
examples, removes what it covers and goes on with the rest. The result is an
ordered list of readable rules and becomes one conditional column expression.

Training runs in Spark: each step counts the examples per value of each measure
and returns only the best threshold, whatever the number of examples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.llm.common import checkpoint, evaluated, words

SYMBOLS = r"[#*$%&|<>]"

#: Labelled documents used for training, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (all columns of ``docs``) and ``stats`` (the text's measures).

    A null text counts as empty: all its measures are 0. ``n_repeat_words``
    counts the words that lie in a window of three words found twice or more
    in the text. Windows are compared by hashes of about 63 bits less the
    bits of their position: in a text of n words a chance match has odds of
    about n^3 / 2^64.
    """
    t = F.coalesce(F.col("row")[text], F.lit(""))
    split = evaluated(
        docs.select(F.struct("*").alias("row")), ["row"], w=words(t),
        n_symbols=F.regexp_count(t, F.lit(SYMBOLS)).cast("long"),
        lines=F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""))
    counted = evaluated(
        split, ["row"], hashes=F.transform("w", lambda x: F.xxhash64(x)), plain=F.struct(
            F.size("w").cast("long").alias("n_words"),
            F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines")))
    # Each window becomes one number: its hash floored to a multiple of n, plus its position.
    # Sorted, equal windows are neighbours.
    n = F.col("plain.n_words")
    nth = lambda i: F.slice("hashes", i, F.greatest(F.size("hashes") - 2, F.lit(0)))
    window = F.zip_with(nth(1), F.zip_with(nth(2), nth(3), lambda b, c: F.xxhash64(b, c)),
                        lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 1))
    ranked = evaluated(counted, ["row", "plain"], s=F.sort_array(
        F.transform(window, lambda x, i: x - x % n + i)))
    pairs = F.zip_with(
        F.slice("s", 1, F.greatest(F.size("s") - 1, F.lit(0))), F.slice("s", 2, F.size("s")),
        lambda a, b: F.when(b - a < n, F.when(a - a % n == b - b % n, F.array(a % n, b % n))))
    found = evaluated(ranked, ["row", "plain"],
                      starts=F.array_distinct(F.flatten(F.array_compact(pairs))))
    covered = F.array_distinct(F.concat(
        "starts", F.transform("starts", lambda i: i + 1), F.transform("starts", lambda i: i + 2)))
    return evaluated(found, ["row"], stats=F.struct(
        "plain.*", F.size(covered).cast("long").alias("n_repeat_words")))


def features(stats: str = "stats") -> dict[str, Column]:
    """The measures that rules may test, as shares that don't depend on a text's length."""
    s = lambda name: F.col(f"{stats}.{name}")
    share = lambda a, b: a / F.greatest(b, F.lit(1))
    return {
        "n_words": s("n_words").cast("double"),
        "mean_word_chars": share(s("word_chars"), s("n_words")),
        "symbols_per_word": share(s("n_symbols"), s("n_words")),
        "dup_line_share": share(s("n_dup_lines"), s("n_lines")),
        "repeat_word_share": share(s("n_repeat_words"), s("n_words")),
        "words_per_line": share(s("n_words"), s("n_lines")),
    }


def base_failed(stats: str = "stats") -> Column:
    """Too short (under 50 words), or over half of the words in repeated windows."""
    return ((F.col(f"{stats}.n_words") < 50)
            | (100 * F.col(f"{stats}.n_repeat_words") > 50 * F.col(f"{stats}.n_words")))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if above, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, columns: dict[str, Column]) -> Column:
        c = columns[self.feature]
        return c > self.threshold if self.above else c <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; the first whose conditions all hold rejects the document."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def first_match(self, columns: dict[str, Column]) -> Column:
        """Number of the first rule that holds, from 1; null if none does."""
        out = F.lit(None).cast("int")
        for i in range(len(self.rules), 0, -1):
            out = F.when(_all(self.rules[i - 1], columns), F.lit(i)).otherwise(out)
        return out

    def __str__(self) -> str:
        return "\n".join(f"{i}. reject if {' and '.join(map(str, r))}"
                         for i, r in enumerate(self.rules, 1))


def _all(rule: tuple[Condition, ...] | list[Condition], columns: dict[str, Column]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column(columns)
    return out


def learn_rules(examples: DataFrame, columns: dict[str, Column], bad: Column, max_rules: int = 8,
                max_conditions: int = 3, min_precision: float = 0.8) -> DecisionList:
    """Learn which documents to reject from ``examples``, where ``bad`` marks them.

    Two thirds of the examples grow the rules and one third prunes them. A
    rule is kept if at least ``min_precision`` of the held-out examples that
    it covers are bad. Rows with a null label don't count; without bad
    examples the list is empty and rejects nothing.
    """
    names = list(columns)
    rows = checkpoint(examples.select(
        bad.cast("boolean").alias("bad"), *[c.alias(n) for n, c in columns.items()])
        .filter("bad is not null")
        .withColumn("growing", F.pmod(F.xxhash64(*names), F.lit(3)) > 0))
    plain = {n: F.col(n) for n in names}

    left, rules = rows, []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            best = _best_condition(left.filter("growing").filter(_all(rule, plain)), names)
            if best is None:
                break
            rule.append(best)
        rule = _pruned(left.filter("not growing"), rule, plain, min_precision)
        if not rule:
            break
        rules.append(tuple(rule))
        left = left.filter(~_all(rule, plain))
    return DecisionList(tuple(rules))


def _best_condition(rows: DataFrame, names: list[str]) -> Condition | None:
    """The threshold with the largest information gain over the bad rows that it keeps.

    Thresholds lie halfway between neighbouring values of the rows, so that
    a text between the good and the bad ones is judged like the nearer.
    """
    bad, good = rows.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    if not bad or not good:
        return None
    values = (rows.select("bad", F.posexplode(F.array(*names)).alias("f", "value")).groupBy("f", "value")
              .agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")))
    order = W.partitionBy("f").orderBy("value")
    up_to = order.rowsBetween(W.unboundedPreceding, 0)
    cuts = values.select("f", "value", F.lead("value").over(order).alias("next"),
                         F.sum("p").over(up_to).alias("p"), F.sum("n").over(up_to).alias("n")).filter("next is not null")
    half = (F.col("value") + F.col("next")) / 2
    sides = cuts.select("f", F.when(half < F.col("next"), half).otherwise(F.col("value")).alias("cut"), F.inline(F.array(
        F.struct(F.lit(False).alias("above"), "p", "n"),
        F.struct(F.lit(True).alias("above"), (bad - F.col("p")).alias("p"), (good - F.col("n")).alias("n")))))
    gain = F.col("p") * (F.log2(F.col("p") / (F.col("p") + F.col("n"))) - math.log2(bad / (bad + good)))
    best = (sides.filter("p > 0").withColumn("gain", gain).filter("gain > 1e-9")
            .orderBy(F.desc("gain"), "f", "cut", "above").first())
    return Condition(names[best["f"]], best["above"], best["cut"]) if best else None


def _pruned(held_out: DataFrame, rule: list[Condition], plain: dict[str, Column],
            min_precision: float) -> list[Condition]:
    """The rule's beginning that does best on held-out rows; empty if none is precise enough."""
    if not rule:
        return []
    parts = [_all(rule[:k], plain) for k in range(1, len(rule) + 1)]
    got = held_out.agg(*[F.count_if(p & (F.col("bad") == bad)).alias(f"{bad}{k}")
                         for k, p in enumerate(parts, 1) for bad in (True, False)]).first()
    score = {k: (got[f"True{k}"] - got[f"False{k}"]) / (got[f"True{k}"] + got[f"False{k}"])
             for k in range(1, len(rule) + 1)
             if got[f"True{k}"] and got[f"True{k}"] >= min_precision * (got[f"True{k}"] + got[f"False{k}"])}
    return rule[:max(score, key=lambda k: (score[k], -k))] if score else []


def training_examples(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                      limit: int = TRAINING_DOCUMENTS, text: str = "text") -> DataFrame:
    """``row``, ``stats`` and ``quality`` of at most ``limit`` labelled documents.

    The ids are chosen by their hash, so reruns use the same documents; their
    number is bounded by ``limit``, so they can be broadcast.
    """
    chosen = (labels.filter("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(limit))
    rows = docs.select(F.struct("*").alias("row")).join(
        F.broadcast(chosen), F.col(f"row.{doc_id}") == F.col("labelled_id"))
    return with_statistics(rows.select("row.*", F.col("quality").alias("label of quality")), text).select(
        "stats", F.col("row")["label of quality"].alias("quality"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``row``, ``stats``, ``base_failed``, ``rule`` (the one that rejects, or null) and ``kept``."""
    learned = learn_rules(training_examples(docs, labels, text=text).filter(~base_failed()), features(),
                          F.col("quality") == 0)
    return (with_statistics(docs, text)
            .withColumn("base_failed", base_failed())
            .withColumn("rule", learned.first_match(features()))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
