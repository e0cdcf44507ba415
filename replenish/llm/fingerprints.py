"""I-Match fingerprints: documents are alike if they use the same informative terms.

Terms are informative if the number of documents with them lies within a band:
neither words that every text has nor names and typing errors that hardly any
other text has. The band begins at a few documents, whatever their number, so
that languages and fields with a small part of the corpus keep their terms. The
lexicon of such terms is thinned at random several times. For each thinned
lexicon a text's terms in it are sorted and hashed, and these hashes are its
fingerprint. Two texts share a hash if they use exactly the same terms of that
lexicon, so the share of equal hashes tells how alike they are. Lexicons of
graded sizes keep this useful for short and long texts.

Every term is counted and can be in the lexicon. A text's terms meet the lexicon
in a join. Documents from which the lexicon was made need none: terms outside the
band are either in many documents, and then few, or in one or two, which the count
remembers. All others are in the lexicon.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.common import BROADCAST_ROWS, evaluated
from replenish.sources.store import run_copy

#: Informative terms occur in at least so many documents, and in at most this share of all.
LEAST_DOCUMENTS = 3
MOST_SHARE = 1 / 10
#: The lexicon is dealt at random into so many parts (powers of two), several times; SUBSETS of the parts are thinned lexicons.
DEALT_INTO = (32, 64, 128, 256, 512)
SUBSETS = 8


class Lexicon(NamedTuple):
    """Which terms are informative."""

    common: list[int]  #: terms in too many documents; at most ten times as many as a document has on average
    informative: DataFrame  #: ``term``: all in the band
    rare: DataFrame  #: ``key``, ``term``: terms in too few documents, with the key of each such document


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.array_distinct(_all_terms(text))


def _all_terms(text: Column) -> Column:
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(found, lambda w: F.xxhash64(w))


def terms_before_last(text: Column) -> Column:
    """The terms of a text that was cut off at its end, without the last word, which may be incomplete."""
    return _once(_all_terms(text), lambda found: F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))))


def lexicon(docs: DataFrame, text: str = "text", key: Column | None = None, most: float = MOST_SHARE) -> Lexicon:
    """Every term in the band, counted over all texts of ``docs``.

    ``key`` is a number that tells documents apart, never null. Where several
    documents share one, each is told the rare terms of all.
    """
    found = evaluated(docs.select(F.col(text).alias("text"), (F.lit(0) if key is None else key).cast("long").alias("key")),
                      ["key"], found=terms(F.col("text"))).select("key", F.explode("found").alias("term"))
    counts = run_copy(found.groupBy("term").agg(
        F.count("*").alias("count"), F.min("key").alias("first"), F.max("key").alias("last")))
    enough, few = F.col("count") >= LEAST_DOCUMENTS, F.col("count") <= docs.count() * most
    return Lexicon(
        [x.term for x in counts.filter(enough & ~few).select("term").collect()],
        counts.filter(enough & few).select("term"),
        counts.filter(~enough).select(F.explode(F.array_distinct(F.array("first", "last"))).alias("key"), "term"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _no_terms() -> Column:
    return F.array().cast("array<long>")


def _mixed(term: Column) -> Column:
    """A well-mixed number below 2**32: the middle of the product with 0x9E3779B97F4A7C15, by halves to stay in range."""
    low32 = F.lit(0xFFFFFFFF)
    high, low = F.shiftrightunsigned(term, 32), term.bitwiseAND(low32)
    return (high * 0x7F4A7C15 - low * 0x61C88647 + F.shiftright(low * 0x7F4A7C15, 32)).bitwiseAND(low32)


def _sums(found: Column) -> Column:
    """The hashes of terms by the whole lexicon and each thinned one; zero without any."""
    def total(chosen: Column) -> Column:
        summed = F.aggregate(chosen, F.lit(0).cast("long"), lambda s, x: s + x["mixed"])
        return F.shiftright(F.shiftleft(summed, 32), 32).cast("int")

    def thinned(pairs: Column, parts: int, shift: int) -> Column:
        part = lambda x: F.shiftrightunsigned(x["term"], shift).bitwiseAND(F.lit(parts - 1).cast("long"))
        return _once(F.filter(pairs, lambda x: part(x) < SUBSETS), lambda mine: F.array(*[
            total(F.filter(mine, lambda x: part(x) == i)) for i in range(SUBSETS)]))

    shifts = [sum(parts.bit_length() - 1 for parts in DEALT_INTO[:i]) for i in range(len(DEALT_INTO))]
    return _once(
        F.transform(found, lambda t: F.struct(t.alias("term"), _mixed(t).alias("mixed"))),
        lambda pairs: F.concat(F.array(total(pairs)), *[
            thinned(pairs, parts, shift) for parts, shift in zip(DEALT_INTO, shifts)]))


def told(text: Column, known: Lexicon, rare: Column | None = None, whole: Column | None = None) -> Column:
    """What ``fingerprints_of`` needs to know of a text.

    These are ``sums`` over the terms that are surely in the lexicon ``known``,
    ``others``, which have to be looked up, and ``alone``, a hash of all terms, or
    of the text itself if it has none; null is empty. ``alone`` stands for a text
    without a term in the lexicon.

    Without ``rare`` all terms that aren't common are looked up. For a document
    from which the lexicon was made, ``rare`` has its terms in ``known.rare``, and
    none is. For a text put together from such documents, ``rare`` has those of
    all of them, and terms are looked up unless they are in ``whole``, terms that
    the documents have.
    """
    common = F.array(*map(F.lit, known.common)) if known.common else _no_terms()

    def split(wanted: Column) -> Column:
        if rare is None:
            return F.struct(_no_terms().alias("sure"), wanted.alias("others"))
        if whole is None:
            return F.struct(F.array_except(wanted, rare).alias("sure"), _no_terms().alias("others"))
        return _once(F.array_except(wanted, whole), lambda others: F.struct(
            F.array_except(wanted, F.concat(rare, others)).alias("sure"), others.alias("others")))

    itself = F.xxhash64(F.coalesce(text, F.lit("")))
    return _once(terms(text), lambda found: _once(split(F.array_except(found, common)), lambda x: F.struct(
        _sums(x["sure"]).alias("sums"), x["others"].alias("others"),
        F.when(F.size(found) > 0, F.xxhash64(F.sort_array(found))).otherwise(itself).alias("alone"))))


def hashes(sums: Column, alone: Column) -> Column:
    """The fingerprint: ``sums``, null where there is no term, but ``alone`` for the whole lexicon."""
    instead = F.shiftright(alone, 32).cast("int")
    return F.transform(sums, lambda h, i: F.when(h != 0, h).when(i == 0, instead))


def fingerprints_of(rows: DataFrame, known: Lexicon, name: str) -> DataFrame:
    """``rows`` with what ``told`` says of a text in column ``name`` replaced by its fingerprint.

    ``rows`` must be stored, as they are read twice, and have a unique ``number``.
    A fingerprint is null where a thinned lexicon has no term of the text.
    """
    informative = known.informative
    if informative.count() <= BROADCAST_ROWS:
        informative = F.broadcast(informative)
    found = (rows.select("number", F.explode(F.col(name)["others"]).alias("term")).join(informative, "term")
             .groupBy("number").agg(F.collect_list("term").alias("__found")))
    others = [c for c in rows.columns if c != name]
    joined = rows.select(*others, F.col(name)["sums"].alias("__sums"), F.col(name)["alone"].alias("__alone")).join(
        found, "number", "left")
    wrapped = lambda a, b: F.shiftright(F.shiftleft(a.cast("long") + b, 32), 32).cast("int")
    added = F.when(F.col("__found").isNull(), F.col("__sums")).otherwise(
        F.zip_with("__sums", _sums(F.col("__found")), wrapped))
    return joined.select(*others, hashes(added, F.col("__alone")).alias(name))


def with_fingerprint(docs: DataFrame, known: Lexicon, text: str = "text", name: str = "hashes") -> DataFrame:
    """Add the fingerprint of a text column as ``name``, in place of a column that has this name."""
    split = run_copy(docs.select(F.struct("*").alias("row"), told(F.col(text), known).alias("found"))
                     .withColumn("number", F.monotonically_increasing_id()))
    done = fingerprints_of(split, known, "found")
    return done.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != name], F.col("found").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has terms; 1 for equal fingerprints."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False))))
    counted = F.array_compact(both)
    return F.size(F.filter(counted, lambda same: same)) / F.size(counted)


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: 8 hex digits per hash, dashes for a subset without terms."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(
        F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8)), F.lit("--------"))), "")
