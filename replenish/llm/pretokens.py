"""Encode texts by their words, so that each distinct one is encoded once.

Byte-level BPE splits a text by a pattern and merges within the pieces only,
so a text's ids are the ids of its pieces in order. No piece goes on past a
space, except in a run of white space: a text can thus be cut before its
spaces first, and the pattern has to run over new words only.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The split pattern of the public byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space inside or at the end of white space, which may belong to a longer piece.
_WHITE = r"[\s\x0B\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
INNER_SPACE = f"{_WHITE} (?:{_WHITE}|$)"

#: Words remembered at most; beyond it the memory starts anew, which costs time only.
REMEMBERED = 400_000
#: Bytes of text that are encoded together.
BATCH_BYTES = 4_000_000


class Store:
    """Sequences of ids one after another; each is known by its place."""

    def __init__(self, kind: np.dtype):
        self.ids, self.used = np.empty(1 << 16, kind), 0
        self.begins, self.lengths, self.n = np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int64), 0

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Append sequences and return their places."""
        grown = lambda old, size: old if size <= len(old) else np.concatenate([old[:size], np.empty(size, old.dtype)])
        self.ids = grown(self.ids, self.used + len(ids))
        self.begins, self.lengths = (grown(x, self.n + len(lengths)) for x in (self.begins, self.lengths))
        places = np.arange(self.n, self.n + len(lengths))
        self.ids[self.used:self.used + len(ids)] = ids
        self.begins[places] = self.used + np.cumsum(lengths) - lengths
        self.lengths[places] = lengths
        self.used, self.n = self.used + len(ids), self.n + len(lengths)
        return places

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``places`` in turn, and how many each has."""
        lengths = self.lengths[places]
        at = np.repeat((self.begins[places] - np.cumsum(lengths) + lengths).astype(np.int32), lengths)
        at += np.arange(len(at), dtype=np.int32)
        return self.ids[at], lengths


def _sums(amounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the next ``counts[0]`` amounts, of the next ``counts[1]`` and so on."""
    total = np.concatenate([[0], np.cumsum(amounts)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class PieceEncoder:
    """Texts to arrays of ids; ``encode_new`` gives the ids of distinct pieces, joined, and how many each has.

    ``pattern`` must treat spaces as PATTERN does.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kind: type,
                 pattern: str = PATTERN, remembered: int = REMEMBERED, batch_bytes: int = BATCH_BYTES):
        self.encode_new, self.kind, self.split = encode_new, np.dtype(kind), regex.compile(pattern).findall
        self.remembered, self.batch_bytes = remembered, batch_bytes
        self.places: dict[str, int] = {}  # by word, without the space before it
        self.store = Store(self.kind)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of texts, in order: their ids one after another, and how many each has. Null is empty."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < len(texts):
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + self.batch_bytes, side="right")))
            yield self._encode(texts[begin:end])
            begin = end

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.places) > self.remembered:
            self.places, self.store = {}, Store(self.kind)
        whole = pc.match_substring_regex(texts, INNER_SPACE)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        offsets = cut.offsets.to_numpy().astype(np.int64) - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        # No space stands before the start of a text; texts with inner spaces are all start.
        starts = [words[c] for c in codes[offsets[:-1]]]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            starts[i] = texts[i].as_py()
        places = self._places(words)[codes]
        places[offsets[:-1]] = self._joined(starts)
        ids, lengths = self.store.gather(places)
        return ids, _sums(lengths, np.diff(offsets))

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word with a space before it are stored."""
        found = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(found < 0)
        if len(new):
            missing = [words[i] for i in new]
            found[new] = self._joined(" " + w for w in missing)
            self.places.update(zip(missing, found[new].tolist()))
        return found

    def _joined(self, texts: Iterable[str]) -> np.ndarray:
        """Where the ids of each text are stored; those of a single piece are stored once."""
        flat: list[str] = []
        counts = array("q")
        for text in texts:
            if text[1:].isalpha() and text[0] == " ":  # letters are one piece
                flat.append(text)
                counts.append(1)
            else:
                pieces = self.split(text)
                flat += pieces
                counts.append(len(pieces))
        counts = np.array(counts)
        distinct = dict.fromkeys(flat)
        known = self.places.get
        for p in distinct:
            distinct[p] = known(p[1:], -1) if p[0] == " " else -1
        unknown = [p for p, place in distinct.items() if place < 0]
        distinct.update(zip(unknown, self.store.add(*self.encode_new(unknown)).tolist()))
        places = np.fromiter(map(distinct.__getitem__, flat), np.int64, len(flat))
        several = counts != 1
        out = np.empty(len(counts), np.int64)
        of_single = np.repeat(~several, counts)
        out[~several] = places[of_single]
        ids, lengths = self.store.gather(places[~of_single])
        out[several] = self.store.add(ids, _sums(lengths, counts[several]))
        return out
