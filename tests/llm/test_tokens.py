"""Token operators against the public libraries and plain lists."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import tiktoken

from replenish.llm import bpe, wavelet
from replenish.llm.pretokens import PATTERN
from replenish.llm.token_counts import TokenCounter
from replenish.llm.wavelet import LibraryEncoder, WaveletMatrix


def odd_texts() -> list[str]:
    r = random.Random(3)
    return ["", " ", "a  ", "a   b", "\n \n x", "it 's", "a" * 3000, "<|endoftext|> x", "日本語🙂" * 40] + [
        "".join(r.choice("  ab\n\t'sé1.\x0b\xa0▁") for _ in range(r.randrange(200))) for _ in range(500)]


def test_bpe_equals_library(tokenizers):
    ranks = bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, texts = bpe.ByteBPE(ranks), odd_texts()
    got = [x.tolist() for ids, n in own.encode_texts(pa.array(texts)) for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == [library.encode_ordinary(t) for t in texts]
    assert [b"".join(own.tokens[i] for i in x).decode() for x in got] == texts


def test_library_encoder_equals_whole_texts(tokenizers):
    own, texts = LibraryEncoder(f"{tokenizers}/byte_bpe_50k.json"), odd_texts()
    want = [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in own(pa.array(texts))] == want


def test_counts_of_spliced_chunks(tokenizers):
    texts = odd_texts() + ["many words, and more " * 200]
    counter = TokenCounter(f"{tokenizers}/piece_bpe_32k.model", chunk=40, overlap=4)
    assert counter.counts(texts) == [len(x) for x in counter.model.encode(texts)]


def test_wavelet_matrix_answers_like_a_list():
    r = np.random.default_rng(2)
    for n in (0, 1, 511, 512, 3000):
        ids = r.integers(0, 60, n).astype(np.uint16)
        m = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes())
        assert m.ids().tolist() == ids.tolist()
        assert [m.access(i) for i in range(0, n, 97)] == ids[::97].tolist()
        for token in (0, 7, 59, 63, 64):
            places = np.flatnonzero(ids == token)
            assert m.count(token) == len(places)
            assert [m.locate(token, k) for k in range(0, len(places), 9)] == places[::9].tolist()


def test_written_shards_are_read_and_searched(spark, tokenizers, tmp_path):
    texts = odd_texts()
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(None, "no id"), (7, None), (9, "repeated id")]
    path, vocabulary = str(tmp_path / "ids"), f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    wavelet.write_shards(docs, vocabulary, path, segment_ids=700)
    assert spark.read.parquet(path).groupBy("shard").count().filter("count > 1").count()

    library = LibraryEncoder(vocabulary).tokenizer
    ids = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 0]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want, corpus = [], []
    for doc_id, text in ordered:
        want.append((doc_id, len(corpus), ids(text)))
        corpus += ids(text)
    got = wavelet.read_documents(spark, path).orderBy("start").collect()
    assert [(x.doc_id, x.start, np.frombuffer(x.ids, "<u4").tolist()) for x in got] == want

    places = [0, 1, 699, 700, len(corpus) - 1, len(corpus)]
    assert dict(wavelet.ids_at(spark, path, places).collect()) == {p: corpus[p] for p in places[:-1]}
    for token in (0, corpus[5], 50255):
        found = wavelet.occurrences(spark, path, token).collect()
        assert sorted(p for x in found for p in x.positions) == [i for i, t in enumerate(corpus) if t == token]
        assert all(x.n == len(x.positions) for x in found)


def test_shards_of_nothing(spark, tokenizers, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    wavelet.write_shards(none, f"{tokenizers}/byte_bpe_50k.json", str(tmp_path / "none"))
    assert wavelet.read_documents(spark, str(tmp_path / "none")).collect() == []
