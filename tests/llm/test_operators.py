"""Source mixing, fingerprints, secret scan, WARC records and learned rules on small rows made up for the tests."""

from __future__ import annotations

import gzip
import random
import re
import time
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from replenish.llm import fingerprints, mixing, quality_rules, secret_scan, warc


def test_mix_meets_targets_without_overuse(spark):
    r = random.Random(1)
    docs = [(i, r.choice(["a", "a", "a", "b", "c", None]), "w " * r.randrange(1, 9)) for i in range(900)]
    docs += [docs[0], (901, "a", None), (902, "b", ""), (None, "c", "no id")]
    rows = spark.createDataFrame(docs, "doc_id long, source string, text string")
    got = mixing.mix(rows).selectExpr("row.source", "size", "source_size", "target", "uses").collect()
    assert len(got) == len(docs)
    by_source = defaultdict(list)
    for x in got:
        assert 0 <= x.uses <= 2
        by_source[x.source].append(x)
    total = sum(x.size for x in got)
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert group[0].source_size == sum(x.size for x in group)
        assert abs(sum(x.size * x.uses for x in group) - group[0].target) <= 8  # one document's words
    assert mixing.mix(rows.limit(0)).count() == 0


def test_mix_can_end_between_equal_rows(spark):
    docs = [(7, "a", "one two three four")] * 500 + [(i, "a", "w " * 5) for i in range(100, 140)]
    docs += [(i, "b", "w " * 6) for i in range(200, 500)] + [(None, "c", "no id here")] * 400
    got = mixing.mix(spark.createDataFrame(docs, "doc_id long, source string, text string"), share=0.7)
    by_source = defaultdict(list)
    for x in got.selectExpr("row.source", "size", "source_size", "target", "uses").collect():
        assert 0 <= x.uses <= 2
        by_source[x.source].append(x)
    assert {k: len(v) for k, v in by_source.items()} == {"a": 540, "b": 300, "c": 400}
    for group in by_source.values():
        assert group[0].source_size == sum(x.size for x in group)
        assert abs(sum(x.size * x.uses for x in group) - group[0].target) <= 6  # one document's words


def test_fingerprints_ignore_order_and_repeats(spark):
    r = random.Random(2)
    texts = [" ".join(r.choice("abcdefghijklmnop") * 3 for _ in range(12)) for _ in range(60)]
    texts += [" ".join(reversed(texts[0].split())), texts[0] + " " + texts[0], texts[1], "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    known = fingerprints.lexicon(docs)
    got = {x.doc_id: list(x.hashes) for x in fingerprints.with_fingerprint(docs, known).collect()}
    assert got[0] == got[60] == got[61]
    assert got[1] == got[62]
    assert got[63] == got[64]
    assert len({tuple(h) for h in got.values()}) > 30


@pytest.mark.parametrize("common", [200_000, 20])  # with few common terms, the others are looked up by a join
def test_every_informative_term_counts(spark, monkeypatch, common):
    monkeypatch.setattr(fingerprints, "BROADCAST_ROWS", common)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz"]
    texts = [" ".join(words[(i + k) % 64] for k in (0, 1, 3)) for i in range(64)] + ["as at as at", "as"]
    docs = spark.createDataFrame([(i, t + " everywhere") for i, t in enumerate(texts)], "doc_id int, text string")
    got = {x.doc_id: tuple(x.hashes) for x in fingerprints.with_fingerprint(docs, fingerprints.lexicon(docs)).collect()}
    assert len({h[0] for h in got.values()}) == len({frozenset(t.split()) for t in texts})
    one = {w: h for w, h in fingerprints.with_fingerprint(
        spark.createDataFrame([(w,) for w in words], "text string"), fingerprints.lexicon(docs)).select("text", "hashes").collect()}
    whole = lambda x: sum(one[w][0] for w in set(x.split())) % 2**32
    assert all(got[i][0] % 2**32 == whole(t) for i, t in enumerate(texts))


def test_documents_of_the_lexicon_need_no_lookup(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.randrange(8))) + " everywhere" for _ in range(200)] + ["", None]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")  # ids repeat
    known = fingerprints.lexicon(docs, key=F.col("doc_id"))
    rare = known.rare.groupBy(F.col("key").alias("doc_id")).agg(F.collect_list("term").alias("rare"))
    noted = docs.join(rare, "doc_id", "left").withColumn("rare", F.coalesce("rare", F.array().cast("array<long>")))
    told = noted.withColumn("found", fingerprints.told(F.col("text"), known, F.col("rare")))
    assert told.filter("size(found.others) > 0").count() == 0
    own = told.select("doc_id", "text", fingerprints.hashes(F.col("found.sums"), F.col("found.alone")).alias("hashes"))
    looked_up = fingerprints.with_fingerprint(docs, known)
    assert "Python" not in looked_up._jdf.queryExecution().toString()
    key = lambda x: (x.doc_id, x.text or "", str(x.hashes))
    assert sorted(map(key, own.collect())) == sorted(map(key, looked_up.collect()))


def test_edited_texts_of_a_rare_language_look_alike(spark):
    r = random.Random(8)
    made = lambda letters, n: ["".join(r.choices(letters, k=6)) for _ in range(n)]
    common, rare = made("abcdefgh", 300), made("stuvwxyz", 80)
    texts = [" ".join(r.sample(common, 20)) for _ in range(3000)] + [" ".join(r.sample(rare, 40)) for _ in range(12)]
    texts += [t.rsplit(" ", 2)[0] for t in texts[3000:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = fingerprints.with_fingerprint(docs, fingerprints.lexicon(docs)).filter("doc_id >= 3000")
    pairs = found.alias("a").join(found.alias("b"), F.expr("a.doc_id + 12 = b.doc_id"))
    near = [x[0] for x in pairs.select(fingerprints.likeness(F.col("a.hashes"), F.col("b.hashes"))).collect()]
    assert len(near) == 12 and min(near) > 0.4


def test_secrets_are_taken_out_and_plain_text_stays(spark):
    # Made-up credentials.
    key = "".join(random.Random(3).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = [f"the api_key = {key} is set", "see docs/internationalization/configuration for an ordinary explanation",
             None, "", f"password: {key}\npassword: {key}", "STOP THE UNBELIEVABLETHINGS!! NOW. Verschlechterungen come",
             "the password is in 4785380592391139 as agreed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {x.doc_id: x.text for x in secret_scan.redact(docs).collect()}
    assert len(got) == len(texts)
    assert key not in got[0] and got[0].startswith("the api_key") and got[0].endswith("is set")
    assert key not in got[4]
    assert [got[i] for i in (1, 2, 3, 5, 6)] == [*texts[1:4], *texts[5:]]


def test_short_passwords_are_taken_out(spark):
    # Made-up credentials.
    texts = ["password: hunter2 is what hunter23 and hunter2 use", "set pwd = Tr0ub4dor&3 first", "at postgres://app:s3cret@db/x now",
             """{"user": "x", "db_password":"k9!fLq2", "n": 1}""", "the password: required, the token: a string",
             "see http://host:8080/path and note: nothing else", "password:\n  Summer2019! and more",
             "password = abcdefgh12345678&ijkl!mnop9 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {x.doc_id: x.text for x in secret_scan.redact(docs).collect()}
    m = secret_scan.MARK
    assert got == dict(enumerate([
        f"password: {m} is what hunter23 and {m} use", f"set pwd = {m} first", f"at postgres://app:{m}@db/x now",
        f"""{{"user": "x", "db_password":"{m}", "n": 1}}""", texts[4], texts[5], f"password:\n  {m} and more",
        f"password = {m} here"]))


@pytest.mark.parametrize("text", [
    "\n".join(f"{i:064x}  file{i}.txt" for i in range(5000)), "auth" * 100_000, "abcdefghijklmnop." * 6000, "token=" * 60_000])
def test_candidates_of_long_lists_and_words_stay_small(spark, text):
    start = time.monotonic()
    found = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    kept = found.selectExpr("sum(length(context) + length(candidate)) AS n", "count(*) AS rows").first()
    assert kept.rows and kept.n <= 2 * len(text) + 400 * kept.rows
    assert time.monotonic() - start < 60


def test_warc_records_refer_to_their_response(spark):
    page = ("<html><head><title>A &amp; B</title></head><body><p>One</p><script>no</script><p>Two"
            "<a href='/next'>x</a></p></body></html>")
    message = ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + page).encode()
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://h/a", "2024-01-01", message), (None, None, None, None)],
                                 "record_id string, target_uri string, date string, message binary")
    got = {(x.refers_to, x.warc_type): x for x in warc.derivatives(rows).collect()}
    assert set(got) == {("<urn:uuid:1>", "metadata"), ("<urn:uuid:1>", "conversion"), ("", "metadata")}
    text, meta = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text.block == "One\nTwox" and text.source_headers["x-a"] == "1, 2"
    assert "title: A & B\r\n" in meta.block and "outlink: http://h/next\r\n" in meta.block
    assert text.source_digest == meta.source_digest == warc.digest(page.encode())
    for x in got.values():
        head, _, rest = bytes(x.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[:length].decode() == x.block and rest[length:] == b"\r\n\r\n"


@pytest.mark.parametrize("encoding", ["gzip", "deflate", "raw deflate", "chunked", "chunked gzip", "said but not done", "cut"])
def test_packed_payloads_are_read(encoding):
    page = b"<p>One</p>" * 9000
    packed = {"deflate": zlib.compress(page), "raw deflate": zlib.compress(page, wbits=-15)}.get(encoding, gzip.compress(page))
    packed = {"chunked": page, "said but not done": page, "cut": packed[:-9]}.get(encoding, packed)
    headers = "Content-Encoding: " + ("deflate" if "deflate" in encoding else "identity" if encoding == "chunked" else "gzip")
    sent = packed
    if "chunked" in encoding:
        headers += "\r\nTransfer-Encoding: chunked"
        cut = [packed[i:i + 70] for i in range(0, len(packed), 70)]
        sent = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in cut) + b"0\r\n\r\n"
    message = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + sent
    conversion = list(warc.derive("<urn:uuid:1>", "http://h/", "", message))[1]
    assert set(conversion[9].split("\n")) == {"One"} and (encoding == "cut" or conversion[9].count("One") == 9000)
    assert conversion[7] == warc.digest(packed)


def test_odd_pages():
    assert warc.read_page("") == ("", None, [])
    assert warc.read_page("a < b <3 c <!-- no --> d <!-- e") == ("a < b <3 c d <!-- e", None, [])
    assert warc.read_page("<head><title>T\n&lt;</title><style>x</style>no<p>yes<script>never closed") == (
        "yesnever closed", "T <", [])
    assert warc.read_page("<noscript>no<a class=x HREF = y?a=1&amp;b=2>no</a></noscript>y<a data-href=n>e</a>s<a href=''>") == (
        "yes", None, ["y?a=1&b=2", ""])


@pytest.mark.parametrize("piece", ["<!--", "<a ", "<a href='", "<script>", "<svg>", "<title>", "<p", "<", "</script ", "<svg></svg>"])
def test_broken_pages_take_time_in_line_with_their_size(piece):
    start = time.process_time()
    warc.read_page(piece * (1_000_000 // len(piece)))
    warc.read_page(piece * (1_000_000 // len(piece)) + ">")
    assert time.process_time() - start < 10


def test_rules_learned_from_labels_judge_held_out_texts(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(2, 9)))

    def text(good: bool) -> str:
        return " ".join(word() if good or r.random() < 0.5 else "#|<>" for _ in range(80))

    texts = [(i, text(i % 2 == 0), i % 2 == 0) for i in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, body string, good boolean")
    labels = spark.createDataFrame([(i, int(ok)) for i, _, ok in texts[:400]], "doc_id long, quality int")
    judged = quality_rules.quality_verdicts(docs, labels, "body").selectExpr("row.*", "kept").filter("doc_id >= 400").collect()
    assert len(judged) == 400
    assert sum(x.good == x.kept for x in judged) >= 380


def test_one_symbol_in_a_long_clean_text_is_no_reason_to_reject(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(2, 9)))
    texts = [(i, " ".join(word() if i % 10 or k % 3 else "#" for k in range(90)), int(i % 10 > 0)) for i in range(600)]
    clean = " ".join(word() for _ in range(200))
    docs = spark.createDataFrame([t[:2] for t in texts] + [(600, clean + " R&D"), (601, clean + " 50%")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, ok) for i, _, ok in texts], "doc_id long, quality int")
    kept = {x.doc_id: x.kept for x in quality_rules.quality_verdicts(docs, labels).select("row.doc_id", "kept").collect()}
    assert kept == {i: bool(ok) for i, _, ok in texts} | {600: True, 601: True}
