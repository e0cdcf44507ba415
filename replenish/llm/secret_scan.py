"""Secret scan: find what may be a secret, and let a random forest remove the false positives.

Candidates are runs of 16 or more characters that keys are made of, values of
any length and characters behind a word that announces a secret, and passwords
inside URLs. Most are harmless: long words, checksums, order numbers, paths,
words that tell about a password. A random forest, trained
on labelled findings, decides by the candidate's length and mix of characters,
by how much of it consists of dictionary words, and by the path and words around
it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.common import checkpoint, evaluated, lookup, words

CANDIDATE = r"[A-Za-z0-9+/=_\-]{16,}"
#: Words that announce a secret, and words that announce other long tokens.
SECRET_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private|credential|bearer|auth"
OTHER_WORDS = r"(?i)commit|sha\d|md5|hash|checksum|digest|etag|uuid|guid|order|invoice|build|revision|version"
#: Characters before a candidate's word, and before the candidate, that can lead to it.
REACH = 200
#: A value behind an announcing word with = or :, up to a quote or blank, in the last word of a text. The name that
#: the word begins has at most 99 more characters, so that a long word isn't read again from each of its places.
ASSIGNED = (rf"""(?:{SECRET_WORDS})[\w.\-]{{0,99}}["'\])]{{0,9}}\s*[=:][=:>]*\s*["']?"""
            r"""([^\s"']*[^\s"',;.)\]}])(?!\S*\s)""")
URL_PASSWORD = r"://[^\s:/?#@]*:([^\s/?#]+)@"
#: Documents in which a word must occur to count as a dictionary word.
DICTIONARY_DOCUMENTS = 3
FEATURES = ["length", "transitions", "digits", "upper", "distinct_chars", "dictionary", "in_path",
            "secret_word", "other_word", "assigned"]
MARK = "[secret removed]"


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per candidate.

    ``row`` holds the columns of ``docs`` without the text, which would come back with each of its
    candidates; ``text_hash`` stands for it. ``place`` is the number of the candidate's word, ``in_path``
    whether that looks like a path, and ``context`` the end of what leads to the candidate.
    """
    others = F.struct(*[c for c in docs.columns if c != text]).alias("row")
    split = evaluated(docs.select(others, F.xxhash64(text).alias("text_hash"), text), ["row", "text_hash"], w=words(F.col(text)))
    # An = or : is in the word itself or ends the word before.
    sign = lambda x: x.contains("=") | x.contains(":")
    before = lambda i: F.right(F.array_join(F.slice("w", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), " "), F.lit(REACH))
    near = split.select("row", "text_hash", F.inline(F.filter(F.transform("w", lambda x, i: F.when(
        ((F.length(x) >= 16) & x.rlike(CANDIDATE)) | sign(x) | sign(F.coalesce(F.get("w", i - 1), F.lit(""))),
        F.struct(i.alias("place"), x.alias("word"), before(i).alias("before")))), lambda found: found.isNotNull())))
    every = lambda c, pattern, group: F.regexp_extract_all(c, F.lit(pattern), F.lit(group))
    said = F.concat_ws(" ", "before", "word")
    end_of = lambda c: F.right(c, F.lit(REACH))
    # The whole match ends with the value (and in a URL with @), so what is before the value leads to it.
    led = lambda c, pattern, end: F.zip_with(every(c, pattern, 0), every(c, pattern, 1), lambda m, v: F.struct(
        v.alias("candidate"), end_of(F.concat_ws(" ", "before", F.left(m, F.length(m) - F.length(v) - end))).alias("context")))
    long = evaluated(near, ["row", "text_hash", "place", "word", "before"], long=every(F.col("word"), CANDIDATE, 0),
                     led=F.concat(led(said, ASSIGNED, 0), led(F.col("word"), URL_PASSWORD, 1)),
                     in_path=F.col("word").rlike(r"://|^[./~]|/.*/|\.\w{2,4}$"))
    both = F.concat(
        F.transform("long", lambda c: F.struct(c.alias("candidate"), end_of(F.concat_ws(
            " ", "before", F.left("word", F.position(c, F.col("word")) - 1))).alias("context"))),
        F.filter("led", lambda x: ~F.array_contains("long", x["candidate"])))
    return long.select("row", "text_hash", "place", "in_path", F.inline(both))


def _parts(candidate: Column) -> Column:
    """The runs of letters that may be words."""
    return F.regexp_extract_all(F.lower(candidate), F.lit("[a-z]{3,}"), F.lit(0))


def dictionary(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """``word``: those parts of the candidates that are words of several documents."""
    parts = checkpoint(found.select(F.explode(_parts(F.col("candidate"))).alias("word")).distinct())
    used = docs.select(F.explode(F.array_distinct(words(F.lower(text)))).alias("word")).filter(F.length("word") >= 3)
    return (used.join(lookup(parts), "word", "left_semi").groupBy("word").count()
            .filter(F.col("count") >= DICTIONARY_DOCUMENTS).select("word"))


def with_features(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """Add FEATURES to the rows of ``candidates``."""
    c = F.col("candidate")
    covered = (found.select("candidate").distinct().withColumn("word", F.explode(_parts(c)))
               .join(known_words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered")))
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / F.length(c)
    context = F.col("context")
    return found.join(covered, "candidate", "left").select(
        *[found[name] for name in found.columns if name != "in_path"], F.length(c).cast("double").alias("length"),
        share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)").alias("transitions"),
        share(r"\d").alias("digits"), share("[A-Z]").alias("upper"),
        F.size(F.array_distinct(F.split(c, ""))).cast("double").alias("distinct_chars"),
        (F.coalesce("covered", F.lit(0)) / F.length(c)).alias("dictionary"),
        F.col("in_path").cast("double").alias("in_path"),
        context.rlike(SECRET_WORDS).cast("double").alias("secret_word"),
        context.rlike(OTHER_WORDS).cast("double").alias("other_word"),
        context.rlike(r"""[=:]\s*["']?$""").cast("double").alias("assigned"))


def train(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """A random forest over FEATURES; ``secret`` is 1 for true findings and 0 for false ones."""
    rows = checkpoint(labelled.select(*FEATURES, F.col("secret").cast("double").alias("secret")).na.drop())
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=40, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def starter_findings(spark: SparkSession, n: int = 9000) -> DataFrame:
    """Labelled findings to start with, until a team has reviewed its own: ``text`` and ``secret``.

    All are made up from hashes of row numbers: keys of common shapes behind
    words that announce them or none, harmless tokens of several kinds, and in
    every third row a password or a harmless word behind an announcing word or in a URL.
    """
    h = lambda k: F.md5(F.concat_ws("-", "id", F.lit(k)))
    pick = lambda k, options: F.element_at(F.array(*map(F.lit, options)), (
        F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(options))) + 1).cast("int"))
    base64 = F.translate(F.base64(F.unhex(F.concat(h(1), h(2)))), "=", "")
    fill = pick(3, ["and the note says", "see below for the", "dans le texte", "in der Datei", "para el", "with a"])
    quote = pick(4, ['"', "'", ""])
    key = F.concat(pick(5, ["token", "api_key", "secret", "password", "access_key", "auth"]), pick(6, [" = ", "=", ": "]))
    secret = F.concat(F.when(F.pmod("id", F.lit(10)) < 9, key).otherwise(F.lit("")), quote, pick(7, ["", "", "key-", "sk_"]),
                      F.element_at(F.array(h(1), F.concat(h(1), F.left(h(2), F.lit(8))), base64, F.upper(F.left(base64, F.lit(20)))),
                                   (F.pmod(F.xxhash64("id", F.lit(8)), F.lit(4)) + 1).cast("int")), quote)
    syllables = F.concat(*[pick(10 + k, ["tion", "ver", "ment", "the", "lich", "ando", "re", "ing", "ou", "sch"])
                           for k in range(8)])
    word = F.left(syllables, pick(19, [16, 17, 18, 20, 24]))
    number = F.lpad(F.abs(F.xxhash64("id")).cast("string"), 19, "4")
    harmless = F.element_at(F.array(
        F.concat(word, pick(20, ["", ",", "."])), F.concat(F.initcap(syllables), F.lit("_"), syllables),
        F.left(number, F.lit(16)), number,
        F.concat(pick(21, ["commit ", "sha256 ", "md5: ", "etag = ", "build ", "checksum: "]), h(1), F.left(h(2), F.lit(8))),
        F.concat(pick(22, ["https://example.com/", "/usr/share/", "./src/"]), syllables, F.lit("/"), syllables, F.lit(".html")),
        F.concat(pick(23, ["order ", "uuid ", "invoice: "]), F.left(h(1), F.lit(8)), F.lit("-"), F.left(h(2), F.lit(12))),
        F.concat(F.upper(word), pick(24, ["", "!", "."])), F.concat(F.initcap(word), pick(24, ["", "!", "."]))),
        (F.pmod(F.xxhash64("id", F.lit(9)), F.lit(9)) + 1).cast("int"))
    # Plain text speaks of passwords too, and other tokens can stand behind a real key.
    harmless = F.concat(pick(25, ["", "", "", "the password of ", "a token and ", "secret\" "]), harmless)
    # Passwords: a word with digits, with signs too, or random characters; else words and blanks to be filled in.
    name = pick(30, ["hunter", "Summer", "dragon", "Tr0ub4dor", "s3cret", "monkey", "adm1n", "Pa55w0rd", "blue", "qwerty"])
    digits = F.pmod(F.xxhash64("id", F.lit(31)), F.lit(10_000)).cast("string")
    password = F.element_at(F.array(
        F.concat(name, digits), F.concat(name, pick(32, ["&", "!", "#", "_", "$", "%"]), digits),
        F.concat(F.left(base64, pick(33, [6, 8, 10, 12])), digits), F.concat(F.left(h(1), F.lit(7)), pick(34, ["!", "x", "?", "*"]))),
        (F.pmod(F.xxhash64("id", F.lit(35)), F.lit(4)) + 1).cast("int"))
    plain = pick(36, ["required", "the", "string", "None", "null", "a", "see", "your", "is", "please", "changed", "Optional",
                      "****", "${PASSWORD}", "<password>", "it", "forgotten", "must", "and", "for", "str", "true", "password"])
    announced = F.concat(pick(37, ["password", "pwd", "passwd", "Password", "token", "secret", "db_password", "auth"]),
                         pick(38, [": ", "=", " = ", ":"]))
    url = F.concat(pick(39, ["postgres", "https", "mysql", "ftp", "redis", "amqp"]), F.lit("://"), pick(40, ["app", "root", "user", ""]), F.lit(":"))
    in_url = F.pmod(F.xxhash64("id", F.lit(41)), F.lit(3)) == 0
    short = lambda value, blank: F.when(in_url, F.concat(url, blank, F.lit("@db.example.com/x"))).otherwise(
        F.concat(announced, quote, value, quote))
    third = F.pmod("id", F.lit(3)) == 0
    secret = F.when(third, short(password, password)).otherwise(secret)
    harmless = F.when(third, short(plain, pick(42, ["****", "${PASSWORD}", "<password>", "password", "$PASS", "{}"]))).otherwise(harmless)
    rows = spark.range(n).withColumn("secret", F.pmod(F.xxhash64("id", F.lit(0)), F.lit(2)).cast("int"))
    return rows.select("secret", F.concat_ws(
        " ", fill, F.when(F.col("secret") == 1, secret).otherwise(harmless), F.lit("and so on")).alias("text"))


def findings(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Every candidate of every text with FEATURES and ``secret``, the forest's verdict.

    ``labelled`` has texts with candidates (``text``) and whether these are
    secrets (``secret``); by default the starter findings. Null and empty texts
    have no candidates.
    """
    spark = docs.sparkSession
    found = checkpoint(candidates(docs, text))
    examples = candidates(starter_findings(spark) if labelled is None else labelled)
    known = checkpoint(dictionary(docs, found.select("candidate").union(examples.select("candidate")), text))
    forest = train(with_features(examples, known).withColumn("secret", F.col("row.secret")))
    judged = forest.transform(with_features(found, known))
    return judged.select(*[c for c in found.columns if c != "in_path"], *FEATURES, (F.col("prediction") == 1).alias("secret"))


def _pattern(secret: Column) -> Column:
    """A regular expression for the places where a secret is taken out.

    Long ones are taken out everywhere, and short ones with letters and digits
    wherever they stand alone. Others may also be plain words or numbers of
    the text and are taken out only behind = or :.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    end = F.lit(r"(?![\p{L}\p{N}])")
    return (F.when(F.length(secret) >= 16, quoted)
            .when(secret.rlike(r"\p{L}") & secret.rlike(r"\d"), F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, end))
            .otherwise(F.concat(quoted, F.lit(r"""(?<=[=:>]\s{0,99}["']?"""), quoted, F.lit(")"), end)))


def redact(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text") -> DataFrame:
    """``docs`` with MARK in place of every secret; ``n_chars``, if there, follows the text.

    Findings are matched by a hash of the text, so ids may be null or repeated.
    """
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate"))))
    secrets = checkpoint(findings(docs.select(F.lit(0).alias("all"), text), labelled, text).filter("secret").groupBy(
        "text_hash").agg(longest_first.alias("secrets")))
    marked = docs.select(F.struct("*").alias("row")).join(
        lookup(secrets), F.xxhash64(F.col("row")[text]) == F.col("text_hash"), "left")
    any_secret = F.array_join(F.transform("secrets", lambda s: _pattern(s["candidate"])), "|")
    clean = F.when(F.col("secrets").isNull(), F.col("row")[text]).otherwise(
        F.regexp_replace(F.col("row")[text], any_secret, F.lit(MARK)))
    out = evaluated(marked, ["row"], clean=clean)
    new = {text: F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return out.select(*[F.when(F.col("clean").isNotNull(), new[c]).otherwise(F.col("row")[c]).alias(c) if c in new
                        else F.col("row")[c].alias(c) for c in docs.columns])
