"""The corpus operators applied to a folder of corpus tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet`` and returns
one row per document, vector or finding.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm import (
    bpe,
    chat_format,
    importance,
    log_bilinear,
    mixing,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    vector_codes,
    wavelet,
)
from replenish.llm.common import evaluated, read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    judged = quality_rules.quality_verdicts(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return judged.select(
        "row.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("uses")).cast("long").alias("taken"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output and digest what was read."""
    done = evaluated(chat_format.format_conversations(turns), ["conv_id", "valid", "segments"],
                     formatted=chat_format.formatted_text())
    trained = chat_format.unescape(F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""), chat_format.ChatTemplate())
    read = evaluated(done, ["conv_id", "valid", "formatted"],
                     turns=chat_format.read_back(F.col("formatted")), trained=trained)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        "valid")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes that they decode to, as digests."""
    done = bpe.round_trips(read_table(spark, folder, "documents"),
                           f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None,
                              limit: int = 4096) -> DataFrame:
    """Exact token counts of every document, and which exceed a context of ``limit`` tokens."""
    count = token_counts.counter(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token-id shards to the shared folder, and read them back as checksums."""
    path = f"{spark.sparkContext.getCheckpointDir()}/token-ids-{uuid.uuid4().hex}"
    wavelet.write_shards(read_table(spark, folder, "documents"),
                         f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", path)
    return wavelet.read_documents(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every long token in the documents and whether the forest takes it for a secret."""
    found = secret_scan.findings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "place", "candidate", *secret_scan.FEATURES, "secret")


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts, and draw a twentieth of those with enough words."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a code of four bytes, with its squared error and that of its label."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    errors = coded.select(
        "row.vec_id", "row.label", vector_codes.code_text(F.col("codes")).alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"))
    return vector_codes.with_group_total(errors, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a language model that learned from six of seven, and by word counts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = log_bilinear.score(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
