"""Prepare a training corpus: filter, deduplicate, remove secrets, mix sources, encode.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables. ``run`` stores every stage's result in the shared
folder before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm import bpe, mixing, quality_rules, secret_scan, simhash
from replenish.llm.common import checkpoint, lookup, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    judged = quality_rules.quality_verdicts(docs, read_table(spark, sf_dir, "labels"))
    return judged.filter("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, or any if none has one.

    Rows are told apart by a number that is stored with them, so ids may be null or repeated.
    """
    rows = checkpoint(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    order = F.struct(F.col("row.doc_id").isNull().alias("without_id"), "row.doc_id", "number")
    grouped = simhash.near_duplicates(rows.select(order.alias("doc_id"), "row.text"))
    copies = checkpoint(grouped.filter("doc_id.number <> component_id.number").select("doc_id.number"))
    return rows.join(lookup(copies), "number", "left_anti").select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts by a mark."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target, repeated where a source is short."""
    return mixing.repeated(mixing.mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    return bpe.round_trips(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_copies),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
