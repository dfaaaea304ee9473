"""Prepare a corpus for training: drop poor, repeated and leaked documents, then encode what stays.

Each stage takes (spark, docs, folder of tables) and returns the documents
that it keeps; the last adds their token ids.  ``run`` writes each stage's
result to the cluster's shared folder and reads it back as the next one's
input, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, exact_dedup, quality, sentencepiece_codec, simhash
from paddock.session import run_id, shared_folder

NUMBERS = Decimal(10 ** 19)  # more than a 64-bit number can be
AFTER_ALL_IDS = Decimal(95 * 10 ** 17)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    judged = quality.judge_quality(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    return judged.where("good").select("row.*")


def with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(key, number, row): each row of ``docs`` with two keys of its own, as ids may be repeated or NULL.

    Keys are in the order of ids, with rows without an id last; numbers are in
    no order.  They are written once, so that every later read has the same.
    """
    number = F.monotonically_increasing_id()
    rank = F.coalesce(F.col("row.doc_id").cast("decimal(19,0)"), F.lit(AFTER_ALL_IDS))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), number.alias("number")).select(
        (rank * F.lit(NUMBERS) + F.col("number")).cast("decimal(38,0)").alias("key"), "number", "row")
    path = f"{shared_folder(spark)}/keyed-{run_id()}"
    keyed.write.parquet(path)
    return spark.read.schema(keyed.schema).parquet(path)


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The documents of ``rows`` whose ``key`` is not a ``doc_id`` of ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group with equal texts."""
    rows = with_keys(spark, docs)
    return without(rows, exact_dedup.find_copies(rows.select(F.col("key").alias("doc_id"), "row.text")).where("NOT kept"), "key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group: four-word shingles, at most 4 differing bits."""
    rows = with_keys(spark, docs)
    grouped = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    return without(rows, grouped.where("doc_id != component_id"), "key")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without an item of the benchmark."""
    rows = with_keys(spark, docs)
    texts = rows.select(F.col("number").alias("doc_id"), "row.text")
    return without(rows, decontamination.find_leaks(texts, spark.read.parquet(f"{folder}/benchmark.parquet")), "number")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with ``token_ids`` under the 32k piece vocabulary in ``$TOKENIZER_DIR``."""
    return sentencepiece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_folder(spark)}/corpus-{run_id()}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{target}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
