"""Find documents whose texts are the same but for white space.

The 64-bit hashes that occur more than once form an extendible-hash index: a
directory of hash prefixes whose overfull buckets are split, the directory
doubling each time, until a bucket holds a bounded number of hashes.  One task
owns each bucket, that is, a range of hashes.  It reads the bucket's texts in
the order of their hashes, chains those that share a hash, finds the copies
among them by comparing bytes, and writes the bucket to the shared folder.
Each document is then looked up there.

Copies are combined where they are read, so a text that fills a third of the
table reaches its owner as a few rows.  Hashes with more than a millionth of
all rows, of which there can't be over a million, are sent to all tasks, which
then pass on only texts that have them.  Small tables have no others; in large
ones the texts with rarer hashes are found by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir, run_id, shared_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
DIRECTORY_BITS = 16  # buckets that a full directory can't split further are still read as a stream
BUCKET_HASHES = 5_000
SENT_HASHES = 1_000_000
SPREAD = 16  # rows in which a very frequent text may reach its owner


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def bucket_depths(hashes: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> dict[int, int]:
    """For each full-length prefix the depth of its bucket: the leading bits that the bucket's hashes share.

    ``hashes`` counts hashes by ``bits``-long prefix.  Hashes are spread
    evenly, so beyond ``capacity`` x 2^bits of them all buckets grow alike.
    """
    depths, overfull, depth = {}, {0: sum(hashes.values())}, 0
    members = {0: list(hashes)}
    while overfull:
        split: dict[int, list[int]] = {}
        for bucket in overfull:
            if overfull[bucket] <= capacity or depth == bits:
                depths.update(dict.fromkeys(members[bucket], depth))
                continue
            for prefix in members[bucket]:
                split.setdefault(prefix >> (bits - depth - 1), []).append(prefix)
        members, depth = split, depth + 1
        overfull = {bucket: sum(hashes[p] for p in prefixes) for bucket, prefixes in members.items()}
    return depths


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a bucket, whose rows (hash, content, keep_id, group_size) come in the order of hashes.

    Only the texts of one hash are held at a time.
    """
    names = ["hash", "text_sha256", "keep_id", "group_size"]
    current, chain, kind = None, [], None

    def entries(links: list[tuple]) -> pa.RecordBatch:
        columns = zip(*((h, sha256(text).hexdigest(), keep, size) for h, text, keep, size in links))
        return pa.RecordBatch.from_arrays([
            pa.array(column, of) for column, of in zip(columns, (pa.int64(), pa.string(), kind, pa.int64()))], names)

    for batch in batches:
        closed, kind = [], batch["keep_id"].type
        for key, text, keep, size in zip(*(batch[n].to_pylist() for n in ("hash", "content", "keep_id", "group_size"))):
            if key != current:
                closed.extend(chain)
                current, chain = key, []
            for place, (_, other, least, count) in enumerate(chain):
                if other == text:
                    ids = [i for i in (least, keep) if i is not None]
                    chain[place] = (key, text, min(ids, default=None), count + size)
                    break
            else:
                chain.append((key, text, keep, size))
        if closed:
            yield entries(closed)
    if chain:
        yield entries(chain)


def repeated_texts(texts: DataFrame, crowded: DataFrame, rows: int, sent: int) -> DataFrame:
    """The rows of ``texts`` whose hash is in ``crowded`` (hash, n), where ``n`` of all ``rows`` have it."""
    frequent = F.col("n") > rows / sent
    often = F.broadcast(crowded.where(frequent).select("hash"))  # at most ``sent`` rows
    found = texts.join(often, "hash", "left_semi")
    if rows < 2 * sent:  # two rows are then more than the share asked for
        return found
    rarer = texts.join(often, "hash", "left_anti").join(crowded.where(~frequent), "hash", "left_semi")
    return found.unionByName(rarer)


def find_copies(docs: DataFrame, capacity: int = BUCKET_HASHES, sent: int = SENT_HASHES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after each run of white space is
    replaced by one space; NULL counts as empty.  ``keep_id`` is the smallest
    id of a group, NULL only if all its ids are.  Rows that repeat an id count
    as rows of the group and get the same answer.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select("doc_id", normalised(F.col("text")).alias("same_text")).withColumn("hash", F.xxhash64("same_text"))
    entries = texts.select("doc_id", "hash", F.sha2("same_text", 256).alias("text_sha256")).checkpoint()
    crowded = entries.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()

    prefix = F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS).cast("int")
    counts = crowded.groupBy(prefix.alias("prefix")).count().collect()  # at most 2^16 rows
    depths = bucket_depths({r[0]: r[1] for r in counts}, capacity)
    directory = spark.createDataFrame(
        [(p, f"{p:0{DIRECTORY_BITS}b}"[:depth]) for p, depth in depths.items()], "prefix int, bucket string")

    parts = texts.withColumn("part", F.spark_partition_id() % SPREAD)
    combined = repeated_texts(parts, crowded, entries.count(), sent).groupBy("hash", "same_text", "part").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    owned = combined.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix").repartition("bucket").sortWithinPartitions("hash")
    path = f"{shared_folder(spark)}/copies-{run_id()}"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    owned.select("hash", F.col("same_text").cast("binary").alias("content"), "keep_id", "group_size").mapInArrow(
        chain_texts, f"hash long, text_sha256 string, keep_id {id_type}, group_size long").write.parquet(path)
    index = spark.read.schema(f"hash long, text_sha256 string, keep_id {id_type}, group_size long").parquet(path)

    found = entries.join(index, ["hash", "text_sha256"], "left")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def run_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents repeat an earlier one's text."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
