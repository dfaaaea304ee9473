"""Deal documents into shards of nearly equal bytes without parting equal texts.

Equal texts form an atomic group.  The groups are ordered from the largest to
the smallest and cut into contiguous shards whose largest is as small as any
such cut allows: a binary search finds the smallest capacity that a greedy
filling can meet, and the order is cut there.

Ordered by size, the groups are fully described by how many there are of each
size.  That list is all the driver sees.  It has at most sqrt(2 x total bytes)
entries, and in practice as many as documents have different lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import rows_before
from paddock.session import ensure_checkpoint_dir

ROW_OVERHEAD_BYTES = 8


def fill(runs: Sequence[tuple[int, int]], start: tuple[int, int], limit: int, capacity: int) -> tuple[tuple[int, int], int]:
    """Fill one shard from ``start``: (where the next one starts, bytes taken).

    ``runs`` holds (group size, groups of it); a position is (run, groups of
    it already taken).  A group is taken while at least half of it fits below
    ``limit`` and all of it below ``capacity``.
    """
    (run, taken), used = start, 0
    while run < len(runs):
        size, count = runs[run]
        fits = max(0, min(capacity - used, limit + size // 2 - used) // size)
        here = min(fits, count - taken)
        used += here * size
        if here < count - taken:
            return (run, taken + here), used
        run, taken = run + 1, 0
    return (run, 0), used


def feasible(runs: Sequence[tuple[int, int]], start: tuple[int, int], shards: int, capacity: int) -> bool:
    """Whether greedily filled shards of this capacity hold everything from ``start``."""
    for _ in range(shards):
        start, _ = fill(runs, start, capacity, capacity)
        if start[0] == len(runs):
            return True
    return start[0] == len(runs)


def cut(runs: Sequence[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """The ``shards - 1`` positions where a new shard starts, for the smallest feasible capacity.

    Within that capacity each shard takes its even share of what is left,
    unless the rest would then no longer fit into the remaining shards.
    """
    left = sum(size * count for size, count in runs)
    low = max([-(-left // shards), *(size for size, _ in runs)])
    high = -(-left // shards) + max([0, *(size for size, _ in runs)])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(runs, (0, 0), shards, middle) else (middle + 1, high)
    cuts, start = [], (0, 0)
    for rest in range(shards - 1, 0, -1):
        after, used = fill(runs, start, left // (rest + 1), low)
        if not feasible(runs, after, rest, low):
            after, used = fill(runs, start, low, low)
        start, left = after, left - used
        cuts.append(start)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 8.  ``slot`` numbers a shard's
    rows from 0 without gaps.  NULL texts count as empty ones; repeated rows
    and NULL ids are placed like any other.  A group larger than an even share
    gets a shard of its own.  ``grown_shard`` is NULL: adding a shard moves
    the cuts, so no row's place is promised.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("same_text"))
    rows = rows.checkpoint()
    groups = rows.groupBy("same_text").agg(F.sum("size").alias("group_size"))
    runs = sorted(((r[0], r[1]) for r in groups.groupBy("group_size").count().collect()), reverse=True)

    # A shard starts inside a run of equal sizes: only groups of those sizes need a number within their run.
    starts = [(runs[run][0], taken) for run, taken in cut(runs, shards) if run < len(runs)]
    parted = sorted({size for size, taken in starts if taken}, reverse=True)
    size, number = F.col("group_size"), F.lit(0).cast("long")
    if parted:
        counts, passed = dict(runs), 0
        at_parted = size.isin(parted)
        numbered = rows_before(groups.where(at_parted), [size.desc(), F.col("same_text")], out_col="number")
        for s in parted:
            number = F.when(size == s, F.col("number") - passed).otherwise(number)
            passed += counts[s]
        groups = groups.where(~at_parted).withColumn("number", F.lit(0).cast("long")).unionByName(numbered)
    shard = F.lit(0)
    for first_size, taken in starts:
        shard = shard + ((size < first_size) | ((size == first_size) & (number >= taken))).cast("int")
    placed = rows.join(groups.select("same_text", shard.alias("shard")), "same_text").checkpoint()

    ordered = rows_before(placed, [F.col("shard"), F.col("doc_id")], out_col="before")
    first = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()  # one row a shard
    start = F.lit(0).cast("long")
    for full in first:
        start = start + F.when(F.col("shard") > full["shard"], full["n"]).otherwise(0)
    return ordered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          (F.col("before") - start).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents into 24 shards."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
