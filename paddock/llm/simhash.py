"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Every pair of fingerprints within the distance is linked.  With ``d`` bits
allowed to differ, 64 bits cut into ``d + 2`` blocks leave at least two blocks
equal, so fingerprints meet in the buckets of their pairs of blocks.  At four
bits these are 15 buckets for each fingerprint, whatever the size of the table,
and each holds one in two million of unlike fingerprints.  Inside a bucket a
binary trie over the fingerprints is joined with itself: pairs of its nodes are
descended together, the bits in which their paths differ add up, and a pair is
dropped once they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import connected_components
from paddock.session import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
NODE_PAIRS_AT_ONCE = 1 << 18
LEAF_PAIRS = 64
BUCKET_ROWS = 50_000
BROADCAST_ROWS = 1_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits set in over half of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z are lower-cased, only ASCII white space parts words
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.concatenate([[0], ends + 1])[:len(last)]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(last), SHINGLES_AT_ONCE):
        spans = zip(first[k:k + SHINGLES_AT_ONCE].tolist(), last[k:k + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprints as signed 64-bit numbers."""
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return fingerprints(text)


class Groups:
    """Sets of rows that links have joined; a set is named by its first row."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def trie_self_join(prints: np.ndarray, pairs: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row of the group that links within ``distance`` bits put it in.

    A trie node is a range of rows of ``prints``, sorted within each range
    that ``pairs`` names.  ``pairs`` has a row (a from, a to, b from, b to) for
    each two roots to join; equal ranges join a trie with itself.
    """
    groups, ones = Groups(len(prints)), {}
    stack = [(0, pairs.astype(np.int64), np.zeros(len(pairs), np.int64))]
    while stack:
        depth, nodes, differing = stack.pop()
        if len(nodes) > NODE_PAIRS_AT_ONCE:
            half = len(nodes) // 2
            stack += [(depth, nodes[:half], differing[:half]), (depth, nodes[half:], differing[half:])]
            continue
        a, a_end, b, b_end = nodes.T
        width = b_end - b
        few = (a_end - a) * width
        leaf = (few <= LEAF_PAIRS) | (depth == BITS)
        if leaf.any():
            n = few[leaf]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(a[leaf], n) + step // np.repeat(width[leaf], n)
            j = np.repeat(b[leaf], n) + step % np.repeat(width[leaf], n)
            near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= distance)
            groups.link(i[near], j[near])
        nodes, differing = nodes[~leaf], differing[~leaf]
        if not len(nodes):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1))]).astype(np.int64)
        a, a_end, b, b_end = nodes.T
        a_one = a_end - (ones[depth][a_end] - ones[depth][a])
        b_one = b_end - (ones[depth][b_end] - ones[depth][b])
        twice = a == b  # a trie with itself: its two mixed pairs of children are one
        below = np.concatenate([np.stack(x, 1) for x in (
            (a, a_one, b, b_one), (a_one, a_end, b_one, b_end), (a, a_one, b_one, b_end),
            (a_one, np.where(twice, a_one, a_end), b, b_one))])
        differing = np.concatenate([differing, differing, differing + 1, differing + 1])
        kept = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (differing <= distance)
        stack.append((depth + 1, below[kept], differing[kept]))
    return groups.root


def bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each bucket of rows sorted by (bucket, second, print), at most one for each row."""
    def links(bucket, second, prints):
        start = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        end = np.append(start[1:], len(bucket))
        middle = end - np.add.reduceat(second, start)  # rows of a second slice are joined with those of the first only
        whole = middle == end
        pairs = np.stack([start, np.where(whole, end, middle), np.where(whole, start, middle), end], 1)
        root = trie_self_join(prints.view(np.uint64), pairs, distance)
        moved = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])], ["a", "b"])

    held = None
    for batch in batches:
        columns = [np.asarray(c) for c in (batch["bucket"], batch["second"], batch["print"])]
        if held:
            columns = [np.concatenate(x) for x in zip(held, columns)]
        if not len(columns[0]):
            continue
        ended = int(np.searchsorted(columns[0], columns[0][-1]))
        if ended:
            yield links(*(c[:ended] for c in columns))
        held = [c[ended:] for c in columns]
    if held:
        yield links(*held)


def hamming_links(prints: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print) within ``distance`` bits of each other.

    A bucket that more than ``bucket_rows`` fingerprints share is cut into
    slices, and every two slices become a bucket of their own.
    """
    cuts = [BITS * k // (distance + 2) for k in range(distance + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    kept = np.array([a | b for a, b in combinations(masks, 2)], np.uint64).view(np.int64).tolist()
    blocks = F.array(*[F.xxhash64(F.col("print").bitwiseAND(F.lit(mask).cast("long")), F.lit(k)) for k, mask in enumerate(kept)])
    spread = prints.select("print", F.explode(blocks).alias("block"))
    full = spread.groupBy("block").count().where(F.col("count") > bucket_rows).select(
        "block", F.ceil(F.col("count") / bucket_rows).cast("int").alias("slices")).checkpoint()
    if full.count() <= BROADCAST_ROWS:
        full = F.broadcast(full)
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("print"), slices).cast("int")
    met = spread.join(full, "block", "left").select(
        "print", "block", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
    bucket = F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other"))
    dealt = met.select(bucket.alias("bucket"), (F.col("own") > F.col("other")).cast("int").alias("second"), "print")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "second", F.conv(F.hex("print"), 16, 10).cast("decimal(20,0)")).mapInArrow(
        lambda batches: bucket_links(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable through links, itself
    included.  NULL, empty and blank texts have fingerprint zero, which links
    like any other.  NULL ids are passed over for ``component_id`` unless a
    component has no other; rows that repeat an id get its answers.
    """
    if not 0 <= distance < BITS or shingle_words < 1:
        raise ValueError("distance must be from 0 to 63 and a shingle needs a word")
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")).checkpoint()
    first = printed.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    linked = connected_components(hamming_links(first.select("print"), distance, bucket_rows))
    member = first.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component"))
    named = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = member.join(named, "component").select("print", "component_id")
    return printed.join(answer, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most 4 differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
