"""Where conversations share their beginnings, so that shared turns need to be stored and read only once.

Conversations may be rebuilt first: one takes over the opening turns of another and
goes on with its own.  No rebuilt conversation is ever written out.  A sequence of turns
has a fingerprint, a polynomial of its turns' hashes, and those of two
sequences give that of their concatenation.  So the fingerprint of every beginning of a
rebuilt conversation follows from three numbers: those of the other's head, of its
own turns so far, and of the own turns that the head replaces.

Beginnings with one length and fingerprint are a node of the trie.  That they are really
equal is checked through references: each node's members must end on the same
stored turn.  As a node's parent follows from its fingerprint and last
turn, equal turns all the way up follow.  If a check fails, all is done again with another base.

Conversations are ordered and scanned in slices of even size, so one of any length is spread
over several tasks.  A node's subtree is added up along its members, without a step for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import rows_before
from paddock.session import ensure_checkpoint_dir

PRIME = 2 ** 127 - 1
FIRST_BASE = 0x1F3A5C7B9D2E4F6081A3C5E7092B4D6F
NOTHING = bytes(16)
IDS_PER_CHUNK_BITS = 16


@lru_cache(maxsize=100_000)
def power(base: int, turns: int) -> int:
    return pow(base, turns, PRIME)


def joined(head: int, tail: int, tail_turns: int, base: int) -> int:
    """Fingerprint of two sequences, one after the other."""
    return (head * power(base, tail_turns) + tail) % PRIME


def turn_value(reference: bytes) -> int:
    return int.from_bytes(reference[:16]) % PRIME


def scan(base: int, starts: dict[int, tuple[int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number each conversation's turns from 1 and fingerprint its beginnings, slice by slice.

    ``starts`` tells how far (turns, fingerprint) a conversation had come in the slices before.
    """
    def scanned(batches):
        conv_id, place, value, fresh = None, 0, 0, True
        for batch in batches:
            places, values = [], []
            for piece, conv, ref in zip(*(batch[c].to_pylist() for c in ("slice", "conv_id", "ref"))):
                if fresh:
                    (conv_id, place, value), fresh = starts.get(piece, (None, 0, 0)), False
                if conv != conv_id:
                    conv_id, place, value = conv, 0, 0
                place, value = place + 1, joined(value, turn_value(ref), 1, base)
                places.append(place)
                values.append(value.to_bytes(16))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("slice", "conv_id", "ref", "n_bytes")), pa.array(places, pa.int64()), pa.array(values, pa.binary())],
                ["slice", "conv_id", "ref", "n_bytes", "place", "value"])
    return scanned


def fingerprinted(turns: DataFrame, base: int) -> DataFrame:
    """(conv_id, place, ref, n_bytes, value): every turn with the fingerprint of its conversation up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    reference = F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", reference.alias("ref"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("ref")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("slice"), "conv_id", "ref", "n_bytes").checkpoint()
    schema = "slice int, conv_id long, ref binary, n_bytes long, place long, value binary"
    last = F.max_by(F.struct("conv_id", "place", "value"), F.struct("conv_id", "place")).alias("last")
    slices = ordered.mapInArrow(scan(base, {}), schema).groupBy("slice").agg(F.min("conv_id").alias("first"), last)
    starts, open_conv = {}, (None, 0, 0)
    for piece, first, (conv_id, place, value) in sorted(slices.collect(), key=lambda r: r[0]):  # one row a slice
        value = int.from_bytes(value)
        if first == open_conv[0]:
            starts[piece] = open_conv
            if conv_id == first:
                place, value = open_conv[1] + place, joined(open_conv[2], value, place, base)
        open_conv = (conv_id, place, value)
    return ordered.mapInArrow(scan(base, starts), schema).drop("slice").checkpoint()


def grafted(base: int) -> Callable[..., Column]:
    """Fingerprint after another head replaced the first own turns: (own so far, own replaced, new head, own turns since)."""
    @F.pandas_udf("binary")
    def value(own: pd.Series, replaced: pd.Series, head: pd.Series, since: pd.Series) -> pd.Series:
        ints = (map(int.from_bytes, column) for column in (own, replaced, head))
        return pd.Series([joined(h - r, o, n, base).to_bytes(16) for o, r, h, n in zip(*ints, since)], dtype=object)
    return value


def without_last(base: int) -> Callable[..., Column]:
    """A parent's fingerprint: (fingerprint, last turn)."""
    inverse = pow(base, -1, PRIME)

    @F.pandas_udf("binary")
    def value(whole: pd.Series, ref: pd.Series) -> pd.Series:
        return pd.Series([((int.from_bytes(w) - turn_value(r)) * inverse % PRIME).to_bytes(16) for w, r in zip(whole, ref)], dtype=object)
    return value


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its chunks of ids, which come in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for depth, value, ids in zip(*(batch[c].to_pylist() for c in ("depth", "value", "ids"))):
            if node == (depth, value):
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (depth, value), hashlib.sha256(ids.encode())
        yield from hashed(done)
    yield from hashed([(*node, state.hexdigest())] if node else [])


def hashed(rows: list[tuple[int, bytes, str]]) -> Iterator[pa.RecordBatch]:
    if rows:
        arrays = map(pa.array, zip(*rows), (pa.int64(), pa.binary(), pa.string()))
        yield pa.RecordBatch.from_arrays(list(arrays), ["depth", "value", "ends_sha256"])


def rebuilt_beginnings(turns: DataFrame, edits: DataFrame, base: int) -> DataFrame:
    """(conv_id, depth, value, ref, n_bytes, ends): every beginning of every rebuilt conversation, the empty one included."""
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("turns"))
    at = lambda conv, place, name: turns.select(F.col("conv_id").alias(conv), F.col("place").alias(place), F.col("value").alias(name))
    plan = edits.join(sizes, "conv_id").join(sizes.toDF("base_id", "base_turns"), "base_id", "left").withColumn(
        "taken", F.least("head", F.coalesce("base_turns", F.lit(0)))).join(
        at("conv_id", "head", "replaced"), ["conv_id", "head"], "left").join(
        at("base_id", "taken", "head_value"), ["base_id", "taken"], "left").select(
        "conv_id", "base_id", "head", "turns", "taken", *[F.coalesce(c, F.lit(NOTHING)).alias(c) for c in ("replaced", "head_value")]).checkpoint()
    all_taken = F.col("turns") <= F.col("head")
    roots = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(NOTHING).alias("value"), F.lit(NOTHING).alias("ref"),
                        F.lit(0).cast("long").alias("n_bytes"), (all_taken & (F.col("taken") == 0)).alias("ends"))
    heads = plan.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head").select(
        "conv_id", F.col("place").alias("depth"), "value", "ref", "n_bytes", (all_taken & (F.col("place") == F.col("taken"))).alias("ends"))
    since = F.col("place") - F.col("head")
    tails = plan.join(turns, "conv_id").where("place > head").select(
        "conv_id", (F.col("taken") + since).alias("depth"), grafted(base)("value", "replaced", "head_value", since).alias("value"),
        "ref", "n_bytes", (F.col("place") == F.col("turns")).alias("ends"))
    return roots.unionByName(heads).unionByName(tails)


def prefix_trie(conversations: DataFrame, edits: DataFrame, base: int = FIRST_BASE) -> DataFrame:
    """The trie of all rebuilt conversations, one row a node.

    ``conversations`` has (conv_id, turn, role, text).  Turns are ordered by ``turn``, NULL
    first, and ties by a hash of role and text.  NULL roles and texts count as empty, repeated rows are turns
    of their own, and rows without ``conv_id`` belong to no conversation.  ``edits`` has (conv_id, base_id, head), one row a
    conversation: its first ``head`` turns give way to those of ``base_id``, to fewer
    if that has fewer and to none if it does not exist.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, the bytes of text that the subtree's members
    needn't repeat; ``ends_sha256``, a hash of the ids of the members that end here.  No conversations give no rows.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    edits = edits.select(*[F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "head")])
    members = rebuilt_beginnings(fingerprinted(conversations, base), edits, base).checkpoint()
    nodes = members.groupBy("depth", "value", "ref").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    parent = F.when(F.col("depth") > 0, without_last(base)("value", "ref")).alias("parent")
    nodes = nodes.select("depth", "value", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), parent).checkpoint()
    if not nodes.groupBy("depth", "value").count().where("count > 1").isEmpty():
        return prefix_trie(conversations, edits, base + 2)

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("value")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["depth", "value"], "left").fillna(0, ["n_children"])

    # A node counts for its smallest member.  That one's nodes are the end of its way down, so a subtree
    # holds all that counts for its members, but for what lies above it on the way of the node's own smallest member.
    nodes = rows_before(nodes, [F.col("conv_id"), F.col("depth")], "saved", "saved_before").checkpoint()
    totals = nodes.groupBy("conv_id").agg(F.min("saved_before").alias("start"), F.sum("saved").alias("total"),
                                          F.count_if(F.col("n_children") == 0).alias("leaves"))
    subtrees = members.select("depth", "value", "conv_id").join(totals, "conv_id").groupBy("depth", "value").agg(
        F.sum("total").alias("total"), F.sum("leaves").alias("n_leaves"))

    chunk = F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    ends = members.where("ends").groupBy("depth", "value", chunk).agg(ids).repartition("depth", "value").sortWithinPartitions(
        "depth", "value", "chunk").mapInArrow(hash_ids, "depth long, value binary, ends_sha256 string")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("value").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals.select("conv_id", "start"), "conv_id").join(subtrees, ["depth", "value"])
            .join(ends, ["depth", "value"], "left").join(parents, ["depth", "parent"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("total") - F.col("saved_before") + F.col("start")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def run_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each opening as the first of its five does for up to eight turns."""
    conversations = spark.read.parquet(f"{folder}/conversations.parquet")
    conv_id = F.col("conv_id")
    edits = conversations.select("conv_id").distinct().select(
        "conv_id", (conv_id - conv_id % 5).alias("base_id"), (F.crc32(conv_id.cast("string").cast("binary")) % 9).alias("head"))
    return prefix_trie(conversations, edits)
