"""A manifest of a dataset as a tree of hashes, with a proof for every row.

Each row is a leaf.  Per source, every 16 neighbours become one node until one is
left; the sources' tops are joined the same way into the dataset's root.  With
a row's proof, the hashes beside its way up, anybody can check that a copy of
the row belongs to the dataset, knowing nothing but the root.

A source's leaves are cut into blocks of 4,096, whole subtrees, and blocks lying next to
each other share a superblock.  One pass reduces each block to its top.  The tops are few;
the tree above them is built level by level, which gives each block the
outer nodes that its leaves' proofs need.  Leaves and outer nodes then meet by
superblock, where proofs are joined and the copies' hashes are folded up to the root.
A source of any size is spread over its blocks, and no task holds more than two of them.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import rows_before
from paddock.session import ensure_checkpoint_dir

ARITY_BITS = 4
ARITY = 1 << ARITY_BITS
BLOCK_LEVELS = 3
BLOCK_BITS = ARITY_BITS * BLOCK_LEVELS
HASH_LENGTH = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and itself, or as ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(nodes: Column) -> Column:
    """How many levels lie above this many nodes."""
    return sum(((nodes > ARITY ** level).cast("int") for level in range(1, 15)), (nodes > 1).cast("int"))


def subtree(leaves: list[str], height: int) -> list[list[str]]:
    """A block's nodes, level by level from its leaves to its top."""
    levels = [leaves]
    for _ in range(min(height, BLOCK_LEVELS)):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[str]:
    """The hashes left and right of a leaf's way up, two texts a level."""
    for nodes in levels[:-1]:
        first = place // ARITY * ARITY
        yield "".join(nodes[first:place])
        yield "".join(nodes[place + 1:first + ARITY])
        place //= ARITY


def block_tops(leaves: pd.DataFrame) -> pd.DataFrame:
    tops = [(*key, subtree(block["leaf"].tolist(), block["height"].iat[0])[-1][0])
            for key, block in leaves.sort_values("place").groupby(["tree", "block"])]
    return pd.DataFrame(tops, columns=["tree", "place", "node"])


def prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Join each leaf's proof and fold its copy up to the root, for one superblock."""
    above = {(o.tree, o.block): o for o in outer.itertuples(index=False)}
    rows = []
    for key, block in leaves.sort_values("place").groupby(["tree", "block"]):
        top = above[key]
        levels, path = subtree(block["leaf"].tolist(), block["height"].iat[0]), list(top.path)
        for i, (doc_id, leaf, copy) in enumerate(zip(block["doc_id"], block["leaf"], block["copy"])):
            proof, node = [*siblings(levels, i), *path], copy
            for left, right in zip(proof[::2], proof[1::2]):
                node = digest(left + node + right)
            rows.append((doc_id, leaf, top.subroot, top.root, digest("".join(proof)), node))
    return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, place, path, top) for nodes (tree, place, width, node), ``width`` of which make up each tree.

    ``path`` holds the hashes left and right of the way up, two texts a level.
    """
    if levels == 0:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))
    runs = nodes.groupBy("tree", F.shiftright("place", ARITY_BITS).alias("above"), "width").agg(
        F.array_sort(F.collect_list(F.struct("place", "node"))).alias("run"))
    joined = runs.withColumn("joined", F.array_join("run.node", ""))
    parents = joined.select("tree", F.col("above").alias("place"), F.shiftright(F.col("width") + ARITY - 1, ARITY_BITS).alias("width"),
                            F.when(F.col("width") > 1, F.sha2("joined", 256)).otherwise(F.col("joined")).alias("node"))
    members = joined.select("tree", "above", "width", "joined", F.posexplode("run").alias("i", "member"))
    left = F.substring("joined", F.lit(1), F.col("i") * HASH_LENGTH)
    right = F.substring("joined", (F.col("i") + 1) * HASH_LENGTH + 1, F.lit(ARITY * HASH_LENGTH))
    own = F.when(F.col("width") > 1, F.array(left, right)).otherwise(F.array().cast("array<string>"))
    higher = climb(parents, levels - 1).withColumnRenamed("place", "above")
    return members.select("tree", "above", "member.place", own.alias("own")).join(higher, ["tree", "above"]).select(
        "tree", "place", F.concat("own", "path").alias("path"), "top")


def dataset_manifest(docs: DataFrame, copies: Mapping[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``docs`` has the columns FIELDS; others are ignored.  ``copies`` gives the fields in which
    the received copies to be verified may differ; ``verified`` tells whether a copy folds up to the root.
    A source's leaves ascend by id, NULL ids first and rows with one id by hash; rows
    without a source are a source of their own, the first.  Each repeated row is a leaf.
    An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    received = [(copies or {}).get(f, F.col(f)) for f in FIELDS]
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_text"), "doc_id", "source",
                       leaf_hash([F.col(f) for f in FIELDS]).alias("leaf"), leaf_hash(received).alias("copy")).checkpoint()
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("copy")]
    ordered = rows_before(rows, order, out_col="before")
    sources = ordered.groupBy(F.col("source").alias("of_source")).agg(
        F.min("before").alias("start"), F.count(F.lit(1)).alias("size"))
    sources = rows_before(sources, [F.col("start")], out_col="tree").withColumn("height", levels_above(F.col("size"))).checkpoint()
    largest, n_sources = sources.agg(F.max("height"), F.count(F.lit(1))).first()

    place = F.col("before") - F.col("start")
    block = F.shiftright(place, BLOCK_BITS)
    superblock = F.shiftright(F.col("start") + F.shiftleft(F.col("block"), BLOCK_BITS), BLOCK_BITS)
    leaves = ordered.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("doc_text").alias("doc_id"), "leaf", "copy", "tree", "start", "height", place.alias("place"), block.alias("block")
    ).withColumn("superblock", superblock).drop("start")
    tops = leaves.select("superblock", "tree", "block", "place", "height", "leaf").groupBy("superblock").applyInPandas(
        block_tops, "tree long, place long, node string").checkpoint()

    width = F.shiftright(F.col("size") + (1 << BLOCK_BITS) - 1, BLOCK_BITS).alias("width")
    inner = climb(tops.join(sources.select("tree", width), "tree"), max(0, (largest or 0) - BLOCK_LEVELS)).checkpoint()
    subroots = inner.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_sources).alias("width"), F.col("top").alias("node"))
    n_levels = next(level for level in range(16) if n_sources <= ARITY ** level)
    outmost = climb(subroots, n_levels).select(F.col("place").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    outer = inner.join(outmost, "tree").join(sources.select("tree", "start"), "tree").withColumnRenamed("place", "block").select(
        superblock.alias("superblock"), "tree", "block", F.concat("path", "last").alias("path"), F.col("top").alias("subroot"), "root")

    proven = leaves.groupBy("superblock").cogroup(outer.groupBy("superblock")).applyInPandas(
        prove, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.withColumns({"doc_id": F.col("doc_id").cast("long"), "verified": F.col("folded_root") == F.col("root")})


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against copies of which every fifth (by its id's hash) lost its capitals."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return dataset_manifest(spark.read.parquet(f"{folder}/documents.parquet"),
                            {"text": F.when(changed, lowered).otherwise(F.col("text"))})
