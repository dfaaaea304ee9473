import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from paddock.llm.merkle_manifest import dataset_manifest, run_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """Levels of one tree, the plain way."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def way_up(levels, i):
    for nodes in levels[:-1]:
        run = nodes[i // 16 * 16:i // 16 * 16 + 16]
        yield run[:i % 16], run[i % 16 + 1:]
        i //= 16


def by_plain_trees(rows, changed):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in ordered:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[s] = grow([leaf_of(r) for r in sources[s]])
    top = grow([trees[s][-1][0] for s in ordered])
    want = []
    for at, s in enumerate(ordered):
        for i, row in enumerate(sources[s]):
            path = [*way_up(trees[s], i), *way_up(top, at)]
            node = leaf_of(changed(row))
            for left, right in path:
                node = sha("".join([*left, node, *right]))
            proof = sha("".join(h for left, right in path for h in left + right))
            want.append((row[0], leaf_of(row), trees[s][-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return want


def same(got, want):
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 1, "b": 17, "é": 256, "z": 257}, {"big": 4500, **{f"s{i}": 1 for i in range(20)}}])
def test_as_plain_trees(spark, sizes):
    rows = [(i, s, "en", i, f"Text {i}") for s, n in sizes.items() for i in range(n)]
    lower = lambda r: (*r[:4], r[4].lower()) if r[0] % 3 == 0 else r
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(7)
    copies = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}
    same(dataset_manifest(docs, copies), by_plain_trees(rows, lower))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (2 ** 60 + 1, None, "", 0, ""), (5, "s", "en", 1, "x" * 3_000_000),
            (5, "s", "en", 1, "é"), (5, "s", "en", 1, "é"), (-3, "s", None, None, "a:1-")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    same(dataset_manifest(docs), by_plain_trees(rows, lambda r: r))
    assert dataset_manifest(docs.limit(0)).count() == 0


def test_whole_table(spark):
    folder = f"{data_root()}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    lowered = lambda r: (*r[:4], r[4] and "".join(c.lower() if c.isascii() else c for c in r[4])) if crc32(str(r[0]).encode()) % 5 == 0 else r
    same(run_manifest(spark, folder), by_plain_trees(rows, lowered))
