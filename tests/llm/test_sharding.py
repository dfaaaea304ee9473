import random
import zlib
from collections import defaultdict
from itertools import combinations

from paddock.llm.sharding import cut, run_shards, shard_documents


def shard_sizes(runs, cuts):
    sizes, at = [0], 0
    starts = list(cuts)
    for run, (size, count) in enumerate(runs):
        for taken in range(count):
            while starts and starts[0] == (run, taken):
                sizes.append(0)
                starts.pop(0)
            sizes[-1] += size
    return sizes


def test_largest_shard_is_the_smallest_possible():
    rng = random.Random(5)
    for _ in range(300):
        groups = sorted((rng.choice([1, 2, 3, 7, 20]) for _ in range(rng.randint(1, 9))), reverse=True)
        shards = rng.randint(1, 4)
        runs = [(s, groups.count(s)) for s in sorted(set(groups), reverse=True)]
        best = min(max(sum(groups[a:b]) for a, b in zip((0, *c), (*c, len(groups))))
                   for c in combinations([i for i in range(len(groups) + 1) for _ in range(shards - 1)], shards - 1)
                   if list(c) == sorted(c))
        assert max(shard_sizes(runs, cut(runs, shards))) == best


def checked(rows, out, shards):
    texts = defaultdict(set)
    slots = defaultdict(list)
    size = {}
    for doc_id, text in rows:
        size[doc_id] = (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()), text or "")
    for r in out:
        assert (r.size, r.text_crc32) == size[r.doc_id][:2] and r.law == "bytes" and r.grown_shard is None
        assert 0 <= r.shard < shards
        texts[size[r.doc_id][2]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(out) == len(rows) and all(len(s) == 1 for s in texts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate([None, "", "a", "a", "é" * 500, "b" * 9000, *["copy"] * 40, *map(str, range(60))])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, shard int, law string")
    checked(rows, shard_documents(docs, 5).collect(), 5)
    assert shard_documents(docs.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    out = run_shards(spark, sf001).collect()
    checked(rows, out, 24)
    totals = defaultdict(int)
    for r in out:
        totals[r.shard] += r.size
    mean = sum(totals.values()) / 24
    assert len(totals) == 24 and max(totals.values()) < 1.05 * mean and min(totals.values()) > 0.95 * mean
