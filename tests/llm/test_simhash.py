import re

import numpy as np
import pytest
import xxhash

from paddock.llm import simhash
from paddock.llm.simhash import hamming_links, near_duplicates, run_near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Every two compared; each print's group named by its least member's position."""
    prints = np.array(prints, np.uint64)
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= distance
    while True:
        least = np.where(near, group, len(prints)).min(1)
        if (least == group).all():
            return group
        group = least


@pytest.mark.parametrize("distance,bucket_rows", [(4, 50_000), (4, 40), (0, 50_000), (2, 25), (9, 100)])
def test_every_near_pair_is_linked(spark, distance, bucket_rows):
    rng = np.random.default_rng(distance)
    seeds = rng.integers(0, 2 ** 63, 150, np.uint64) * np.uint64(2)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), False)) for _ in range(900)]
    prints = sorted({int(s) ^ f for s, f in zip(np.repeat(seeds, 6), flips)} | {0, 2 ** 64 - 1, 15} | {1 << b for b in range(64)})
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    links = hamming_links(df, distance, bucket_rows).collect()
    at = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}
    groups = simhash.Groups(len(prints))
    if links:
        groups.link(np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links]))
    assert (groups.root == plain_groups(prints, distance)).all()


def test_fingerprints_and_components(spark):
    base = "Some words made up for this test, in a row that is long enough to change one of them " * 3
    texts = [None, "", " \t", "a", "A", "a b c", "a b c d", "a b  c\nd e", "é É", "\xa0", base, base + "x", base.upper(), base, "w " * 70_000]
    rows = [(100 - i, t, "z") for i, t in enumerate(texts)] + [(None, "a b c", "z"), (None, "alone here", "z"), (90, base, "z")]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = plain_groups(prints, 4)
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == sorted(want, key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    prints = [plain_fingerprint(t) for _, t in rows]
    group = plain_groups(prints, 4)
    want = {r[0]: (f"{p:016x}", rows[g][0]) for r, p, g in zip(rows, prints, group)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in run_near_duplicates(spark, sf001).collect()} == want
