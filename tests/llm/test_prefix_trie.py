import hashlib
from zlib import crc32

import pytest

from conftest import data_root
from paddock.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, value int, depth int"


def by_rebuilding(rows, edits):
    """Nodes from the texts themselves."""
    turns = {}
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        ref = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
        turns.setdefault(conv, []).append((turn is not None, turn or 0, ref, role, text))
    turns = {c: [t[3:] for t in sorted(ts)] for c, ts in turns.items() if c is not None}
    rebuilt = {c: tuple(turns.get(edits[c][0], [])[:edits[c][1]] + ts[edits[c][1]:]) for c, ts in turns.items()}
    members = {}
    for conv, ts in rebuilt.items():
        for d in range(len(ts) + 1):
            members.setdefault(ts[:d], []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])), leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()]


def same(got, want):
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def build(spark, rows, edits, **options):
    conversations = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    return trie.prefix_trie(conversations, spark.createDataFrame([(c, *e) for c, e in edits.items()], "conv_id long, base_id long, head int"), **options)


# Made-up turns for the test.
ODD = [(1, None, "user", "Hi"), (1, 0, "assistant", "Hello"), (1, 1, "user", None), (2, 0, "user", "Hi"), (2, 0, "user", "Hi"),
       (2, 3, None, "Hello"), (3, 0, "us", "erHi"), (3, 1, "", ""), (4, 5, "user", "é" * 500_000), (7, 0, "user", "Hi"),
       (8, 0, "user", "Hi"), (None, 0, "user", "Hi"), (-9, 1, "user", "Hi"), (-9, None, None, None)]


@pytest.mark.parametrize("heads", [{}, {1: (2, 2), 2: (1, 1), 3: (99, 1), 4: (1, 9), 7: (99, 3), 8: (3, 0), -9: (1, 1)}])
def test_as_by_rebuilding(spark, heads):
    edits = {c: heads.get(c, (c, 0)) for c in (1, 2, 3, 4, 7, 8, -9)}
    same(build(spark, ODD, edits), by_rebuilding(ODD, edits))
    assert build(spark, ODD, edits).where("false").count() == 0


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(empty, spark.createDataFrame([], "conv_id long, base_id long, head int")).count() == 0


def test_long_conversation_over_many_slices_and_many_copies(spark):
    rows = [(5, t, "user", str(t % 3)) for t in range(300)] + [(c, t, "user", str(t % 3)) for c in range(10, 400) for t in range(2)]
    edits = {5: (11, 1), **{c: (5, c % 4) for c in range(10, 400)}}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = build(spark, rows, edits).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, got), key=repr) == sorted(by_rebuilding(rows, edits), key=repr)


def test_other_base_after_a_clash(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "c"), (2, 2, "user", "d")]
    edits = {1: (1, 0), 2: (2, 0)}
    ref = lambda text: trie.turn_value(hashlib.sha256(f"4:user{text}".encode()).digest())
    clash = (ref("c") - ref("b")) * pow(ref("a") - ref("b"), -1, trie.PRIME) % trie.PRIME  # both beginnings of two turns get one value
    assert trie.joined(ref("a"), ref("b"), 1, clash) == trie.joined(ref("b"), ref("c"), 1, clash)
    same(build(spark, rows, edits, base=clash), by_rebuilding(rows, edits))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root()}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    edits = {r[0]: (r[0] - r[0] % 5, crc32(str(r[0]).encode()) % 9) for r in rows}
    same(trie.run_prefixes(spark, f"{data_root()}/{folder}"), by_rebuilding(rows, edits))
