"""Graph jobs against brute-force computations on the same inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from conftest import duck
from paddock.operators.graph import bipartite_components, connected_components, weighted_pagerank
from paddock.plans import graphs

MEMBERSHIP_SQL = """
WITH m AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId),
r AS (SELECT DISTINCT x.* FROM results x JOIN m ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.fd),
ra AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT r.driverId, ra.year, r.constructorId FROM r JOIN ra ON r.raceId = ra.raceId WHERE r.driverId IS NOT NULL
"""


def _components_brute(rows) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for d, y, c in rows:
        parent.setdefault(d, d)
        if y is not None and c is not None:
            by_group.setdefault((y, c), []).append(d)
    for members in by_group.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {d: (c, sizes[c]) for d, c in comp.items()}


def test_teammate_components_match_union_find(spark, odd):
    rows = duck(odd, MEMBERSHIP_SQL)
    clean = [(int(d), None if pd.isna(y) else int(y), None if pd.isna(c) else int(c))
             for d, y, c in rows.astype(object).itertuples(index=False, name=None)]
    expected = _components_brute(clean)
    got = {r.driver_id: (r.component_id, r.size) for r in graphs.run_teammate_components(spark, odd).collect()}
    assert got == expected


def test_components_of_hand_built_graph(spark):
    membership = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b"), (2, "c"), (4, "c"), (7, "d")],
                                       "n BIGINT, g STRING")
    got = {r.n: r.component for r in bipartite_components(membership, "n", "g").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7}


def _pagerank_brute(edges, nodes, d=0.85, tol=1e-13):
    idx = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(idx)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        nxt = (1 - d) / n + d * (m @ r + dangling / n)
        if np.abs(nxt - r).sum() < tol:
            return {v: nxt[i] for v, i in idx.items()}
        r = nxt


def test_pagerank_matches_dense_power_iteration(spark, sf001):
    edges = duck(sf001, graphs.FINISHING_ORDER_EDGES_SQL)
    nodes = set(int(x) for x in duck(sf001, """
        WITH m AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId)
        SELECT DISTINCT x.driverId FROM results x JOIN m ON x.raceId IS NOT DISTINCT FROM m.raceId
          AND x.file_date = m.fd WHERE x.positionOrder IS NOT NULL AND x.driverId IS NOT NULL""").driverId)
    expected = _pagerank_brute([(int(s), int(t), w) for s, t, w in edges.itertuples(index=False, name=None)], nodes)
    got = {r.driver_id: r.score for r in graphs.run_driver_pagerank(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_with_dangling_node(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 2.0), (2, 3, 1.0)], "src BIGINT, dst BIGINT, w DOUBLE")
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node BIGINT")
    got = {r.node: r.score for r in weighted_pagerank(edges, nodes).collect()}
    expected = _pagerank_brute([(1, 2, 1.0), (2, 1, 2.0), (2, 3, 1.0)], {1, 2, 3})
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_teammate_components_match_closure_sql(spark, odd):
    from conftest import assert_same_rows
    assert_same_rows(graphs.run_teammate_components(spark, odd), duck(odd, graphs.TEAMMATE_COMPONENTS_SQL))


def test_components_of_chains_and_random_links(spark):
    rng = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(100, 400)]
    shuffled = [(int(a), int(b)) for a, b in rng.permutation(300)[:, None] * [1, 0] + rng.permutation(300)[:, None] * [0, 1] + 1000]
    links = [*chain, *shuffled[:140], (7, 7), (5, 9), (9, 5)]
    expected = _components_brute([(a, i, 0) for i, pair in enumerate(links) for a in pair])
    df = spark.createDataFrame([*links, (None, 5), (5, None)], "a BIGINT, b BIGINT")
    assert {r.node: r.component for r in connected_components(df).collect()} == {n: c for n, (c, _) in expected.items()}
    assert connected_components(df.limit(0)).count() == 0
