"""rank_within against a brute-force rank on generated tables with ties, NULL scores and NULL groups."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.ranking import rank_within

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(2000, 2002)),
                          st.one_of(st.none(), st.integers(0, 4).map(float)),
                          st.integers(0, 2)), min_size=1, max_size=40)


def _brute(rows, grouped):
    def key(r):
        return (r[1] is None, -(r[1] or 0.0), -r[2])
    out = []
    for i, (g, p, w) in enumerate(rows):
        peers = [r for r in rows if (r[0] == g if grouped else True)]
        better = sum(1 for r in peers if key(r) < key((g, p, w)))
        out.append((i, better + 1))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_rank_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, g, p, w) for i, (g, p, w) in enumerate(rows)],
                               "id INT, season INT, points DOUBLE, wins INT")
    order = [("points", "desc"), ("wins", "desc")]
    grouped = sorted((r.id, r.rank) for r in rank_within(df, ["season"], order).collect())
    assert grouped == _brute(rows, grouped=True)
    spread = sorted((r.id, r.rank) for r in rank_within(df, ["season"], order, spread_groups=True).collect())
    assert spread == grouped
    whole = sorted((r.id, r.rank) for r in rank_within(df, [], order).collect())
    assert whole == _brute(rows, grouped=False)
