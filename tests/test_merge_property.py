"""Merge operators against brute force on generated deliveries with NULL races and repeated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.current import clean_by_race, current_by_race, latest_per_key

DATES = ["2024-01-01", "2024-01-08", "2024-01-15"]
FACTS = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(1, 3), st.sampled_from(DATES)),
                 min_size=1, max_size=30)


def _current(rows):
    latest = {}
    for race, _, date in rows:
        latest[race] = max(latest.get(race, date), date)
    return [r for r in rows if r[2] == latest[r[0]]]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=FACTS)
def test_race_level_replace_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "raceId INT, v INT, file_date STRING")
    got = sorted((tuple(r) for r in current_by_race(df).collect()), key=_key)
    assert got == sorted(_current(rows), key=_key)
    clean = sorted((tuple(r) for r in clean_by_race(df).collect()), key=_key)
    assert clean == sorted(set(_current(rows)), key=_key)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 2), st.integers(1, 4), st.sampled_from(DATES)), min_size=1,
                     max_size=30))
def test_row_level_latest_matches_brute_force(spark, rows):
    # Rows sharing a key and a date are copies, as in the deliveries: the value is a function of both.
    data = [(race, lap, (race * 10 + lap) * 100 + DATES.index(date), date) for race, lap, date in rows]
    df = spark.createDataFrame(data, "raceId INT, lap INT, position INT, file_date STRING")
    best = {}
    for race, lap, pos, date in data:
        if (race, lap) not in best or date > best[(race, lap)][1]:
            best[(race, lap)] = (pos, date)
    expected = sorted((k[0], k[1], v[0], v[1]) for k, v in best.items())
    got = sorted(tuple(r) for r in latest_per_key(df, ["raceId", "lap"]).collect())
    assert got == expected
