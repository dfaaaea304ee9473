"""Title fights, ratings, strengths, pace and feed checks on small made-up races, and against SQL on whole tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import assert_same_rows, duck
from paddock.plans import audit, pace, strengths
from paddock.plans.inputs import Racing
from paddock.sources.schemas import SPECS


class Rows:
    """A source of hand-made rows; fields that a row doesn't name are NULL."""
    def __init__(self, spark, **datasets):
        self.spark, self.datasets = spark, datasets

    def dataset(self, name):
        schema, rows = SPECS[name].landed_schema, [{"file_date": "2024-01-01"} | row for row in self.datasets.get(name, [])]
        return self.spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


def season(spark, scores, later=()):
    """``scores``: (round, driver, points, position) of one season; ``later``: the same from a second delivery."""
    row = lambda i, r, date: {"resultId": i, "raceId": r[0], "driverId": r[1], "points": r[2], "position": r[3], "positionOrder": r[3], "file_date": date}
    results = [row(i, r, "2024-01-01") for i, r in enumerate(scores)] + [row(i, r, "2024-01-08") for i, r in enumerate(later)]
    rounds = {r[0] for r in [*scores, *later]}
    return Racing(Rows(spark, results=results, races=[{"raceId": r, "year": 2000, "round": r, "date": f"2000-01-{r:02}"} for r in rounds]))


def by_rating_one_race_after_the_other(races):
    rating, count = {}, {}
    for race in races:
        before = {d: rating.get(d, 1500.0) for d in race}
        for i in race:
            gain = sum((1 if race[i] < race[j] else 0.5 if race[i] == race[j] else 0) - 1 / (1 + 10 ** ((before[j] - before[i]) / 400)) for j in race if j != i)
            rating[i], count[i] = before[i] + 32 / (len(race) - 1) * gain, count.get(i, 0) + 1
    return {d: (pytest.approx(rating[d], abs=1e-9), count[d]) for d in rating}


def dense_strengths(pairs):
    """The same least squares with a matrix: (driver, team, rows, summed score)."""
    drivers, teams = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
    size = 1 + len(drivers) + len(teams)
    left, right = np.diag([0.0] + [1.0] * (size - 1)), np.zeros(size)
    for d, t, n, s in pairs:
        at = [0, 1 + drivers.index(d), 1 + len(drivers) + teams.index(t)]
        left[np.ix_(at, at)] += n
        right[at] += s
    found = np.linalg.solve(left, right)
    return {("driver", d): found[1 + i] for i, d in enumerate(drivers)} | {("team", t): found[1 + len(drivers) + i] for i, t in enumerate(teams)}


@pytest.mark.parametrize("pairs", [
    [(1, 1, 3, 12)], [(1, 1, 5000, 30000), (2, 1, 10, 5), (2, 2, 4000, 100), (3, 3, 1, 10), (3, 1, 1, 0)],
    [(d, (d * d + k) % 7, 1 + d * k, (d * 7 + k) % 10 * (1 + d * k)) for d in range(25) for k in range(3)]])
def test_strengths_match_a_dense_solution(spark, pairs):
    pairs = list({p[:2]: p for p in pairs}.values())
    got = strengths.fit_strengths(spark.createDataFrame(pairs, "driver long, team long, n long, score long")).collect()
    want = dense_strengths(pairs)
    assert len(got) == len(want) and all(abs(r.strength - want[r.kind, r.id]) < 1e-3 for r in got)


def test_pace_needs_a_slope_and_leaves_slow_laps_out(spark):
    lap = lambda race, driver, n, ms: {"raceId": race, "driverId": driver, "lap": n, "milliseconds": ms}
    laps = [lap(1, 1, n, 90_000 - 100 * n) for n in range(1, 11)] + [lap(1, 1, 11, 200_000), lap(1, 1, 12, None), lap(1, 2, 3, 91_000), lap(2, 1, 5, 80_000)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in pace.race_pace(Racing(Rows(spark, lap_times=laps))).collect()}
    middle = 58 / 11
    assert got == {(1, 1): (10, pytest.approx(-100), pytest.approx(90_000 - 100 * middle)),
                   (1, 2): (1, pytest.approx(-100), pytest.approx(91_000 - 100 * (middle - 3))), (2, 1): (1, 0, 80_000)}


@pytest.mark.parametrize("missing,found", [(None, 1), ((1, 2), 0), ((2, 2), 0), ((1, 6), 0), ((2, 6), 0)])
def test_undercut_needs_all_four_laps(spark, missing, found):
    place = lambda driver, n: driver + 1 if n < 4 else 4 - driver  # driver 2 runs right behind 1, later ahead
    laps = [{"raceId": 1, "driverId": d, "lap": n, "position": None if (d, n) == missing else place(d, n)} for d in (1, 2) for n in range(1, 8)]
    stops = [{"raceId": 1, "driverId": d, "stop": s, "lap": n} for d, s, n in ((2, 1, 3), (1, 1, 5), (1, 2, 9), (2, 2, None))]
    got = pace.undercuts(Racing(Rows(spark, lap_times=laps, pit_stops=stops))).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 5)] * found


def test_feed_mismatches(spark):
    car = lambda race, driver, **more: {"raceId": race, "driverId": driver} | more
    data = Racing(Rows(
        spark, results=[car(1, 1, resultId=1, laps=2), car(1, 2, resultId=2, laps=3), car(1, 3, resultId=3), car(2, 1, resultId=4, laps=5), car(None, 9, resultId=5)],
        qualifying=[car(1, 1, qualifyId=1), car(1, 4, qualifyId=2), car(3, 1, qualifyId=3)],
        lap_times=[car(1, 1, lap=1), car(1, 1, lap=2), car(1, 1, lap=2, file_date="2024-01-08"), car(1, 2, lap=1)],
        pit_stops=[car(1, 1, stop=1, lap=3), car(1, 2, stop=1), car(1, 3, stop=1, lap=9), car(2, 1, stop=1, lap=5)]))
    assert sorted(map(tuple, audit.race_feed_mismatches(data).collect()), key=repr) == sorted([
        (1, 1, "late stop", 2, 2), (1, 2, "lap count", 3, 1), (1, 2, "no qualifying", 3, 1), (1, 3, "no qualifying", None, 0), (1, 4, "no result", None, 0)], key=repr)


def test_result_that_moved_to_another_race_counts_in_both(spark):
    results = [{"resultId": 1, "raceId": 1, "driverId": 1}, {"resultId": 1, "raceId": 1, "driverId": 1}, {"resultId": 1, "raceId": 2, "driverId": 1, "file_date": "2024-01-08"}]
    assert sorted(r.raceId for r in Racing(Rows(spark, results=results)).clean_results().collect()) == [1, 2]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", [
    
    (pace.run_race_pace, pace.RACE_PACE_SQL), (pace.run_undercuts, pace.UNDERCUTS_SQL),
    (audit.run_race_feed_mismatches, audit.RACE_FEED_MISMATCHES_SQL)])
def test_report_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    got, expected = job(spark, tables), duck(tables, sql)
    assert got.columns == list(expected.columns)
    assert_same_rows(got, expected)
