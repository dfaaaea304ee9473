"""Career, winner, team-mate and season reports against their check SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from paddock.plans import careers, seasons

CASES = [
    (careers.run_driver_career_summary, careers.DRIVER_CAREER_SUMMARY_SQL),
    (careers.run_driver_age_at_first_win, careers.DRIVER_AGE_AT_FIRST_WIN_SQL),
    (careers.run_race_winners, careers.RACE_WINNERS_SQL),
    (careers.run_nationality_wins, careers.NATIONALITY_WINS_SQL),
    (careers.run_teammate_head_to_head, careers.TEAMMATE_HEAD_TO_HEAD_SQL),
    (careers.run_grid_to_finish_gain, careers.GRID_TO_FINISH_GAIN_SQL),
    (careers.run_dnf_rate_by_team, careers.DNF_RATE_BY_TEAM_SQL),
    (careers.run_circuit_history, careers.CIRCUIT_HISTORY_SQL),
    (careers.run_constructor_reliability, careers.CONSTRUCTOR_RELIABILITY_SQL),
    (careers.run_pole_conversion, careers.POLE_CONVERSION_SQL),
    (seasons.run_standings_under_modern_points, seasons.STANDINGS_UNDER_MODERN_POINTS_SQL),
    (seasons.run_constructor_points_share, seasons.CONSTRUCTOR_POINTS_SHARE_SQL),
    (seasons.run_points_rollup, seasons.POINTS_ROLLUP_SQL),
    (seasons.run_points_by_decade_pivot, seasons.POINTS_BY_DECADE_PIVOT_SQL),
    (seasons.run_season_travel_distance, seasons.SEASON_TRAVEL_DISTANCE_SQL),
    (seasons.run_standings_after_each_round, seasons.STANDINGS_AFTER_EACH_ROUND_SQL),
    (seasons.run_championship_margin, seasons.CHAMPIONSHIP_MARGIN_SQL),
    (seasons.run_points_scale_by_season, seasons.POINTS_SCALE_BY_SEASON_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    got = job(spark, tables)
    expected = duck(tables, sql)
    assert got.columns == list(expected.columns)
    assert_same_rows(got, expected)


def test_approx_distinct_drivers_within_five_percent(spark, sf001):
    got = {r.race_year: r.drivers for r in seasons.run_approx_distinct_drivers_per_season(spark, sf001).collect()}
    exact = duck(sf001, """
        WITH m AS (SELECT raceId, max(file_date) fd FROM results GROUP BY raceId),
        cur AS (SELECT r.* FROM results r JOIN m ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd),
        ra AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
        SELECT ra.year AS race_year, count(DISTINCT cur.driverId) AS n FROM cur JOIN ra ON cur.raceId = ra.raceId
        GROUP BY ra.year""")
    assert set(got) == set(exact.race_year)
    for year, n in zip(exact.race_year, exact.n):
        assert abs(got[year] - n) <= 0.05 * n
