"""Check SQL (DuckDB dialect) for the current views, used by the tests to check the jobs.

The views ``circuits``, ``races``, ``constructors``, ``drivers``, ``results``,
``pit_stops``, ``lap_times`` and ``qualifying`` are the raw tables, every
delivery included.  These common table expressions state the merge rules
plainly; each report's SQL builds on them.
"""

# Latest snapshot of each dimension.
LATEST_DIMENSIONS_SQL = """
races_cur AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
circuits_cur AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
drivers_cur AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
constructors_cur AS (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors))
"""

# Per race, the results of the latest delivery carrying it (repeats kept), then without repeats.
CURRENT_RESULTS_SQL = """
cur_results AS (
  SELECT r.* FROM results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
clean_results AS (SELECT DISTINCT * FROM cur_results)
"""

# Per (race, driver, lap) and (race, driver, stop), the row of the latest delivery holding it.
CLEAN_LAPS_SQL = """
clean_laps AS (
  SELECT DISTINCT l.* FROM lap_times l
  JOIN (SELECT raceId, driverId, lap, max(file_date) AS fd FROM lap_times GROUP BY ALL) m
    ON l.raceId = m.raceId AND l.driverId = m.driverId AND l.lap = m.lap AND l.file_date = m.fd
)
"""

CLEAN_STOPS_SQL = """
clean_stops AS (
  SELECT DISTINCT p.* FROM pit_stops p
  JOIN (SELECT raceId, driverId, stop, max(file_date) AS fd FROM pit_stops GROUP BY ALL) m
    ON p.raceId = m.raceId AND p.driverId = m.driverId AND p.stop = m.stop AND p.file_date = m.fd
)
"""


def with_ctes(*parts: str) -> str:
    """Join common table expressions into one ``WITH`` clause."""
    return "WITH " + ",\n".join(p.strip() for p in parts)
