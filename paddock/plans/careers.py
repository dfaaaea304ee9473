"""Driver, team and venue histories from the clean results.

All reports here start from the clean results (per race the latest delivery,
identical repeated rows once) and the latest dimension snapshots.  Each is a
few joins and one grouped aggregation, so every step shuffles on its own
grouping keys and combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, parse_date
from paddock.plans.current_sql import CURRENT_RESULTS_SQL, LATEST_DIMENSIONS_SQL, with_ctes
from paddock.plans.inputs import Racing


def with_race_year(results: DataFrame, races: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``race_year`` from the latest races snapshot (inner: results of missing races drop)."""
    years = races.select(F.col("raceId").alias("_ry_race"), F.col("year").alias("race_year"))
    return results.join(years, F.col("raceId") == F.col("_ry_race"), how).drop("_ry_race")


def driver_career_summary(data: Racing) -> DataFrame:
    """Starts, wins, podiums, poles, points and first and last season per driver."""
    rows = with_race_year(data.clean_results(), data.races(), "left")
    return rows.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("raceId").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("total_points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"))


def driver_age_at_first_win(data: Racing) -> DataFrame:
    """Each winner's first win (earliest date, then smallest race id) and age in days that day."""
    races = data.races().select(F.col("raceId").alias("_race"), parse_date("date").alias("_date"))
    wins = (data.clean_results().where(F.col("position") == 1)
            .join(races, F.col("raceId") == F.col("_race"), "inner").where(F.col("_date").isNotNull()))
    first = wins.groupBy("driverId").agg(F.min(F.struct("_date", "raceId")).alias("_first"))
    dob = data.drivers().select(F.col("driverId").alias("_driver"), "dob")
    out = first.join(dob, F.col("driverId") == F.col("_driver"), "left")
    return out.select(F.col("driverId").alias("driver_id"),
                      F.col("_first.raceId").alias("first_win_race_id"),
                      F.col("_first._date").alias("first_win_date"),
                      F.datediff(F.col("_first._date"), F.col("dob")).alias("age_days"))


def race_winners(data: Racing) -> DataFrame:
    """Each race's winners with race, driver and team details (missing parents give NULLs)."""
    wins = (data.clean_results().where(F.col("position") == 1)
            .groupBy("raceId", "driverId").agg(F.min("constructorId").alias("constructorId")))
    races = data.races().select(F.col("raceId").alias("_race"), F.col("year").alias("race_year"), "round",
                                F.col("name").alias("race_name"), F.col("date").alias("race_date"))
    drivers = data.drivers().select(F.col("driverId").alias("_driver"), full_name("name").alias("driver_name"))
    teams = data.constructors().select(F.col("constructorId").alias("_team"), F.col("name").alias("team"))
    out = (wins.join(races, F.col("raceId") == F.col("_race"), "left")
           .join(drivers, F.col("driverId") == F.col("_driver"), "left")
           .join(teams, F.col("constructorId") == F.col("_team"), "left"))
    return out.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                      F.col("constructorId").alias("constructor_id"), "race_year", "round", "race_name",
                      "race_date", "driver_name", "team")


def nationality_wins(data: Racing) -> DataFrame:
    """Wins per season by driver nationality (a missing driver or nationality is its own NULL group)."""
    wins = with_race_year(data.clean_results().where(F.col("position") == 1), data.races())
    drivers = data.drivers().select(F.col("driverId").alias("_driver"), "nationality")
    return (wins.join(drivers, F.col("driverId") == F.col("_driver"), "left")
            .groupBy("race_year", "nationality").agg(F.count(F.lit(1)).alias("wins")))


def teammate_head_to_head(data: Racing) -> DataFrame:
    """How often each of two team-mates finished ahead of the other in shared races.

    A driver's finish in a race for a team is their least ``positionOrder``
    there.  Pairs come from a self-join on (race, team); a race has at most a
    few cars per team, so each (race, team) group yields only a handful of
    pairs.  The pair rows are then summed per season, team and pair.
    """
    rows = with_race_year(data.clean_results(), data.races())
    best = rows.groupBy("race_year", "raceId", "constructorId", "driverId").agg(
        F.min("positionOrder").alias("finish"))
    a = best.select("race_year", "raceId", "constructorId", F.col("driverId").alias("driver_a"),
                    F.col("finish").alias("finish_a"))
    b = best.select(F.col("raceId").alias("_race_b"), F.col("constructorId").alias("_team_b"),
                    F.col("driverId").alias("driver_b"), F.col("finish").alias("finish_b"))
    pairs = a.join(b, (F.col("raceId") == F.col("_race_b")) & (F.col("constructorId") == F.col("_team_b"))
                   & (F.col("driver_a") < F.col("driver_b")), "inner")
    return pairs.groupBy("race_year", F.col("constructorId").alias("constructor_id"), "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("finish_a") < F.col("finish_b")).alias("a_ahead"),
        F.count_if(F.col("finish_b") < F.col("finish_a")).alias("b_ahead"))


def grid_to_finish_gain(data: Racing) -> DataFrame:
    """Average and best places gained from grid to classification per driver and season."""
    rows = with_race_year(data.clean_results(), data.races()).where(
        (F.col("grid") != 0) & F.col("grid").isNotNull() & F.col("positionOrder").isNotNull())
    gain = F.col("grid") - F.col("positionOrder")
    return rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("starts"), F.avg(gain).alias("avg_gain"), F.max(gain).alias("best_gain"))


def dnf_rate_by_team(data: Racing) -> DataFrame:
    """Share of each team's entries per season that were not classified."""
    rows = with_race_year(data.clean_results(), data.races())
    out = rows.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("not_classified"))
    return out.withColumn("rate", F.col("not_classified") / F.col("entries"))


def circuit_history(data: Racing) -> DataFrame:
    """Per venue of the latest snapshot: races held, seasons spanned and distinct winners."""
    races = data.races()
    held = races.groupBy(F.col("circuitId").alias("_c_races")).agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    venue = races.select(F.col("raceId").alias("_race"), F.col("circuitId").alias("_venue"))
    winners = (data.clean_results().where(F.col("position") == 1)
               .join(venue, F.col("raceId") == F.col("_race"), "inner")
               .groupBy(F.col("_venue").alias("_c_wins")).agg(F.countDistinct("driverId").alias("distinct_winners")))
    circuits = data.circuits().select(F.col("circuitId").alias("circuit_id"), "name", "country")
    out = (circuits.join(held, F.col("circuit_id") == F.col("_c_races"), "left")
           .join(winners, F.col("circuit_id") == F.col("_c_wins"), "left"))
    return out.select("circuit_id", "name", "country", F.coalesce("races", F.lit(0)).alias("races"),
                      "first_year", "last_year",
                      F.coalesce("distinct_winners", F.lit(0)).alias("distinct_winners"))


# Result status codes: 1 is a finish, 11 to 13 are finishes some laps down, any other code is a retirement.
FINISHED_STATUS = 1
LAPS_DOWN_STATUSES = (11, 12, 13)


def constructor_reliability(data: Racing) -> DataFrame:
    """Per team and season: entries that finished, finished laps down, retired, or carry no status."""
    rows = with_race_year(data.clean_results(), data.races())
    status = F.col("statusId")
    laps_down = status.isin(*LAPS_DOWN_STATUSES)
    out = rows.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(status == FINISHED_STATUS).alias("finished"),
        F.count_if(laps_down).alias("laps_down"),
        F.count_if(status.isNotNull() & (status != FINISHED_STATUS) & ~laps_down).alias("retired"),
        F.count_if(status.isNull()).alias("no_status"))
    return out.withColumn("retirement_rate", F.col("retired") / F.col("entries"))


def pole_conversion(data: Racing) -> DataFrame:
    """Per season: races with a pole sitter (a clean result from grid 1), races a pole sitter won, and the share.

    One aggregate per race (was there a pole sitter, did a pole sitter win), then one per season.
    """
    rows = with_race_year(data.clean_results(), data.races())
    per_race = rows.groupBy("race_year", "raceId").agg(
        F.max((F.col("grid") == 1).cast("int")).alias("_pole"),
        F.max(((F.col("grid") == 1) & (F.col("position") == 1)).cast("int")).alias("_won"))
    out = per_race.where(F.col("_pole") == 1).groupBy("race_year").agg(
        F.count(F.lit(1)).alias("races_with_pole"), F.count_if(F.col("_won") == 1).alias("won_from_pole"))
    return out.withColumn("conversion", F.col("won_from_pole") / F.col("races_with_pole"))


def run_driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals per driver."""
    return driver_career_summary(Racing.landed(spark, tables_dir))


def run_driver_age_at_first_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each winner's first win and age in days on that day."""
    return driver_age_at_first_win(Racing.landed(spark, tables_dir))


def run_race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each race's winners with race, driver and team details."""
    return race_winners(Racing.landed(spark, tables_dir))


def run_nationality_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins per season by driver nationality."""
    return nationality_wins(Racing.landed(spark, tables_dir))


def run_teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-to-head records of team-mates per season."""
    return teammate_head_to_head(Racing.landed(spark, tables_dir))


def run_grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    return grid_to_finish_gain(Racing.landed(spark, tables_dir))


def run_dnf_rate_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of unclassified entries per team and season."""
    return dnf_rate_by_team(Racing.landed(spark, tables_dir))


def run_constructor_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishes, laps-down finishes and retirements per team and season."""
    return constructor_reliability(Racing.landed(spark, tables_dir))


def run_pole_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races won from pole per season."""
    return pole_conversion(Racing.landed(spark, tables_dir))


def run_circuit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races, seasons and distinct winners per venue."""
    return circuit_history(Racing.landed(spark, tables_dir))


_BASE = with_ctes(LATEST_DIMENSIONS_SQL, CURRENT_RESULTS_SQL)

# Check SQL: career totals per driver over clean results.
DRIVER_CAREER_SUMMARY_SQL = _BASE + """
SELECT r.driverId AS driver_id, count(DISTINCT r.raceId) AS starts,
       count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
       count(CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       count(CASE WHEN r.grid = 1 THEN 1 END) AS poles,
       CAST(sum(coalesce(r.points, 0)) AS DOUBLE) AS total_points,
       min(ra.year) AS first_year, max(ra.year) AS last_year
FROM clean_results r LEFT JOIN races_cur ra ON r.raceId = ra.raceId
GROUP BY r.driverId
"""

# Check SQL: first win (earliest date, then smallest race id) and age in days.
DRIVER_AGE_AT_FIRST_WIN_SQL = _BASE + """
, wins AS (
  SELECT r.driverId, r.raceId, try_strptime(ra.date, '%Y-%m-%d')::DATE AS d
  FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId
  WHERE r.position = 1 AND try_strptime(ra.date, '%Y-%m-%d') IS NOT NULL
), firsts AS (
  SELECT driverId, arg_min(raceId, (d, raceId)) AS race_id, min(d) AS d FROM wins GROUP BY driverId
)
SELECT f.driverId AS driver_id, f.race_id AS first_win_race_id, f.d AS first_win_date,
       CAST(f.d - dr.dob AS INTEGER) AS age_days
FROM firsts f LEFT JOIN drivers_cur dr ON f.driverId = dr.driverId
"""

# Check SQL: winners of each race with details.
RACE_WINNERS_SQL = _BASE + """
, w AS (SELECT raceId, driverId, min(constructorId) AS constructorId FROM clean_results WHERE position = 1
        GROUP BY raceId, driverId)
SELECT w.raceId AS race_id, w.driverId AS driver_id, w.constructorId AS constructor_id, ra.year AS race_year,
       ra.round, ra.name AS race_name, ra.date AS race_date,
       d.name.forename || ' ' || d.name.surname AS driver_name, t.name AS team
FROM w LEFT JOIN races_cur ra ON w.raceId = ra.raceId
LEFT JOIN drivers_cur d ON w.driverId = d.driverId
LEFT JOIN constructors_cur t ON w.constructorId = t.constructorId
"""

# Check SQL: wins per season and nationality.
NATIONALITY_WINS_SQL = _BASE + """
SELECT ra.year AS race_year, d.nationality, count(*) AS wins
FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId
LEFT JOIN drivers_cur d ON r.driverId = d.driverId
WHERE r.position = 1
GROUP BY ra.year, d.nationality
"""

# Check SQL: team-mate head-to-head per season.
TEAMMATE_HEAD_TO_HEAD_SQL = _BASE + """
, best AS (
  SELECT ra.year AS race_year, r.raceId, r.constructorId, r.driverId, min(r.positionOrder) AS finish
  FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId
  GROUP BY ALL
)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races, count(CASE WHEN a.finish < b.finish THEN 1 END) AS a_ahead,
       count(CASE WHEN b.finish < a.finish THEN 1 END) AS b_ahead
FROM best a JOIN best b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
"""

# Check SQL: grid-to-finish gain per driver and season.
GRID_TO_FINISH_GAIN_SQL = _BASE + """
SELECT ra.year AS race_year, r.driverId AS driver_id, count(*) AS starts,
       avg(r.grid - r.positionOrder) AS avg_gain, max(r.grid - r.positionOrder) AS best_gain
FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId
WHERE r.grid <> 0 AND r.grid IS NOT NULL AND r.positionOrder IS NOT NULL
GROUP BY ra.year, r.driverId
"""

# Check SQL: unclassified share per team and season.
DNF_RATE_BY_TEAM_SQL = _BASE + """
SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS entries,
       count(CASE WHEN r.position IS NULL THEN 1 END) AS not_classified,
       count(CASE WHEN r.position IS NULL THEN 1 END) / count(*) AS rate
FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId
GROUP BY ra.year, r.constructorId
"""

# Check SQL: per-venue history.
CIRCUIT_HISTORY_SQL = _BASE + """
, held AS (SELECT circuitId, count(*) AS races, min(year) AS first_year, max(year) AS last_year
           FROM races_cur GROUP BY circuitId),
winners AS (SELECT ra.circuitId, count(DISTINCT r.driverId) AS distinct_winners
            FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId WHERE r.position = 1
            GROUP BY ra.circuitId)
SELECT c.circuitId AS circuit_id, c.name, c.country, coalesce(h.races, 0) AS races, h.first_year, h.last_year,
       coalesce(w.distinct_winners, 0) AS distinct_winners
FROM circuits_cur c LEFT JOIN held h ON c.circuitId = h.circuitId
LEFT JOIN winners w ON c.circuitId = w.circuitId
"""

# Check SQL: finishes and retirements per team and season.
CONSTRUCTOR_RELIABILITY_SQL = _BASE + """
SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS entries,
       count(CASE WHEN r.statusId = 1 THEN 1 END) AS finished,
       count(CASE WHEN r.statusId IN (11, 12, 13) THEN 1 END) AS laps_down,
       count(CASE WHEN r.statusId IS NOT NULL AND r.statusId <> 1 AND r.statusId NOT IN (11, 12, 13) THEN 1 END)
         AS retired,
       count(CASE WHEN r.statusId IS NULL THEN 1 END) AS no_status,
       count(CASE WHEN r.statusId IS NOT NULL AND r.statusId <> 1 AND r.statusId NOT IN (11, 12, 13) THEN 1 END)
         / count(*) AS retirement_rate
FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId
GROUP BY ra.year, r.constructorId
"""

# Check SQL: races won from pole per season.
POLE_CONVERSION_SQL = _BASE + """
, per_race AS (
  SELECT ra.year AS race_year, r.raceId, max(CASE WHEN r.grid = 1 THEN 1 ELSE 0 END) AS pole,
         max(CASE WHEN r.grid = 1 AND r.position = 1 THEN 1 ELSE 0 END) AS won
  FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId GROUP BY ALL
)
SELECT race_year, count(*) AS races_with_pole, count(CASE WHEN won = 1 THEN 1 END) AS won_from_pole,
       count(CASE WHEN won = 1 THEN 1 END) / count(*) AS conversion
FROM per_race WHERE pole = 1 GROUP BY race_year
"""
