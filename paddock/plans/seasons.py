"""Season-level reports: rescored standings, points shares, roll-ups, pivots, travel and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import great_circle_km, modern_points
from paddock.operators.ranking import rank_within, rows_before
from paddock.plans.careers import with_race_year
from paddock.plans.current_sql import CURRENT_RESULTS_SQL, LATEST_DIMENSIONS_SQL, with_ctes
from paddock.plans.inputs import Racing

DECADES = (1950, 1960, 1970, 1980, 1990, 2000, 2010, 2020)


def standings_under_modern_points(data: Racing) -> DataFrame:
    """Every season rescored with the modern 25-18-15-12-10-8-6-4-2-1 scale; drivers ranked by id."""
    rows = with_race_year(data.clean_results(), data.races())
    totals = rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum(modern_points("position")).cast("long").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return rank_within(totals, ["race_year"], [("points", "desc"), ("wins", "desc")]).select(
        "race_year", "driver_id", "points", "wins", "rank")


def constructor_points_share(data: Racing) -> DataFrame:
    """Each team's points per season and its share of the season's points (NULL when that total is 0)."""
    rows = with_race_year(data.clean_results(), data.races())
    team = rows.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("points"))
    season = team.groupBy(F.col("race_year").alias("_season")).agg(F.sum("points").alias("_season_points"))
    out = team.join(season, F.col("race_year").eqNullSafe(F.col("_season")), "inner")
    share = F.when(F.col("_season_points") != 0, F.col("points") / F.col("_season_points"))
    return out.select("race_year", "constructor_id", "points", share.alias("share"))


def points_rollup(data: Racing) -> DataFrame:
    """Points by season, team and driver, with subtotals per season and team, per season and overall."""
    rows = with_race_year(data.clean_results(), data.races())
    rolled = rows.rollup("race_year", F.col("constructorId").alias("constructor_id"),
                         F.col("driverId").alias("driver_id")).agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("total_points"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3)).cast("int")
    return rolled.select(level.alias("grouping_level"), "race_year", "constructor_id", "driver_id",
                         "total_points", "rows")


def points_by_decade_pivot(data: Racing, decades=DECADES) -> DataFrame:
    """One row per team with its points in each decade as a column (NULL without results then)."""
    rows = with_race_year(data.clean_results(), data.races())
    decade = (F.floor(F.col("race_year") / 10) * 10).cast("int")
    pivoted = (rows.withColumn("decade", decade)
               .groupBy(F.col("constructorId").alias("constructor_id"))
               .pivot("decade", list(decades))
               .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double")))
    return pivoted.select("constructor_id", *[F.col(str(d)).alias(f"points_{d}") for d in decades])


def season_travel_distance(data: Racing) -> DataFrame:
    """Great-circle kilometres between consecutive venues of each season (date text, then race id).

    Races are numbered in one global (season, date, race id) order with a
    distributed running count, so consecutive races pair up by an equi-join on
    that number instead of a window holding a whole season.
    """
    circuits = data.circuits().where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        F.col("circuitId").alias("_circuit"), "lat", "lng")
    races = data.races().join(circuits, F.col("circuitId") == F.col("_circuit"), "inner").select(
        "year", "date", "raceId", "lat", "lng")
    numbered = rows_before(races, [F.col("year").asc_nulls_first(), F.col("date").asc_nulls_first(),
                                   F.col("raceId").asc_nulls_first()], out_col="_n")
    prev = numbered.select((F.col("_n") + 1).alias("_next"), F.col("year").alias("_pyear"),
                           F.col("lat").alias("_plat"), F.col("lng").alias("_plng"))
    legs = numbered.join(prev, (F.col("_n") == F.col("_next")) & F.col("year").eqNullSafe(F.col("_pyear")), "left")
    leg_km = F.when(F.col("_plat").isNotNull(), great_circle_km("_plat", "_plng", "lat", "lng")).otherwise(0.0)
    return legs.groupBy(F.col("year").alias("race_year")).agg(
        F.count(F.lit(1)).alias("races"), F.sum(leg_km).alias("travel_km"))


def approx_distinct_drivers_per_season(data: Racing, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per season (relative standard deviation ``rsd``)."""
    rows = with_race_year(data.current_results(), data.races())
    return rows.groupBy("race_year").agg(
        F.approx_count_distinct("driverId", rsd).cast("double").alias("drivers"))


def run_standings_under_modern_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings rescored with the modern points scale."""
    return standings_under_modern_points(Racing.landed(spark, tables_dir))


def run_constructor_points_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team points and share of each season's points."""
    return constructor_points_share(Racing.landed(spark, tables_dir))


def run_points_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points with season, team and overall subtotals."""
    return points_rollup(Racing.landed(spark, tables_dir))


def run_points_by_decade_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team points per decade, one column per decade."""
    return points_by_decade_pivot(Racing.landed(spark, tables_dir))


def run_season_travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance travelled between consecutive venues per season."""
    return season_travel_distance(Racing.landed(spark, tables_dir))


def run_approx_distinct_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers per season."""
    return approx_distinct_drivers_per_season(Racing.landed(spark, tables_dir))


_BASE = with_ctes(LATEST_DIMENSIONS_SQL, CURRENT_RESULTS_SQL)
_ROWS = """
, rows AS (SELECT ra.year AS race_year, r.* FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId)
"""

# Check SQL: modern-scale season standings.
STANDINGS_UNDER_MODERN_POINTS_SQL = _BASE + _ROWS + """
, t AS (
  SELECT race_year, driverId AS driver_id,
         CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                  WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM rows GROUP BY race_year, driverId
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC) AS INTEGER) AS rank FROM t
"""

# Check SQL: team share of season points.
CONSTRUCTOR_POINTS_SHARE_SQL = _BASE + _ROWS + """
, t AS (SELECT race_year, constructorId AS constructor_id, CAST(sum(coalesce(points, 0)) AS DOUBLE) AS points
        FROM rows GROUP BY race_year, constructorId),
s AS (SELECT race_year, sum(points) AS total FROM t GROUP BY race_year)
SELECT t.race_year, t.constructor_id, t.points, CASE WHEN s.total <> 0 THEN t.points / s.total END AS share
FROM t JOIN s ON t.race_year IS NOT DISTINCT FROM s.race_year
"""

# Check SQL: points roll-up with subtotals.
POINTS_ROLLUP_SQL = _BASE + _ROWS + """
SELECT CAST(CASE grouping(race_year, constructorId, driverId) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS grouping_level,
       race_year, constructorId AS constructor_id, driverId AS driver_id,
       CAST(sum(coalesce(points, 0)) AS DOUBLE) AS total_points, count(*) AS rows
FROM rows GROUP BY ROLLUP (race_year, constructorId, driverId)
"""

# Check SQL: team points per decade.
POINTS_BY_DECADE_PIVOT_SQL = _BASE + _ROWS + """
SELECT constructorId AS constructor_id,
""" + ",\n".join(
    f"  CAST(sum(CASE WHEN race_year // 10 * 10 = {d} THEN coalesce(points, 0) END) AS DOUBLE) AS points_{d}"
    for d in DECADES) + """
FROM rows GROUP BY constructorId
"""

# Check SQL: season travel distance.
SEASON_TRAVEL_DISTANCE_SQL = with_ctes(LATEST_DIMENSIONS_SQL) + """
, r AS (
  SELECT ra.year, c.lat, c.lng,
         lag(c.lat) OVER (PARTITION BY ra.year ORDER BY ra.date NULLS FIRST, ra.raceId) AS plat,
         lag(c.lng) OVER (PARTITION BY ra.year ORDER BY ra.date NULLS FIRST, ra.raceId) AS plng
  FROM races_cur ra JOIN circuits_cur c ON ra.circuitId = c.circuitId
  WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL
)
SELECT year AS race_year, count(*) AS races,
       sum(CASE WHEN plat IS NULL THEN 0.0 ELSE 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(lat - plat) / 2), 2) +
           cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2)))) END) AS travel_km
FROM r GROUP BY year
"""


def standings_after_each_round(data: Racing) -> DataFrame:
    """Running season points and standing of each driver after every round they raced.

    A driver's total only changes in rounds they race, so each driver's season
    is a series of intervals [round raced, next round raced) with a constant
    total.  Expanding those intervals over the season's rounds gives, for every
    round, the totals of all drivers active so far; these are counted per
    (season, round, total), and a driver's standing is one plus the drivers
    with a higher total in that round.  The work grows with active drivers x
    rounds per season.  Rows without a round number have no place in the
    order and are left out.
    """
    races = data.races().where(F.col("round").isNotNull()).select(
        F.col("raceId").alias("_race"), F.col("year").alias("race_year"), "round")
    rows = data.clean_results().join(races, F.col("raceId") == F.col("_race"), "inner")
    per_round = rows.groupBy("race_year", "round", F.col("driverId").alias("driver_id")).agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("_pts"))
    season_driver = Window.partitionBy("race_year", "driver_id").orderBy("round")
    running = per_round.select(
        "race_year", "round", "driver_id",
        F.sum("_pts").over(season_driver.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_points"),
        F.lead("round").over(season_driver).alias("_next"))
    last = per_round.groupBy(F.col("race_year").alias("_season")).agg(F.max("round").alias("_last"))
    spans = running.join(last, F.col("race_year").eqNullSafe(F.col("_season")), "inner")
    until = F.coalesce(F.col("_next") - 1, F.col("_last"))
    active = spans.select("race_year", F.explode(F.sequence(F.col("round"), until)).alias("_k"),
                          "cumulative_points")
    counts = active.groupBy("race_year", "_k", "cumulative_points").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("race_year", "_k").orderBy(F.col("cumulative_points").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(F.col("race_year").alias("_s"), "_k", F.col("cumulative_points").alias("_v"),
                          (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("standing"))
    out = running.join(ranks, F.col("race_year").eqNullSafe(F.col("_s")) & (F.col("round") == F.col("_k"))
                       & (F.col("cumulative_points") == F.col("_v")), "inner")
    return out.select("race_year", "round", "driver_id", "cumulative_points", "standing")


def run_standings_after_each_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running points and standing of each driver after every round they raced."""
    return standings_after_each_round(Racing.landed(spark, tables_dir))


# Check SQL: running season standings after each round.
STANDINGS_AFTER_EACH_ROUND_SQL = _BASE + """
, rp AS (
  SELECT ra.year AS race_year, ra.round, r.driverId AS driver_id, CAST(sum(coalesce(r.points, 0)) AS DOUBLE) AS pts
  FROM clean_results r JOIN races_cur ra ON r.raceId = ra.raceId WHERE ra.round IS NOT NULL GROUP BY ALL
), q AS (
  SELECT race_year, round, driver_id,
         sum(pts) OVER (PARTITION BY race_year, driver_id ORDER BY round) AS cumulative_points
  FROM rp
), rounds AS (SELECT DISTINCT race_year, round FROM rp),
state AS (
  SELECT rd.race_year, rd.round AS k, q.driver_id, arg_max(q.cumulative_points, q.round) AS v
  FROM rounds rd JOIN q ON rd.race_year IS NOT DISTINCT FROM q.race_year AND q.round <= rd.round
  GROUP BY ALL
)
SELECT q.race_year, q.round, q.driver_id, q.cumulative_points,
       CAST(1 + (SELECT count(*) FROM state s WHERE s.race_year IS NOT DISTINCT FROM q.race_year
                 AND s.k = q.round AND s.v > q.cumulative_points) AS INTEGER) AS standing
FROM q
"""


def championship_margin(data: Racing) -> DataFrame:
    """How close each title was: the leading season total, how many drivers share it, the next-best
    total and the gap between them (per driver id, NULL points counting 0)."""
    rows = with_race_year(data.clean_results(), data.races())
    totals = rows.groupBy("race_year", "driverId").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("total"))
    top = totals.groupBy(F.col("race_year").alias("_season")).agg(F.max("total").alias("leader_points"))
    joined = totals.join(top, F.col("race_year").eqNullSafe(F.col("_season")), "inner")
    out = joined.groupBy("race_year", "leader_points").agg(
        F.count_if(F.col("total") == F.col("leader_points")).alias("leaders"),
        F.max(F.when(F.col("total") < F.col("leader_points"), F.col("total"))).alias("runner_up_points"))
    return out.select("race_year", "leaders", "leader_points", "runner_up_points",
                      (F.col("leader_points") - F.col("runner_up_points")).alias("margin"))


def points_scale_by_season(data: Racing) -> DataFrame:
    """The points most often awarded for each finishing position 1-10 in each season.

    Shows when the scoring scale changed.  Ties between values go to the
    higher value; ``results`` counts the results that received it.
    """
    rows = with_race_year(data.clean_results(), data.races()).where(
        F.col("position").between(1, 10) & F.col("points").isNotNull())
    counts = rows.groupBy("race_year", "position", F.col("points").cast("double").alias("points")).agg(
        F.count(F.lit(1)).alias("results"))
    best = counts.groupBy("race_year", "position").agg(F.max(F.struct("results", "points")).alias("_b"))
    return best.select("race_year", "position", F.col("_b.points").alias("points"),
                       F.col("_b.results").alias("results"))


def run_championship_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title margin per season."""
    return championship_margin(Racing.landed(spark, tables_dir))


def run_points_scale_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual points per finishing position per season."""
    return points_scale_by_season(Racing.landed(spark, tables_dir))


# Check SQL: title margin per season.
CHAMPIONSHIP_MARGIN_SQL = _BASE + _ROWS + """
, t AS (SELECT race_year, driverId, CAST(sum(coalesce(points, 0)) AS DOUBLE) AS total FROM rows GROUP BY ALL),
m AS (SELECT race_year, max(total) AS leader_points FROM t GROUP BY race_year)
SELECT m.race_year, count(CASE WHEN t.total = m.leader_points THEN 1 END) AS leaders, m.leader_points,
       max(CASE WHEN t.total < m.leader_points THEN t.total END) AS runner_up_points,
       m.leader_points - max(CASE WHEN t.total < m.leader_points THEN t.total END) AS margin
FROM t JOIN m ON t.race_year IS NOT DISTINCT FROM m.race_year
GROUP BY m.race_year, m.leader_points
"""

# Check SQL: usual points per finishing position per season.
POINTS_SCALE_BY_SEASON_SQL = _BASE + _ROWS + """
, c AS (SELECT race_year, position, CAST(points AS DOUBLE) AS points, count(*) AS results FROM rows
        WHERE position BETWEEN 1 AND 10 AND points IS NOT NULL GROUP BY ALL)
SELECT race_year, position, arg_max(points, (results, points)) AS points, max(results) AS results
FROM c GROUP BY race_year, position
"""
