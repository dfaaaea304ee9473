"""Pit-stop and qualifying analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.operators.ranking import rank_within
from paddock.plans.careers import with_race_year
from paddock.plans.current_sql import CLEAN_STOPS_SQL, CURRENT_RESULTS_SQL, LATEST_DIMENSIONS_SQL, with_ctes
from paddock.plans.inputs import Racing


def pit_stop_summary(data: Racing) -> DataFrame:
    """Stops, total and fastest stop time per driver and race."""
    stops = data.clean_stops(["milliseconds"])
    out = stops.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("stops"), F.sum(F.col("milliseconds").cast("long")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"))
    return out.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stops",
                      "total_ms", "fastest_ms")


def pit_stop_team_ranking(data: Racing) -> DataFrame:
    """Teams ranked each season by their exact median stop time (fastest first)."""
    team = data.clean_results().groupBy(F.col("raceId").alias("_race"), F.col("driverId").alias("_driver")).agg(
        F.min("constructorId").alias("constructor_id"))
    stops = (data.clean_stops(["milliseconds"]).where(F.col("milliseconds").isNotNull())
             .join(team, (F.col("raceId") == F.col("_race")) & (F.col("driverId") == F.col("_driver")), "inner")
             .where(F.col("constructor_id").isNotNull()))
    rows = with_race_year(stops, data.races())
    med = rows.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"), F.median("milliseconds").cast("double").alias("median_ms"))
    # Medians are whole or half milliseconds, so a season has few different ones, however many teams it has.
    return rank_within(med, ["race_year"], [("median_ms", "asc")]).select(
        "race_year", "constructor_id", "stops", "median_ms", "rank")


def qualifying_times(data: Racing) -> DataFrame:
    """Parsed session times, each car's best time and its gap to pole in that race."""
    q = data.raw("qualifying")
    timed = q.select(F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
                     F.col("driverId").alias("driver_id"), "position",
                     lap_time_ms("q1").alias("q1_ms"), lap_time_ms("q2").alias("q2_ms"),
                     lap_time_ms("q3").alias("q3_ms"))
    timed = timed.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))
    pole = timed.groupBy(F.col("race_id").alias("_race")).agg(F.min("best_ms").alias("_pole"))
    out = timed.join(pole, F.col("race_id").eqNullSafe(F.col("_race")), "left")
    return out.select("qualify_id", "race_id", "driver_id", "position", "q1_ms", "q2_ms", "q3_ms", "best_ms",
                      (F.col("best_ms") - F.col("_pole")).alias("gap_ms"))


def qualifying_vs_race(data: Racing) -> DataFrame:
    """Average qualifying position against average finishing order per driver and season."""
    q = data.raw("qualifying").where(F.col("position").isNotNull()).select(
        F.col("raceId").alias("_race"), F.col("driverId").alias("_driver"), F.col("position").alias("_qpos"))
    results = data.clean_results().where(F.col("positionOrder").isNotNull())
    pairs = results.join(q, (F.col("raceId") == F.col("_race")) & (F.col("driverId") == F.col("_driver")), "inner")
    rows = with_race_year(pairs, data.races())
    return rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("raceId").alias("races"), F.avg("_qpos").alias("avg_qualifying"),
        F.avg("positionOrder").alias("avg_finish"))


def run_pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops and stop times per driver and race."""
    return pit_stop_summary(Racing.landed(spark, tables_dir))


def run_pit_stop_team_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams ranked by median stop time per season."""
    return pit_stop_team_ranking(Racing.landed(spark, tables_dir))


def run_qualifying_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed qualifying times, best time and gap to pole."""
    return qualifying_times(Racing.landed(spark, tables_dir))


def run_qualifying_vs_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying position against finishing order per driver and season."""
    return qualifying_vs_race(Racing.landed(spark, tables_dir))


_STOPS = with_ctes(CLEAN_STOPS_SQL)

# Check SQL: stops per driver and race.
PIT_STOP_SUMMARY_SQL = _STOPS + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms
FROM clean_stops GROUP BY raceId, driverId
"""

# Check SQL: teams ranked by median stop time.
PIT_STOP_TEAM_RANKING_SQL = with_ctes(LATEST_DIMENSIONS_SQL, CURRENT_RESULTS_SQL, CLEAN_STOPS_SQL) + """
, team AS (SELECT raceId, driverId, min(constructorId) AS constructor_id FROM clean_results GROUP BY ALL),
m AS (
  SELECT ra.year AS race_year, t.constructor_id, count(*) AS stops,
         quantile_cont(s.milliseconds, 0.5) AS median_ms
  FROM clean_stops s JOIN team t ON s.raceId = t.raceId AND s.driverId = t.driverId
  JOIN races_cur ra ON s.raceId = ra.raceId
  WHERE s.milliseconds IS NOT NULL AND t.constructor_id IS NOT NULL
  GROUP BY ra.year, t.constructor_id
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY median_ms) AS INTEGER) AS rank FROM m
"""

_PARSE = """CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
    THEN CAST(split_part({c}, ':', 1) AS INTEGER) * 60000
         + CAST(split_part(split_part({c}, ':', 2), '.', 1) AS INTEGER) * 1000
         + CAST(split_part({c}, '.', 2) AS INTEGER) END"""

# Check SQL: parsed qualifying times and gap to pole.
QUALIFYING_TIMES_SQL = f"""
WITH t AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, position,
         {_PARSE.format(c='q1')} AS q1_ms, {_PARSE.format(c='q2')} AS q2_ms, {_PARSE.format(c='q3')} AS q3_ms
  FROM qualifying
), b AS (SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM t)
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms FROM b
"""

# Check SQL: qualifying against race finish.
QUALIFYING_VS_RACE_SQL = with_ctes(LATEST_DIMENSIONS_SQL, CURRENT_RESULTS_SQL) + """
SELECT ra.year AS race_year, r.driverId AS driver_id, count(DISTINCT r.raceId) AS races,
       avg(q.position) AS avg_qualifying, avg(r.positionOrder) AS avg_finish
FROM clean_results r JOIN qualifying q ON r.raceId = q.raceId AND r.driverId = q.driverId
JOIN races_cur ra ON r.raceId = ra.raceId
WHERE q.position IS NOT NULL AND r.positionOrder IS NOT NULL
GROUP BY ra.year, r.driverId
"""
