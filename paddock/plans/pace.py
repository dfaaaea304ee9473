"""What lap times and stops say about a race: underlying pace, and places won in the pits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.current_sql import CLEAN_LAPS_SQL, CLEAN_STOPS_SQL, with_ctes
from paddock.plans.inputs import Racing

SLOW_LAP = 1.5
EXACT = "decimal(18, 0)"


def race_pace(data: Racing, slow: float = SLOW_LAP) -> DataFrame:
    """Each car's pace in a race, corrected for cars getting faster or slower as it goes on.

    One slope a race and one level a driver are fitted to the lap times by least squares.  Both follow from
    a few sums per car.  These are whole numbers and stay exact up to the one division, because
    what is left after large sums cancel out is what counts.  Laps slower than ``slow`` times the car's median don't count.
    """
    car, race = Window.partitionBy("raceId", "driverId"), Window.partitionBy("raceId")
    timed = data.clean_laps(["milliseconds"]).where("milliseconds IS NOT NULL").withColumn("median", F.median("milliseconds").over(car))
    kept = timed.where(F.col("milliseconds") <= F.lit(slow) * F.col("median"))
    x, y = F.col("lap").cast("decimal(10, 0)"), F.col("milliseconds").cast("decimal(10, 0)")
    total = lambda column, name: F.sum(column).cast(EXACT).alias(name)
    cars = kept.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"), total(x, "x"), total(y, "y"), total(x * x, "xx"), total(x * y, "xy"))
    n = F.col("laps").cast(EXACT)
    apart = lambda product, a, b: ((n * F.col(product)).cast("decimal(38, 0)") - (F.col(a) * F.col(b)).cast("decimal(38, 0)")).cast("double") / F.col("laps")
    spread = F.sum(apart("xx", "x", "x")).over(race)
    slope = F.when(spread > 0, F.sum(apart("xy", "x", "y")).over(race) / spread).otherwise(0.0)
    middle = F.sum("x").over(race).cast("double") / F.sum("laps").over(race)
    mean = lambda c: F.col(c).cast("double") / F.col("laps")
    return cars.select("*", slope.alias("slope_ms"), middle.alias("middle")).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "laps", "slope_ms",
        (mean("y") + F.col("slope_ms") * (F.col("middle") - mean("x"))).alias("pace_ms"))


def undercuts(data: Racing) -> DataFrame:
    """Cars that passed the car directly ahead by making their first pit stop earlier.

    The rival is found by its place on the lap before the stop, so cars are never paired with all others.
    """
    laps = data.clean_laps(["position"]).where("position IS NOT NULL")
    first = data.clean_stops(["lap"]).groupBy("raceId", "driverId").agg(F.min("lap").alias("stop")).where("stop IS NOT NULL")
    before = laps.join(first, ["raceId", "driverId"]).where(F.col("lap") == F.col("stop") - 1).select(
        "raceId", F.col("driverId").alias("driver"), "stop", "lap", (F.col("position") - 1).alias("position"))
    ahead = before.join(laps, ["raceId", "lap", "position"]).select("raceId", "driver", "stop", F.col("driverId").alias("rival"))
    rivals = first.select("raceId", F.col("driverId").alias("rival"), F.col("stop").alias("rival_stop"))
    later = ahead.join(rivals, ["raceId", "rival"]).where("stop < rival_stop").withColumn("lap", F.col("rival_stop") + 1)
    at = lambda who, name: laps.select("raceId", "lap", F.col("driverId").alias(who), F.col("position").alias(name))
    after = later.join(at("driver", "place"), ["raceId", "lap", "driver"]).join(at("rival", "rival_place"), ["raceId", "lap", "rival"])
    return after.where("place < rival_place").select(
        F.col("raceId").alias("race_id"), F.col("driver").alias("driver_id"), F.col("rival").alias("rival_id"),
        F.col("stop").alias("stop_lap"), F.col("rival_stop").alias("rival_stop_lap"))


def run_race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Underlying pace per driver and race."""
    return race_pace(Racing.landed(spark, tables_dir))


def run_undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undercuts of every race."""
    return undercuts(Racing.landed(spark, tables_dir))


# Check SQL: the slope over all laps of a race, each taken from its driver's mean.
RACE_PACE_SQL = with_ctes(CLEAN_LAPS_SQL) + """
, timed AS (SELECT raceId, driverId, lap, milliseconds AS ms, median(milliseconds) OVER (PARTITION BY raceId, driverId) AS med
            FROM clean_laps WHERE milliseconds IS NOT NULL),
kept AS (SELECT *, avg(lap) OVER car AS mx, avg(ms) OVER car AS my, avg(lap) OVER (PARTITION BY raceId) AS m FROM timed WHERE ms <= 1.5 * med
         WINDOW car AS (PARTITION BY raceId, driverId)),
slopes AS (SELECT raceId, CASE WHEN sum((lap - mx) ** 2) > 1e-9 THEN sum((lap - mx) * (ms - my)) / sum((lap - mx) ** 2) ELSE 0 END AS b FROM kept GROUP BY raceId)
SELECT k.raceId AS race_id, driverId AS driver_id, count(*) AS laps, any_value(b) AS slope_ms, any_value(my + b * (m - mx)) AS pace_ms
FROM kept k JOIN slopes s ON k.raceId = s.raceId GROUP BY k.raceId, driverId
"""

# Check SQL: every pair of cars of a race, tested for each condition.
UNDERCUTS_SQL = with_ctes(CLEAN_LAPS_SQL, CLEAN_STOPS_SQL) + """
, f AS (SELECT raceId, driverId, min(lap) AS stop FROM clean_stops WHERE lap IS NOT NULL GROUP BY ALL)
SELECT a.raceId AS race_id, a.driverId AS driver_id, b.driverId AS rival_id, a.stop AS stop_lap, b.stop AS rival_stop_lap
FROM f a JOIN f b ON a.raceId = b.raceId AND a.stop < b.stop
JOIN clean_laps a1 ON a1.raceId = a.raceId AND a1.driverId = a.driverId AND a1.lap = a.stop - 1
JOIN clean_laps b1 ON b1.raceId = a.raceId AND b1.driverId = b.driverId AND b1.lap = a.stop - 1
JOIN clean_laps a2 ON a2.raceId = a.raceId AND a2.driverId = a.driverId AND a2.lap = b.stop + 1
JOIN clean_laps b2 ON b2.raceId = a.raceId AND b2.driverId = b.driverId AND b2.lap = b.stop + 1
WHERE a1.position = b1.position + 1 AND a2.position < b2.position
"""
