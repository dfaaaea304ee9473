"""Tell apart what drivers and what teams contribute to finishing scores.

A score is taken as a common level plus the driver's plus the team's strength, and all strengths are
drawn towards 0, which makes the least-squares solution unique.  Rows count only through their numbers and
sums per (driver, team).  Drivers and the level can be worked out from given teams, which leaves
equations for the teams alone.  Those are solved by conjugate gradients, each step two sums over the (driver, team) pairs.

Because of the pull towards 0, no solution is farther from the right one than
its residual is long.  That bound ends the search, not small steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.inputs import Racing
from paddock.session import ensure_checkpoint_dir

TOP = 10
TOLERANCE = 1e-4


def fit_strengths(pairs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(kind, id, results, strength) from ``pairs`` (driver, team, n, score): rows and their summed score per pair.

    Team strengths are at most ``tolerance`` off, driver strengths at most twice that.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = pairs.checkpoint()
    drivers = pairs.groupBy("driver").agg(F.sum("n").alias("driver_n"), F.sum("score").alias("driver_score")).checkpoint()
    share = F.col("n") / (F.col("driver_n") + 1)
    links = pairs.join(drivers, "driver").select("driver", "team", "n", "score", share.alias("share"), (share * F.col("driver_score")).alias("explained"),
                                                 (share * F.col("n")).alias("own")).checkpoint()
    weight, level = drivers.agg(F.sum(F.col("driver_n") / (F.col("driver_n") + 1)), F.sum(F.col("driver_score") / (F.col("driver_n") + 1))).first()
    if not weight:
        return spark.createDataFrame([], "kind string, id long, results long, strength double")
    teams = links.groupBy("team").agg(F.sum("n").alias("team_n"), F.sum("share").alias("c"), F.sum("own").alias("own"),
                                      (F.sum("score") - F.sum("explained")).alias("b"))
    start = F.col("b") - F.lit(level / weight) * F.col("c")
    scale = F.col("team_n") + 1 - F.col("own")
    state = teams.select("team", "team_n", "c", scale.alias("scale"), F.lit(0.0).alias("x"), start.alias("r"), (start / scale).alias("p")).checkpoint()

    def measure(df):
        return df.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("r") / F.col("scale")), F.sum(F.col("c") * F.col("p"))).first()

    length, rz, drift = measure(state)
    while length > tolerance ** 2:
        seen = links.join(state.select("team", "p"), "team").groupBy("driver").agg(F.sum(F.col("n") * F.col("p")).alias("seen"))
        back = links.join(seen, "driver").groupBy("team").agg(F.sum(F.col("share") * F.col("seen")).alias("back"))
        q = (F.col("team_n") + 1) * F.col("p") - F.col("back") - F.lit(drift / weight) * F.col("c")
        state = state.join(back, "team").withColumn("q", q).drop("back").checkpoint()
        step = rz / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"x": F.col("x") + F.lit(step) * F.col("p"), "r": F.col("r") - F.lit(step) * F.col("q")}).drop("q")
        length, new_rz, _ = measure(state)
        state = state.withColumn("p", F.col("r") / F.col("scale") + F.lit(new_rz / rz) * F.col("p"))
        rz, drift = new_rz, measure(state)[2]

    common = (level - state.agg(F.sum(F.col("c") * F.col("x"))).first()[0]) / weight
    carried = links.join(state.select("team", "x"), "team").groupBy("driver").agg(F.sum(F.col("n") * F.col("x")).alias("carried"))
    strength = (F.col("driver_score") - F.lit(common) * F.col("driver_n") - F.col("carried")) / (F.col("driver_n") + 1)
    return drivers.join(carried, "driver").select(
        F.lit("driver").alias("kind"), F.col("driver").alias("id"), F.col("driver_n").alias("results"), strength.alias("strength")).unionByName(
        state.select(F.lit("team").alias("kind"), F.col("team").alias("id"), F.col("team_n").alias("results"), F.col("x").alias("strength")))


def driver_and_team_strength(data: Racing, top: int = TOP) -> DataFrame:
    """Strength of each driver and team over all clean results; first scores ``top``, places beyond ``top`` 0."""
    score = F.when(F.col("position").between(1, top), top + 1 - F.col("position")).otherwise(0)
    pairs = data.clean_results().where("driverId IS NOT NULL AND constructorId IS NOT NULL").groupBy(
        F.col("driverId").alias("driver"), F.col("constructorId").alias("team")).agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("score"))
    return fit_strengths(pairs)


def run_driver_and_team_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the finishing scores is due to the driver and how much to the team."""
    return driver_and_team_strength(Racing.landed(spark, tables_dir))
