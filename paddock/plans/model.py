"""Predict each car's final classification order from pre-race information.

Features use only what is known before the start: grid slot (a pit-lane
start, grid 0, counts as last), qualifying position, the number of cars, and
the driver's and team's average finishing order over all earlier seasons.
The form features are per-season aggregates followed by a window over each
driver's (or team's) seasons, so no window ever holds more than one entity's
season list.  The model is Spark MLlib's linear regression, fitted on seasons
before ``first_scored_year`` and applied to the later ones; with a handful of
features it is solved from one distributed pass that sums the normal
equations, so training cost grows linearly with the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.careers import with_race_year
from paddock.plans.inputs import Racing
from paddock.session import ensure_checkpoint_dir

FEATURES = ("grid_slot", "qualifying_slot", "cars", "driver_form", "team_form", "has_driver_form",
            "has_team_form")


def _prior_form(rows: DataFrame, entity: str, name: str) -> DataFrame:
    """Average finishing order over an entity's earlier seasons (NULL in its first season)."""
    seasons = rows.where(F.col("positionOrder").isNotNull()).groupBy(entity, "race_year").agg(
        F.sum("positionOrder").alias("_s"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(entity).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return seasons.select(entity, "race_year",
                          (F.sum("_s").over(earlier) / F.sum("_n").over(earlier)).alias(name))


def finish_features(data: Racing) -> DataFrame:
    """One row per clean result of an existing race, with its pre-race features and target."""
    rows = with_race_year(data.clean_results(), data.races())
    cars = rows.groupBy(F.col("raceId").alias("_race_c")).agg(F.count(F.lit(1)).alias("cars"))
    quali = data.raw("qualifying").groupBy(F.col("raceId").alias("_race_q"), F.col("driverId").alias("_drv_q")).agg(
        F.min("position").alias("_qpos"))
    driver_form = _prior_form(rows, "driverId", "driver_form").withColumnsRenamed(
        {"driverId": "_drv_f", "race_year": "_year_d"})
    team_form = _prior_form(rows, "constructorId", "team_form").withColumnsRenamed(
        {"constructorId": "_team_f", "race_year": "_year_t"})
    out = (rows.join(cars, F.col("raceId") == F.col("_race_c"), "inner")
           .join(quali, (F.col("raceId") == F.col("_race_q")) & (F.col("driverId") == F.col("_drv_q")), "left")
           .join(driver_form, (F.col("driverId") == F.col("_drv_f"))
                 & F.col("race_year").eqNullSafe(F.col("_year_d")), "left")
           .join(team_form, (F.col("constructorId") == F.col("_team_f"))
                 & F.col("race_year").eqNullSafe(F.col("_year_t")), "left"))
    grid_slot = F.when(F.col("grid").isNull() | (F.col("grid") == 0), F.col("cars")).otherwise(F.col("grid"))
    middle = F.col("cars") / 2.0
    return out.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "race_year", F.col("positionOrder").cast("double").alias("label"),
        grid_slot.cast("double").alias("grid_slot"),
        F.coalesce(F.col("_qpos"), grid_slot).cast("double").alias("qualifying_slot"),
        F.col("cars").cast("double").alias("cars"),
        F.coalesce(F.col("driver_form"), middle).alias("driver_form"),
        F.coalesce(F.col("team_form"), middle).alias("team_form"),
        F.col("driver_form").isNotNull().cast("double").alias("has_driver_form"),
        F.col("team_form").isNotNull().cast("double").alias("has_team_form"))


def predict_finish_position(data: Racing, first_scored_year: int = 2023, last_scored_year: int = 2024,
                            reg_param: float = 0.0) -> DataFrame:
    """Train on seasons before ``first_scored_year``; predict every result of the scored seasons.

    The feature table is checkpointed once: fitting passes over it and scoring
    reads it again, and neither should rebuild its joins and windows.
    """
    feats = finish_features(data)
    ensure_checkpoint_dir(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    train = feats.where((F.col("race_year") < first_scored_year) & F.col("label").isNotNull())
    score = feats.where(F.col("race_year").between(first_scored_year, last_scored_year))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted_order",
                         regParam=reg_param)])
    model = pipeline.fit(train)
    return model.transform(score).select("result_id", "race_id", "driver_id",
                                         F.col("predicted_order").cast("double"))


def mean_absolute_errors(data: Racing, predictions: DataFrame, first_scored_year: int = 2023,
                         last_scored_year: int = 2024) -> tuple[float, float]:
    """(model MAE, grid-slot MAE) over scored rows with a known finishing order."""
    feats = finish_features(data).where(F.col("race_year").between(first_scored_year, last_scored_year)
                                        & F.col("label").isNotNull())
    joined = feats.join(predictions.select("result_id", "race_id", "driver_id", "predicted_order"),
                        ["result_id", "race_id", "driver_id"], "inner")
    row = joined.agg(F.avg(F.abs(F.col("predicted_order") - F.col("label"))).alias("model"),
                     F.avg(F.abs(F.col("grid_slot") - F.col("label"))).alias("grid")).first()
    return row["model"], row["grid"]


def run_predict_finish_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted finishing order for every result of the 2023 and 2024 seasons."""
    return predict_finish_position(Racing.landed(spark, tables_dir))
