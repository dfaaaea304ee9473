"""The finish-position model: one prediction per scored result and better than the grid order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck
from paddock.plans import model
from paddock.plans.inputs import Racing

SCORED_SQL = """
WITH m AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId),
r AS (SELECT DISTINCT x.* FROM results x JOIN m ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.fd),
ra AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT count(*) AS n FROM r JOIN ra ON r.raceId = ra.raceId WHERE ra.year BETWEEN 2023 AND 2024
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_beats_grid_on_held_out_seasons(spark, request, folder):
    tables = request.getfixturevalue(folder)
    data = Racing.landed(spark, tables)
    pred = model.predict_finish_position(data).cache()
    assert pred.count() == int(duck(tables, SCORED_SQL).n[0])
    assert pred.where(F.col("predicted_order").isNull()).count() == 0
    mae_model, mae_grid = model.mean_absolute_errors(data, pred)
    assert mae_model < mae_grid


def test_features_use_only_earlier_seasons(spark, sf001):
    feats = model.finish_features(Racing.landed(spark, sf001))
    first = feats.groupBy("driver_id").agg(F.min("race_year").alias("y"))
    rows = feats.join(first, "driver_id").where(F.col("race_year") == F.col("y"))
    assert rows.where(F.col("has_driver_form") != 0).count() == 0
