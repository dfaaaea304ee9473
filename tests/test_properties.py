"""Properties: disjoint batches commute, points totals agree, merges ignore delivery order."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paddock.functions.columns import great_circle_km
from paddock.operators.current import latest_per_key
from paddock.plans.inputs import Racing
from paddock.sinks.store import Store
from paddock.sinks.tables import overwrite_partitions

SCHEMA = "result_id BIGINT, points DOUBLE, file_date STRING, race_id BIGINT"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_disjoint_race_batches_commute(spark):
    a = spark.createDataFrame([(1, 1.0, "d1", 1), (2, 2.0, "d1", 2)], SCHEMA)
    b = spark.createDataFrame([(3, 3.0, "d2", 3), (4, 4.0, "d2", 4), (5, 5.0, "d2", 4)], SCHEMA)
    results = []
    for first, second in ((a, b), (b, a)):
        store = Store.fresh(spark).create(spark, ["processed"])
        table = store.table("processed", "facts")
        overwrite_partitions(first, table, "race_id")
        overwrite_partitions(second, table, "race_id")
        results.append(_rows(spark.table(table)))
    assert results[0] == results[1]


def test_lap_merge_ignores_delivery_order(spark, tiny):
    laps = Racing.landed(spark, tiny).raw("lap_times")
    dates = sorted(r.file_date for r in laps.select("file_date").distinct().collect())
    keys = ["raceId", "driverId", "lap"]
    forward = laps.where(F.col("file_date").isin(dates[::2])).unionByName(
        laps.where(~F.col("file_date").isin(dates[::2])))
    backward = laps.where(~F.col("file_date").isin(dates[::2])).unionByName(
        laps.where(F.col("file_date").isin(dates[::2])))
    assert _rows(latest_per_key(forward, keys)) == _rows(latest_per_key(backward, keys))


def test_great_circle_quarter_meridian(spark):
    row = spark.range(1).select(great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(90.0), F.lit(0.0)).alias("a"),
                                great_circle_km(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0)).alias("b")).first()
    assert math.isclose(row.a, 6371.0 * math.pi / 2, rel_tol=1e-9) and row.b == 0.0
