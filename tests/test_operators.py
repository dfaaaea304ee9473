"""Hand-sized cases for merges, ranking, rescoring, dominance thresholds and join rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.functions.columns import case_when, lap_time_ms, modern_points, round_half_up
from paddock.operators.current import clean_by_race, current_by_race, latest_per_key, latest_snapshot
from paddock.operators.ranking import rank_within, top_k_with_ties


def test_rank_with_ties_and_null_totals(spark):
    df = spark.createDataFrame([(2020, "a", 50.0, 2), (2020, "b", 50.0, 1), (2020, "c", 50.0, 1),
                                (2020, "d", 10.0, 0), (2020, "e", None, 0), (2021, "f", 1.0, 0)],
                               "race_year INT, who STRING, total_points DOUBLE, wins BIGINT")
    got = {r.who: r.rank for r in rank_within(df, ["race_year"], [("total_points", "desc"), ("wins", "desc")])
           .collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 5, "f": 1}


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(r,) for r in (1, 2, 3, 4, 5, 5, 7)], "rank INT")
    assert top_k_with_ties(df, 5).count() == 6


def test_case_when_has_no_else_branch(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "position INT")
    got = [r[0] for r in df.select(case_when(F.col("position") == 1)).collect()]
    assert got == [True, None, None]
    assert df.select(F.count(case_when(F.col("position") == 1))).first()[0] == 1


def test_half_up_rounding_and_scores(spark):
    row = spark.range(1).select(round_half_up(F.lit(201) / F.lit(200), 2).alias("r"),
                                lap_time_ms(F.lit("1:30.250")).alias("ms"), lap_time_ms(F.lit("")).alias("empty"),
                                lap_time_ms(F.lit("\\N")).alias("placeholder"),
                                modern_points(F.lit(1)).alias("p1"), modern_points(F.lit(11)).alias("p11"),
                                modern_points(F.lit(None).cast("int")).alias("pnull")).first()
    assert (row.r, row.ms, row.empty, row.placeholder, row.p1, row.p11, row.pnull) == (1.01, 90250, None, None,
                                                                                      25, 0, 0)


def test_texts_that_are_no_lap_times(spark):
    texts = ["1:20.123", "1:20.123\n", "99999999999:20.123", "40000:20.123", "1:60.000", " 1:20.123", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(lap_time_ms("t")).collect()
    assert [r[0] for r in got] == [80123] + [None] * 6


RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, grid INT, position INT, "
           "points FLOAT, fastestLapTime STRING, time STRING, file_date STRING")


def _dims(spark):
    races = spark.createDataFrame([(1, 2020, "R1", "2020-07-05", "13:10:00", 10, "d"),
                                   (2, 2020, "R2", "2020-07-12", "\\N", 99, "d")],
                                  "raceId BIGINT, year INT, name STRING, date STRING, time STRING, circuitId BIGINT, "
                                  "file_date STRING")
    circuits = spark.createDataFrame([(10, "Spielberg", "d")], "circuitId BIGINT, location STRING, file_date STRING")
    drivers = spark.createDataFrame([(1, 44, ("Lewis", "Hamilton"), "British", "d"),
                                     (2, 33, ("Max", None), "Dutch", "d")],
                                    "driverId BIGINT, number INT, name STRUCT<forename: STRING, surname: STRING>, "
                                    "nationality STRING, file_date STRING")
    teams = spark.createDataFrame([(5, "Mercedes", "d")], "constructorId BIGINT, name STRING, file_date STRING")
    return races, circuits, drivers, teams


def _rescored(spark, rows):
    return spark.createDataFrame(rows, "race_year INT, driver_name STRING, team_name STRING, calculated_points INT")


def test_merge_rules(spark):
    facts = spark.createDataFrame([(1, 1, "d1"), (1, 2, "d1"), (2, 3, "d1"), (1, 4, "d2"), (None, 5, "d1"),
                                   (None, 6, "d2"), (1, 4, "d2")], "raceId BIGINT, v INT, file_date STRING")
    cur = sorted(((r.raceId, r.v) for r in current_by_race(facts).collect()), key=str)
    assert cur == sorted([(1, 4), (1, 4), (2, 3), (None, 6)], key=str)
    assert clean_by_race(facts).count() == 3
    laps = spark.createDataFrame([(1, 1, 1, 3, "d1"), (1, 1, 2, 3, "d1"), (1, 1, 1, 2, "d2"), (1, 1, 1, 2, "d2")],
                                 "raceId BIGINT, driverId BIGINT, lap INT, position INT, file_date STRING")
    merged = sorted((r.lap, r.position, r.file_date) for r in latest_per_key(laps, ["raceId", "driverId", "lap"])
                    .collect())
    assert merged == [(1, 2, "d2"), (2, 3, "d1")]
    dims = spark.createDataFrame([(1, "d1"), (2, "d1"), (2, "d2")], "id INT, file_date STRING")
    assert [r.id for r in latest_snapshot(dims).collect()] == [2]


class _Frames:
    """A raw source over in-memory frames (rows made up for the test)."""

    def __init__(self, frames):
        self.frames = frames

    def dataset(self, name):
        return self.frames[name]


def test_global_rank_across_many_slices(spark):
    import random
    rng = random.Random(7)
    values = [(i, float(rng.randint(0, 40)) if i % 17 else None) for i in range(3000)]
    df = spark.createDataFrame(values, "id INT, v DOUBLE")
    got = {r.id: r.rank for r in rank_within(df, [], [("v", "desc")]).collect()}
    ordered = [v for _, v in values]
    for i, v in values:
        better = sum(1 for w in ordered if w is not None and (v is None or w > v))
        assert got[i] == better + 1
