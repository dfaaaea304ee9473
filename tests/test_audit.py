"""Load audits, data-quality reports, the row-level merge and the driver history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from paddock.plans import audit
from paddock.plans.inputs import Racing
from paddock.sinks.store import Store
from paddock.sources.schemas import SPECS

CASES = [
    (audit.run_rows_per_race, audit.ROWS_PER_RACE_SQL),
    (audit.run_batch_manifest, audit.BATCH_MANIFEST_SQL),
    (audit.run_duplicate_rows_report, audit.DUPLICATE_ROWS_REPORT_SQL),
    (audit.run_orphan_results, audit.ORPHAN_RESULTS_SQL),
    (audit.run_late_lap_rows, audit.LATE_LAP_ROWS_SQL),
    (audit.run_dimension_changes, audit.DIMENSION_CHANGES_SQL),
    (audit.run_upsert_results_by_id, audit.UPSERT_RESULTS_BY_ID_SQL),
    (audit.run_driver_history, audit.DRIVER_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    got = job(spark, tables)
    expected = duck(tables, sql)
    assert got.columns == list(expected.columns)
    assert_same_rows(got, expected)


def test_upsert_delivery_is_idempotent_and_ordered(spark, tiny):
    data = Racing.landed(spark, tiny)
    raw = data.raw("results")
    store = Store.fresh(spark).create(spark, ["processed"])
    table = store.table("processed", "results_by_id")
    dates = sorted(r.file_date for r in raw.select("file_date").distinct().collect())
    for d in dates:
        delivery = raw.where(F.col("file_date") == d)
        audit.upsert_delivery(spark, table, delivery)
    audit.upsert_delivery(spark, table, raw.where(F.col("file_date") == dates[-1]))
    expected = duck(tiny, audit.UPSERT_RESULTS_BY_ID_SQL)
    assert_same_rows(spark.table(table), expected)


def test_later_snapshots_and_deliveries_extend_what_is_stored(spark, odd):
    """The same store is given the deliveries up to June, then all."""
    store = Store.fresh(spark)
    early = f"{store.root}/early"
    for name in ("drivers", "results"):
        spark.read.parquet(f"{odd}/{name}.parquet").where("file_date <= '2024-06-03'").write.parquet(f"{early}/{name}.parquet")
    for job, sql in ((audit.run_driver_history, audit.DRIVER_HISTORY_SQL), (audit.run_upsert_results_by_id, audit.UPSERT_RESULTS_BY_ID_SQL)):
        job(spark, early, store)
        for _ in range(2):
            assert_same_rows(job(spark, odd, store), duck(odd, sql))


def test_surname_change_beside_a_missing_forename(spark):
    rows = [(1, "r", None, None, (None, surname), None, None, None, date) for surname, date in (("A", "2024-01-01"), ("B", "2024-01-08"))]
    first, second = (spark.createDataFrame([row], SPECS["drivers"].landed_schema) for row in rows)
    empty = spark.createDataFrame([], "driver_id long, valid_from string, valid_to string, is_current boolean, driver_ref string, number int, "
                                      "code string, forename string, surname string, dob date, nationality string")
    history = audit.extend_driver_versions(audit.extend_driver_versions(empty, first), second)
    assert sorted((r.surname, r.valid_from, r.valid_to, r.is_current) for r in history.collect()) == [
        ("A", "2024-01-01", "2024-01-08", False), ("B", "2024-01-08", None, True)]


def test_feed_check_takes_more_tasks_for_more_laps(spark, monkeypatch):
    laps = spark.range(1000).selectExpr("id % 50 AS raceId", "id % 7 AS driverId", "CAST(id AS INT) AS lap", "'2021-03-21' AS file_date")
    empty = {n: spark.createDataFrame([], f"{audit.SPECS[n].ddl}, file_date STRING") for n in ("results", "qualifying", "pit_stops")}

    class Source:
        def dataset(self, name):
            return laps if name == "lap_times" else empty[name]

    monkeypatch.setattr(audit, "LAPS_PER_TASK", 10)
    report = audit.race_feed_mismatches(Racing(Source()))
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString() and audit._lap_tasks(laps) == 101
    assert {r.problem for r in report.collect()} == set()
