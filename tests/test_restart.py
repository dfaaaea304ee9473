"""Stores outlive the session that wrote them, also when it stopped in the middle of a delivery."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from paddock.plans import ingest
from paddock.sinks.store import Store
from paddock.sinks.tables import default_location, drop_partitions_append, write_full_refresh
from paddock.sources.raw import FolderSource, LandedSource
from paddock.sources.schemas import DATASETS, SPECS

STOPPED_SESSION = """
import sys
from pyspark.sql import SparkSession
from paddock.plans import ingest, marts
from paddock.sinks.store import Store
from paddock.sources.raw import LandedSource

tables, root = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate())
store, write, left = Store(root), ingest.load_delivery, [13]
marts.run_race_results(spark, tables, store)

def stopping(*args):
    left[0] -= 1
    if not left[0]:
        raise SystemExit("stopped in the middle of a delivery")
    write(*args)

ingest.load_delivery = stopping
ingest.load_all_deliveries(LandedSource(spark, tables), store)
"""


def run_elsewhere(code: str, *args: str) -> None:
    """Run Python with a session of its own in another process."""
    session = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate())
"""
    done = subprocess.run([sys.executable, "-c", session + code, *args], capture_output=True, text=True, cwd=args[1],
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert done.returncode == 0, done.stderr[-2000:]


def test_restored_delivery_replaces_later_corrections(spark):
    root = tempfile.mkdtemp(prefix="paddock-restore-")
    row = lambda result, race, points, date: (result, race, 7, 8, 1, 1, 1, "1", 1, points, 5, "", 9, 1, 1, "\\N", "é ", 1, date)
    rows = [row(1, 1, 10.0, "2024-01-01"), row(1, 1, 10.0, "2024-01-01"), row(2, None, 1.0, "2024-01-01"), row(3, 2, 5.0, "2024-01-01"),
            row(1, 1, 8.0, "2024-01-08"), row(4, None, 2.0, "2024-01-08"), row(5, 3, 3.0, "2024-01-08"), row(5, 3, 4.0, "2024-01-15")]
    spark.createDataFrame(rows, SPECS["results"].landed_schema).write.parquet(f"{root}/results.parquet")
    load = "from paddock.plans import ingest; from paddock.sinks.store import Store; "
    run_elsewhere(load + "ingest.run_ingest_results(spark, sys.argv[1], store=Store(sys.argv[2] + '/lake'))", root, root)
    for _ in range(2):
        run_elsewhere(load + "ingest.run_restore_delivery(spark, sys.argv[1], store=Store(sys.argv[2] + '/lake'))", root, root)
        got = spark.read.parquet(f"{root}/lake/processed.db/results").select("result_id", "points", "data_source", "file_date", "fastest_lap_speed", "race_id")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted([
            (1, 10.0, "restore", "2024-01-01", "é ", 1), (1, 10.0, "restore", "2024-01-01", "é ", 1), (2, 1.0, "restore", "2024-01-01", "é ", None),
            (3, 5.0, "restore", "2024-01-01", "é ", 2), (5, 4.0, "Ergast API", "2024-01-15", "é ", 3)], key=repr)


def test_restored_delivery_matches_sql(spark, odd):
    assert_same_rows(ingest.run_restore_delivery(spark, odd), duck(odd, ingest.RESTORE_DELIVERY_SQL))


def test_folder_without_catalog_entry(spark):
    store = Store.fresh(spark).create(spark, ["processed"])
    rows = spark.createDataFrame([(1, 2)], "x INT, race_id BIGINT")
    for name in ("whole", "dropped"):
        rows.write.parquet(default_location(spark, store.table("processed", name)))
    for _ in range(2):
        write_full_refresh(rows, store.table("processed", "whole"))
    assert spark.table(store.table("processed", "whole")).count() == 1
    with pytest.raises(ValueError, match="earlier session"):
        drop_partitions_append(rows, store.table("processed", "dropped"), "race_id")


def test_delivery_folder_without_dimensions(spark, tiny):
    root, date = tempfile.mkdtemp(prefix="paddock-partial-"), "2024-03-04"
    rows = LandedSource(spark, tiny).dataset("results").limit(5).drop("file_date")
    rows.write.json(f"{root}/{date}/{SPECS['results'].file_name}")
    store = Store.fresh(spark).create(spark, ["processed"])
    counts = dict(map(tuple, ingest.ingest_batch(FolderSource(spark, root), store, date).collect()))
    assert counts == dict.fromkeys(DATASETS, 0) | {"results": 5}
    assert all(spark.catalog.tableExists(store.table("processed", s.table)) for s in SPECS.values())
    ingest.ingest_batch(FolderSource(spark, root), store, date)
    assert spark.table(store.table("processed", "results")).agg(F.count("*")).first()[0] == 5
