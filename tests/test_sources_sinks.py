"""Readers for every delivered file shape, strict reading, and the whole-table writers."""

from __future__ import annotations

import csv
import datetime
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.sinks.first_write import free_place, mounted_path, own_ending, put
from paddock.sinks.store import Store
from paddock.sinks.tables import (
    create_table_as_select, default_location, loaded_table, overwrite_partitions, session_conf, temp_view, write_full_refresh,
    write_parquet_path)
from paddock.sources import raw
from paddock.sources.raw import FolderSource, LandedSource
from paddock.sources.schemas import SPECS


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="paddock-src-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _json_value(v):
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return {k: _json_value(x) for k, x in v.asDict().items()}
    return v


def write_delivery_folder(spark, tables_dir: str, root: str, file_date: str) -> None:
    """Lay one delivery out as the original dated folder of CSV and JSON files."""
    source = LandedSource(spark, tables_dir)
    folder = f"{root}/{file_date}"
    for name, spec in SPECS.items():
        df = source.delivery(name, file_date)
        rows = [r.asDict(recursive=False) for r in df.collect()]
        path = f"{folder}/{spec.file_name}"
        if spec.file_format == "csv":
            header = spec.options.get("header") == "true"
            if header:
                df.coalesce(1).write.option("header", "true").csv(path)
            else:
                # Two headerless files side by side, as a folder delivery is normally split.
                half = len(rows) // 2
                os.makedirs(path, exist_ok=True)
                for i, chunk in enumerate((rows[:half], rows[half:])):
                    with open(f"{path}/part{i}.csv", "w", newline="") as fh:
                        out = csv.writer(fh)
                        for r in chunk:
                            out.writerow(["" if r[c] is None else r[c] for c in spec.names])
        elif spec.options.get("multiLine") == "true":
            os.makedirs(os.path.dirname(path) if path.endswith(".json") else path, exist_ok=True)
            docs = [{k: _json_value(v) for k, v in r.items()} for r in rows]
            if path.endswith(".json"):
                with open(path, "w") as fh:
                    json.dump(docs, fh, indent=1)
            else:
                half = len(docs) // 2
                for i, chunk in enumerate((docs[:half], docs[half:])):
                    with open(f"{path}/part{i}.json", "w") as fh:
                        json.dump(chunk, fh, indent=1)
        else:
            df.coalesce(1).write.json(path)


def test_every_file_shape_round_trips(spark, tiny):
    root = _scratch()
    landed = LandedSource(spark, tiny)
    date = ingest.latest_delivery(landed, "lap_times")
    write_delivery_folder(spark, tiny, root, date)
    folder = FolderSource(spark, root)
    for name in SPECS:
        assert _rows(folder.delivery(name, date)) == _rows(landed.delivery(name, date)), name
    tagged = folder.dataset("lap_times")
    assert tagged.select("file_date").distinct().collect()[0][0] == date


def test_csv_bad_integer_is_null_when_permissive_and_fails_when_strict(spark):
    path = f"{_scratch()}/circuits.csv"
    with open(path, "w") as fh:
        fh.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n")
        fh.write("1,a,A,X,Y,1.0,2.0,oops,u\n")
        fh.write(",b,B,X,Y,1.0,2.0,5,u\n")
    spec = SPECS["circuits"]
    rows = raw.scan_csv_header(spark, path, spec.schema).collect()
    assert rows[0].alt is None and rows[1].circuitId is None
    with pytest.raises(Exception):
        raw.scan_csv_header(spark, path, spec.schema, mode="FAILFAST").collect()


def test_headerless_csv_folder_reads_all_files(spark):
    folder = _scratch()
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("1,1,1,1,1:20.000,80000\n1,1,2,1,1:21.000,81000\n")
    with open(f"{folder}/b.csv", "w") as fh:
        fh.write("1,2,1,2,1:22.000,82000\n1,2,2,2,1:23.000,83000\n1,2,3,2,1:24.000,84000\n")
    assert raw.scan_csv_folder(spark, folder, SPECS["lap_times"].schema).count() == 5


def test_truncated_multiline_json(spark):
    path = f"{_scratch()}/pit_stops.json"
    with open(path, "w") as fh:
        fh.write('[{"raceId": 1, "driverId": 2, "stop": 1, "lap": 3}, {"raceId": 1, "driv')
    rows = raw.scan_json_multiline(spark, path, SPECS["pit_stops"].schema).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])
    with pytest.raises(Exception):
        raw.scan_json_multiline(spark, path, SPECS["pit_stops"].schema, mode="FAILFAST").collect()


def test_nested_names_and_race_timestamps(spark):
    from paddock.functions.columns import full_name, parse_timestamp
    names = spark.createDataFrame([(("Ana", "Ruiz"),), (("Ana", None),)], "name STRUCT<forename: STRING, surname: STRING>")
    assert [r[0] for r in names.select(full_name("name")).collect()] == ["Ana Ruiz", None]
    times = spark.createDataFrame([("2021-03-28", "15:00:00"), ("2021-03-28", "n/a"), ("2021-03-28", None)],
                                  "date STRING, time STRING")
    got = [r[0] for r in times.select(F.date_format(parse_timestamp("date", "time"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2021-03-28 15:00:00", None, None]


def test_full_refresh_replaces_and_ctas_reruns(spark):
    store = Store.fresh(spark).create(spark, ["processed", "presentation"])
    table = store.table("processed", "circuits")
    write_full_refresh(spark.createDataFrame([(1,), (2,)], "circuit_id BIGINT"), table)
    write_full_refresh(spark.createDataFrame([(2,)], "circuit_id BIGINT"), table)
    assert [r[0] for r in spark.table(table).collect()] == [2]
    temp_view(raw.scan_table(spark, table), "circuits_now")
    target = store.table("presentation", "copy")
    create_table_as_select(spark, target, "SELECT circuit_id * 10 AS x FROM circuits_now")
    create_table_as_select(spark, target, "SELECT circuit_id * 10 AS x FROM circuits_now")
    assert [r[0] for r in spark.table(target).collect()] == [20]


def test_dimension_load_is_repeatable(spark, tiny):
    source = LandedSource(spark, tiny)
    store = Store.fresh(spark).create(spark, ["processed"])
    first = ingest.ingest_dataset(source, store, "drivers", "2024-02-26").drop("ingestion_date")
    a = _rows(first)
    again = ingest.ingest_dataset(source, store, "drivers", "2024-02-26").drop("ingestion_date")
    assert _rows(again) == a
    later = ingest.ingest_dataset(source, store, "drivers", "2024-06-03")
    assert later.select("file_date").distinct().collect()[0][0] == "2024-06-03"


def test_folder_delivery_registers_external_tables(spark, tiny):
    root = _scratch()
    landed = LandedSource(spark, tiny)
    date = ingest.latest_delivery(landed, "lap_times")
    write_delivery_folder(spark, tiny, root, date)
    store = Store.fresh(spark)
    counts = {r.table_name: r.row_count for r in ingest.register_folder_delivery(spark, root, store, date).collect()}
    for name in SPECS:
        assert counts[name] == landed.delivery(name, date).count(), name
    again = {r.table_name: r.row_count for r in ingest.register_folder_delivery(spark, root, store, date).collect()}
    assert again == counts


def test_strict_load_of_malformed_delivery_writes_nothing(spark, tiny):
    root = _scratch()
    landed = LandedSource(spark, tiny)
    date = ingest.latest_delivery(landed, "lap_times")
    write_delivery_folder(spark, tiny, root, date)
    with open(f"{root}/{date}/lap_times/part0.csv", "a") as fh:
        # A made-up malformed row: text in an integer field that is no key.
        fh.write("1,1,1,1,1:20.000,oops\n")
    source = FolderSource(spark, root)
    store = Store.fresh(spark).create(spark, ["processed"])
    with pytest.raises(ingest.BatchLoadError, match="lap_times"):
        ingest.ingest_batch(source, store, date, strict=True)
    assert not spark.catalog.tableExists(store.table("processed", "circuits"))
    loaded = ingest.ingest_batch(source, store, date)
    assert {r.table_name for r in loaded.collect()} == set(SPECS)


def test_many_folders_are_listed_in_few_tasks(spark):
    table = Store.fresh(spark).create(spark, ["processed"]).table("processed", "many")
    spark.range(100).selectExpr("id AS v", "id AS race_id").coalesce(1).write.partitionBy("race_id").saveAsTable(table)
    context = spark.sparkContext
    context.setJobGroup(table, "listing")
    assert loaded_table(spark, table).count() == 100
    jobs = context.statusTracker().getJobIdsForGroup(table)
    stages = [s for j in jobs for s in context.statusTracker().getJobInfo(j).stageIds]
    assert stages and max(context.statusTracker().getStageInfo(s).numTasks for s in stages) < 100


def test_each_race_is_written_as_one_file(spark):
    path = _scratch() + "/by_race"
    rows = spark.range(0, 40_000, 1, 4).selectExpr("id % 40 AS race_id", "id", "uuid() AS note")
    with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k"), \
            session_conf(spark, "spark.sql.shuffle.partitions", "2"):
        write_parquet_path(rows, path, "race_id")
    files = [sorted(os.listdir(f"{path}/race_id={n}")) for n in range(40)]
    assert {len(names) for names in files} == {1}
    assert spark.read.parquet(path).count() == 40_000


def test_first_write_holds_every_row_and_later_ones_replace_races(spark):
    table = Store.fresh(spark).create(spark, ["processed"]).table("processed", "by_race")
    columns = "race_id BIGINT, id INT, note STRING, at TIMESTAMP, points FLOAT"
    at = datetime.datetime(2024, 3, 4, 5, 6, 7, 890)
    rows = [(r, i, None if i % 3 else "é", at if i % 2 else None, 0.5 * i) for i, r in enumerate([1, 2, None, -3, None, 2] * 5)]
    first = spark.createDataFrame(rows + rows[:2], columns)
    assert free_place(first, default_location(spark, table), "race_id")
    with session_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        overwrite_partitions(first, table, "race_id")
    assert free_place(first, default_location(spark, table), "race_id") is None
    stored = spark.table(table)
    assert spark.catalog.getTable(table).tableType == "MANAGED" and stored.columns[-1] == "race_id"
    assert [f.dataType for f in stored.select(*first.columns).schema] == [f.dataType for f in first.schema]
    assert sorted(map(repr, stored.select(*first.columns).collect())) == sorted(map(repr, first.collect()))
    overwrite_partitions(spark.createDataFrame([(None, 100, "new", at, None), (7, 101, "new", None, None)], columns), table, "race_id")
    kept = [r[1] for r in rows + rows[:2] if r[0] is not None]
    assert sorted(r.id for r in spark.table(table).collect()) == sorted(kept + [100, 101])


def test_later_deliveries_write_all_races_at_once_but_those_of_other_applications(spark):
    store = Store.fresh(spark).create(spark, ["processed"])
    table, folder = store.table("processed", "later"), store.table_path("processed", "later")
    write = lambda rows: overwrite_partitions(spark.createDataFrame(rows, "id INT, race_id BIGINT"), table, "race_id")
    files = lambda race: [name for name in os.listdir(f"{folder}/race_id={race}") if name.endswith(own_ending(spark))]
    write([(1, 1), (2, 2), (3, 3), (4, None)])
    loaded_table(spark, table)
    os.rename(f"{folder}/race_id=3/{files(3)[0]}", f"{folder}/race_id=3/part-of-another.parquet")
    write([(12, 2), (13, 3), (13, 3), (14, None), (15, 5)])
    assert [len(files(race)) for race in (1, 2, 3, 5, "__HIVE_DEFAULT_PARTITION__")] == [1, 1, 0, 1, 1]
    assert _rows(spark.table(table)) == _rows(spark.createDataFrame([(1, 1), (12, 2), (13, 3), (13, 3), (14, None), (15, 5)], "id INT, race_id BIGINT"))
    assert [name for name in os.listdir(os.path.dirname(folder)) if "later" in name] == ["later"]
    write([(16, 5)])
    assert {r.id for r in spark.table(table).where("race_id = 5").collect()} == {16}


def test_folder_stays_if_its_successor_cannot_take_its_place(tmp_path):
    (tmp_path / "old").mkdir()
    with pytest.raises(FileNotFoundError):
        put(str(tmp_path / "missing"), str(tmp_path / "old"), str(tmp_path / "aside"))
    assert os.listdir(tmp_path) == ["old"]


def test_first_write_is_for_mounted_disks_only(spark):
    assert [mounted_path(spark, p) for p in ("file:/a/b", "file:///a/b", "/a/b", "hdfs://host/a", "s3a://a/b")] == ["/a/b"] * 3 + [None] * 2
