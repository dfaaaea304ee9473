"""Load raw deliveries into the processed layer.

Each dataset load reads one delivery with the declared schema, renames to
snake case, derives columns (the race timestamp, the driver's full name),
stamps lineage (``data_source``, ``file_date``, ``ingestion_date``) and writes:

* dimensions (circuits, races, constructors, drivers) replace the whole table;
  races is laid out by ``race_year``;
* facts (results, pit stops, lap times, qualifying) replace only the
  ``race_id`` partitions present in the delivery.

``ingest_batch`` loads all eight datasets of one delivery; a dimension that a
delivery does not carry keeps its earlier snapshot.  ``load_all_deliveries``
loads every delivery in date order and records each finished delivery, so a
restarted run skips finished deliveries and redoes an unfinished one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import full_name, parse_timestamp
from paddock.sinks.store import Store
from paddock.sinks.tables import (
    attach_table,
    drop_partitions_append,
    listing_in_few_tasks,
    loaded_table,
    overwrite_partitions,
    write_full_refresh,
    write_parquet_path,
    write_partitioned_refresh,
)
from paddock.sources.raw import LandedSource
from paddock.sources.schemas import DATASETS, PROCESSED_COLUMNS, SPECS, STRICT_KEYS

# Default data_source label: the public motor-racing data feed the raw deliveries come from.
DEFAULT_DATA_SOURCE = "Ergast API"

LOAD_LOG = "loaded_deliveries"
LOAD_LOG_SCHEMA = "file_date STRING, finished_at TIMESTAMP"


def add_lineage(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Constant source label and delivery date, plus one load time for the whole query."""
    return df.withColumns({"data_source": F.lit(data_source), "file_date": F.lit(file_date),
                           "ingestion_date": F.current_timestamp()})


def conform(name: str, raw: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Turn one raw delivery into the processed table's columns, in stored order."""
    spec = SPECS[name]
    df = raw
    if name == "races":
        df = df.withColumn("race_timestamp", parse_timestamp("date", "time"))
    if name == "drivers":
        df = df.withColumn("name", full_name("name"))
    df = df.drop(*spec.drops).withColumnsRenamed(spec.renames)
    df = df.toDF(*[_snake(c) for c in df.columns])
    df = add_lineage(df, data_source, file_date)
    return df.select(*PROCESSED_COLUMNS[name])


def _snake(name: str) -> str:
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)


def load_delivery(store: Store, name: str, conformed: DataFrame) -> None:
    """Write one conformed delivery with the dataset's load mode."""
    spec = SPECS[name]
    table = store.table("processed", spec.table)
    if spec.replace == "whole":
        if spec.partition_by:
            write_partitioned_refresh(conformed, table, spec.partition_by)
        else:
            write_full_refresh(conformed, table)
    else:
        overwrite_partitions(conformed, table, spec.partition_by,
                             store.table_path("processed", spec.table))


def ingest_dataset(source, store: Store, name: str, file_date: str,
                   data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load one delivery of one dataset; returns the processed table."""
    spark = source.spark
    conformed = conform(name, source.delivery(name, file_date), data_source, file_date)
    load_delivery(store, name, conformed)
    return loaded_table(spark, store.table("processed", SPECS[name].table))


def delivery_counts(source, file_date: str) -> DataFrame:
    """Rows of each dataset in one delivery (repeats counted; 0 when none)."""
    parts = [source.delivery(name, file_date).agg(F.count(F.lit(1)).alias("rows_loaded"))
             .select(F.lit(name).alias("table_name"), "rows_loaded") for name in DATASETS]
    return reduce(DataFrame.unionByName, parts)


class BatchLoadError(RuntimeError):
    """A dataset of a delivery failed to load; earlier datasets may already be written."""

    def __init__(self, dataset: str, file_date: str, cause: Exception):
        super().__init__(f"loading {dataset} of delivery {file_date} failed: {cause}")
        self.dataset = dataset
        self.file_date = file_date


def ingest_batch(source, store: Store, file_date: str, data_source: str = DEFAULT_DATA_SOURCE,
                 strict: bool = False) -> DataFrame:
    """Load all eight datasets of one delivery; returns rows loaded per dataset.

    All eight tables exist afterwards; one that no delivery has carried yet is
    empty.  Each write is idempotent for its delivery, so rerunning the delivery after
    a failure repairs the tables.  With ``strict`` the delivery is validated
    first and nothing is written when a declared key is missing or a value malformed.
    """
    spark = source.spark
    if strict:
        for name in DATASETS:
            try:
                bad = _validated(source, name, file_date).first()["bad_rows"]
            except Exception as exc:
                raise BatchLoadError(name, file_date, exc) from exc
            if bad:
                raise BatchLoadError(name, file_date, ValueError("declared keys are NULL"))
    counts = {r.table_name: r.rows_loaded for r in delivery_counts(source, file_date).collect()}
    for name in DATASETS:
        try:
            spec = SPECS[name]
            if not counts[name] and spark.catalog.tableExists(store.table("processed", spec.table)):
                continue
            conformed = conform(name, source.delivery(name, file_date), data_source, file_date)
            if counts[name] or not attach_table(spark, store.table("processed", spec.table), conformed.schema, spec.partition_by):
                load_delivery(store, name, conformed)
        except Exception as exc:
            raise BatchLoadError(name, file_date, exc) from exc
    return spark.createDataFrame([(n, int(counts[n])) for n in DATASETS],
                                 "table_name STRING, rows_loaded BIGINT")


def delivery_dates(source, names=DATASETS) -> list[str]:
    """Every delivery date found in any dataset, ascending (one value per delivery)."""
    return source.delivery_dates(names)


def attach_processed(spark: SparkSession, store: Store) -> None:
    """Make the processed tables that an earlier session left in a store known to this one."""
    for name, spec in SPECS.items():
        schema = conform(name, spark.createDataFrame([], spec.schema), "", "").schema
        attach_table(spark, store.table("processed", spec.table), schema, spec.partition_by)


def _finished(spark: SparkSession, store: Store) -> list[str]:
    log = store.table("processed", LOAD_LOG)
    if not attach_table(spark, log, StructType.fromDDL(LOAD_LOG_SCHEMA)):
        return []
    return [r.file_date for r in spark.table(log).select("file_date").collect()]


def load_all_deliveries(source, store: Store, data_source: str = DEFAULT_DATA_SOURCE,
                        stop_after: int | None = None) -> DataFrame:
    """Load every delivery in date order, resuming after the last finished one.

    A delivery is recorded in the load log only after all eight datasets are
    written.  A restart skips recorded deliveries and reloads the first
    unrecorded one (its writes are idempotent).  Deliveries older than the
    newest finished one are never loaded.  ``stop_after`` stops after that
    many deliveries (for staged runs).
    """
    spark = source.spark
    store.create(spark, ["processed"])
    attach_processed(spark, store)
    done = _finished(spark, store)
    newest = max(done) if done else None
    loaded = 0
    for file_date in delivery_dates(source):
        if newest is not None and file_date <= newest:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        ingest_batch(source, store, file_date, data_source)
        (spark.createDataFrame([(file_date,)], "file_date STRING").withColumn("finished_at", F.current_timestamp())
         .write.mode("append").format("parquet").saveAsTable(store.table("processed", LOAD_LOG)))
        loaded += 1
    return rows_per_delivery(source)


def rows_per_delivery(source) -> DataFrame:
    """Rows per (delivery date, dataset), for every pair with at least one row."""
    parts = [source.dataset(name).groupBy("file_date").agg(F.count(F.lit(1)).alias("rows_loaded"))
             .select("file_date", F.lit(name).alias("table_name"), "rows_loaded") for name in DATASETS]
    return reduce(DataFrame.unionByName, parts)


def _validated(source, name: str, file_date: str) -> DataFrame:
    """One dataset's part of the report.  Its count needs a checksum over all fields, so every column is read."""
    df = source.delivery(name, file_date, mode="FAILFAST")
    keys = STRICT_KEYS[name]
    bad = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]) if keys else F.lit(False)
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_rows"),
                    F.sum(F.hash(*df.columns).cast("long")).alias("checksum"))
    rows = F.when(F.col("checksum").isNull(), F.lit(0).cast("long")).otherwise(F.col("rows"))
    return totals.select(F.lit(name).alias("table_name"), rows.alias("checked_rows"), "bad_rows")


def strict_batch_validation(source, file_date: str) -> DataFrame:
    """Declared-key check of one delivery: rows checked and rows with a NULL declared key per dataset.

    Text files are read in FAILFAST mode and every column is read, so a
    malformed value fails here, before anything is written.
    """
    report = reduce(DataFrame.unionByName, [_validated(source, name, file_date) for name in DATASETS])
    # Eight rows: one pass or fail answer for the whole delivery.
    return report.withColumn("passed", F.sum("bad_rows").over(Window.partitionBy()) == 0)


def register_raw_tables(spark: SparkSession, tables_dir: str, store: Store, file_date: str) -> DataFrame:
    """Register one delivery of each raw dataset in the raw database without copying data.

    Each dataset becomes an external table over its files with the declared
    schema, and the delivery a view of that table's rows for ``file_date``.
    Earlier registrations of the same names are dropped first.
    """
    store.create(spark, ["raw"])
    source = LandedSource(spark, tables_dir)
    counts = []
    for name in DATASETS:
        files = store.table("raw", f"{name}_files")
        view = store.table("raw", name)
        _drop_registration(spark, view)
        _drop_registration(spark, files)
        spark.sql(f"CREATE TABLE {files} ({SPECS[name].ddl}, file_date STRING) USING parquet "
                  f"LOCATION '{source.path(name)}'")
        cols = ", ".join(f"`{c}`" for c in SPECS[name].schema.names)
        spark.sql(f"CREATE VIEW {view} AS SELECT {cols} FROM {files} WHERE file_date = '{file_date}'")
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def _drop_registration(spark: SparkSession, name: str) -> None:
    """Drop an earlier registration of ``name`` (a view or an external table; no data is deleted).

    A managed table of that name holds data of its own, so it is refused rather than dropped.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to drop it")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def register_folder_delivery(spark: SparkSession, root: str, store: Store, file_date: str,
                             names=DATASETS) -> DataFrame:
    """Register one dated delivery folder's files as external CSV and JSON tables in the raw database.

    Each table is declared with the dataset's schema over its file or folder
    (headed CSV, headerless CSV folder, JSON lines, multi-line JSON); nothing is
    copied.  Earlier registrations of the same names are dropped first.
    """
    from paddock.sources.raw import FolderSource
    store.create(spark, ["raw"])
    folder = FolderSource(spark, root)
    counts = []
    for name in names:
        spec = SPECS[name]
        table = store.table("raw", name)
        _drop_registration(spark, table)
        options = {"path": folder.path(name, file_date), **spec.options}
        opts = ", ".join(f"{k} '{v}'" for k, v in options.items())
        spark.sql(f"CREATE TABLE {table} ({spec.ddl}) USING {spec.file_format} OPTIONS ({opts})")
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def ingest_results_path_mode(source, path: str, file_date: str,
                             data_source: str = DEFAULT_DATA_SOURCE) -> None:
    """Load one results delivery into a race-partitioned Parquet folder with no catalog entry."""
    conformed = conform("results", source.delivery("results", file_date), data_source, file_date)
    write_parquet_path(conformed, path, "race_id", dynamic=True)


def ingest_results_drop_append(source, store: Store, file_date: str,
                               data_source: str = DEFAULT_DATA_SOURCE) -> None:
    """Load one results delivery by dropping its races' partitions, then appending it."""
    conformed = conform("results", source.delivery("results", file_date), data_source, file_date)
    drop_partitions_append(conformed, store.table("processed", "results"), "race_id")


def latest_delivery(source, name: str) -> str:
    """The greatest delivery date of one dataset."""
    return source.dataset(name).agg(F.max("file_date")).first()[0]


def latest_full_delivery(source) -> str:
    """The latest delivery that carries all eight datasets, or else the latest of any."""
    carried = reduce(DataFrame.union, [source.dataset(n).select("file_date", F.lit(n).alias("name")) for n in DATASETS])
    full = carried.groupBy("file_date").agg(F.count_distinct("name").alias("n"))
    return full.agg(F.max(F.struct((F.col("n") == len(DATASETS)).alias("all"), "file_date"))["file_date"]).first()[0]


def batch_partition_keys(source, file_date: str) -> DataFrame:
    """Distinct race ids of one results delivery (a NULL id gives one row)."""
    return source.delivery("results", file_date).select(F.col("raceId").alias("race_id")).distinct()


# Job entry points over a folder of raw tables.  Each load starts from a new, empty store.

def _dimension_job(name: str):
    def job(spark: SparkSession, tables_dir: str, file_date: str | None = None,
            data_source: str = DEFAULT_DATA_SOURCE, store: Store | None = None) -> DataFrame:
        source = LandedSource(spark, tables_dir)
        store = (store or Store.fresh(spark)).create(spark, ["processed"])
        return ingest_dataset(source, store, name, file_date or latest_delivery(source, name), data_source)
    job.__name__ = f"run_ingest_{name}"
    job.__doc__ = (f"Load one {name} delivery (default: the latest) into the processed {SPECS[name].table} "
                   f"table, replacing it whole.")
    return job


def _fact_job(name: str):
    def job(spark: SparkSession, tables_dir: str, file_date: str | None = None,
            data_source: str = DEFAULT_DATA_SOURCE, store: Store | None = None) -> DataFrame:
        source = LandedSource(spark, tables_dir)
        store = (store or Store.fresh(spark)).create(spark, ["processed"])
        for file_date in [file_date] if file_date else delivery_dates(source, [name]):
            conformed = conform(name, source.delivery(name, file_date), data_source, file_date)
            load_delivery(store, name, conformed)
        return loaded_table(spark, store.table("processed", SPECS[name].table))
    job.__name__ = f"run_ingest_{name}"
    job.__doc__ = (f"Load one {name} delivery (default: every one in date order) into the processed {SPECS[name].table} table, "
                   f"each replacing only the races it carries.")
    return job


run_ingest_circuits = _dimension_job("circuits")
run_ingest_races = _dimension_job("races")
run_ingest_constructors = _dimension_job("constructors")
run_ingest_drivers = _dimension_job("drivers")
run_ingest_results = _fact_job("results")
run_ingest_pit_stops = _fact_job("pit_stops")
run_ingest_lap_times = _fact_job("lap_times")
run_ingest_qualifying = _fact_job("qualifying")


def run_restore_delivery(spark: SparkSession, tables_dir: str, file_date: str | None = None, data_source: str = "restore",
                         store: Store | None = None) -> DataFrame:
    """Load one results delivery (default: the earliest) again, undoing later corrections of its races.

    The delivery is loaded in a session of its own, which finds the table
    in the store.  Races that it doesn't carry keep their rows.  Without a store,
    a new one is filled with every delivery first.
    """
    if store is None:
        store = Store.fresh(spark)
        run_ingest_results(spark, tables_dir, store=store)
    later = spark.newSession()
    file_date = file_date or delivery_dates(LandedSource(later, tables_dir), ["results"])[0]
    run_ingest_results(later, tables_dir, file_date, data_source, store)
    table = store.table("processed", "results")
    spark.catalog.refreshTable(table)
    return loaded_table(spark, table).select("result_id", "driver_id", "constructor_id", "position", "position_order", "points",
                                     "data_source", "file_date", "race_id")


def run_ingest_batch(spark: SparkSession, tables_dir: str, file_date: str | None = None,
                     data_source: str = DEFAULT_DATA_SOURCE, store: Store | None = None) -> DataFrame:
    """Load one delivery (default: the latest that carries all eight datasets); rows loaded per dataset."""
    source = LandedSource(spark, tables_dir)
    store = (store or Store.fresh(spark)).create(spark, ["processed"])
    return ingest_batch(source, store, file_date or latest_full_delivery(source), data_source)


def run_load_all_deliveries(spark: SparkSession, tables_dir: str,
                            data_source: str = DEFAULT_DATA_SOURCE, store: Store | None = None) -> DataFrame:
    """Load every delivery in date order into all processed tables; rows per delivery and dataset."""
    source = LandedSource(spark, tables_dir)
    return load_all_deliveries(source, store or Store.fresh(spark), data_source)


def run_register_raw_tables(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Register the latest (or given) delivery of each raw dataset; rows visible per table."""
    source = LandedSource(spark, tables_dir)
    return register_raw_tables(spark, tables_dir, Store.fresh(spark), file_date or delivery_dates(source)[-1])


def run_strict_batch_validation(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Declared-key check of the latest (or given) delivery."""
    source = LandedSource(spark, tables_dir)
    return strict_batch_validation(source, file_date or delivery_dates(source)[-1])


def run_ingest_results_path_mode(spark: SparkSession, tables_dir: str,
                                 data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every results delivery into a race-partitioned folder; the folder read back."""
    source = LandedSource(spark, tables_dir)
    path = Store.fresh(spark).root + "/results_by_race"
    for file_date in delivery_dates(source, ["results"]):
        ingest_results_path_mode(source, path, file_date, data_source)
    schema = ("result_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, position INT, "
              "position_text STRING, position_order INT, points FLOAT, laps INT, time STRING, milliseconds INT, "
              "fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed STRING, "
              "data_source STRING, file_date STRING, ingestion_date TIMESTAMP, race_id BIGINT")
    with listing_in_few_tasks(spark):
        return spark.read.schema(schema).parquet(path)


def run_ingest_results_drop_append(spark: SparkSession, tables_dir: str,
                                   data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every results delivery by dropping delivered races' partitions and appending."""
    source = LandedSource(spark, tables_dir)
    store = Store.fresh(spark).create(spark, ["processed"])
    for file_date in delivery_dates(source, ["results"]):
        ingest_results_drop_append(source, store, file_date, data_source)
    return loaded_table(spark, store.table("processed", "results"))


def run_batch_partition_keys(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Distinct race ids of the latest (or given) results delivery."""
    source = LandedSource(spark, tables_dir)
    return batch_partition_keys(source, file_date or latest_delivery(source, "results"))



def _latest_any_sql() -> str:
    dates = " UNION ALL ".join(f"SELECT file_date FROM {n}" for n in DATASETS)
    return f"(SELECT max(file_date) FROM ({dates}))"


def _latest_full_sql() -> str:
    dates = " UNION ALL ".join(f"SELECT file_date, '{n}' AS name FROM {n}" for n in DATASETS)
    return (f"(SELECT file_date FROM ({dates}) WHERE file_date IS NOT NULL GROUP BY file_date "
            f"ORDER BY count(DISTINCT name) = {len(DATASETS)} DESC, file_date DESC LIMIT 1)")


def _per_dataset_sql(select: str) -> str:
    return "\nUNION ALL\n".join(select.format(name=n) for n in DATASETS)


# Check SQL: rows of each dataset in the latest delivery found in any dataset.
INGEST_BATCH_SQL = _per_dataset_sql(
    "SELECT '{name}' AS table_name, count(*) AS rows_loaded FROM {name} WHERE file_date = " + _latest_full_sql())

# Check SQL: rows a query of each registered raw table returns (the latest delivery found in any dataset).
REGISTER_RAW_TABLES_SQL = _per_dataset_sql(
    "SELECT '{name}' AS table_name, count(*) AS row_count FROM {name} WHERE file_date = " + _latest_any_sql())

# Check SQL: rows per delivery date and dataset, as the all-deliveries load reports them.
LOAD_ALL_DELIVERIES_SQL = _per_dataset_sql(
    "SELECT file_date, '{name}' AS table_name, count(*) AS rows_loaded FROM {name} GROUP BY file_date")

# Check SQL: the results table after the earliest delivery was loaded again over all later ones.
RESTORE_DELIVERY_SQL = """
WITH races_held AS (SELECT raceId, min(file_date) AS first, max(file_date) AS last FROM results GROUP BY raceId),
kept AS (SELECT raceId, again, CASE WHEN again THEN first ELSE last END AS fd
         FROM (SELECT *, first = min(first) OVER () AS again FROM races_held))
SELECT resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id, position, positionOrder AS position_order,
       points, CASE WHEN again THEN 'restore' ELSE 'Ergast API' END AS data_source, file_date, r.raceId AS race_id
FROM results r JOIN kept k ON r.raceId IS NOT DISTINCT FROM k.raceId AND r.file_date = k.fd
"""

# Check SQL: distinct race ids of the latest results delivery.
BATCH_PARTITION_KEYS_SQL = """
SELECT DISTINCT raceId AS race_id FROM results WHERE file_date = (SELECT max(file_date) FROM results)
"""


def _strict_part(name: str) -> str:
    keys = STRICT_KEYS[name]
    bad = " OR ".join(f"{k} IS NULL" for k in keys) if keys else "FALSE"
    return (f"SELECT '{name}' AS table_name, count(*) AS checked_rows, count(CASE WHEN {bad} THEN 1 END) AS bad_rows "
            f"FROM {name} WHERE file_date = {_latest_any_sql()}")


# Check SQL: declared-key check of the latest delivery found in any dataset.
STRICT_BATCH_VALIDATION_SQL = ("WITH r AS (" + "\nUNION ALL\n".join(_strict_part(n) for n in DATASETS) + ")\n"
                               "SELECT *, sum(bad_rows) OVER () = 0 AS passed FROM r")
