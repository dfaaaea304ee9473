"""Load audits, data-quality reports, row-level merges and versioned dimension history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import concat_strings
from paddock.operators.current import latest_per_key, latest_snapshot
from paddock.operators.ranking import sort_report
from paddock.plans.current_sql import CLEAN_STOPS_SQL, CURRENT_RESULTS_SQL, LATEST_DIMENSIONS_SQL, with_ctes
from paddock.plans.inputs import Racing
from paddock.session import ensure_checkpoint_dir
from paddock.sinks.store import Store
from paddock.sinks.tables import attach_table, write_full_refresh
from paddock.sources.schemas import DATASETS, DIMENSIONS, SPECS

UPSERT_COLUMNS = ("result_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
                  "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
                  "fastest_lap_time", "fastest_lap_speed", "file_date", "race_id")


def rows_per_race(data: Racing) -> DataFrame:
    """Current result rows per race (repeats counted), highest race id first."""
    counts = data.current_results().groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return sort_report(counts, [("race_id", "desc")])


def _delivery_profile(data: Racing, name: str) -> DataFrame:
    """Per delivery date: all rows, distinct whole rows and distinct races of one dataset.

    Whole rows are grouped once (NULL equals NULL in grouping); the per-date
    totals are a second, small aggregation over those groups.
    """
    df = data.raw(name)
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    race = F.countDistinct("raceId") if "raceId" in df.columns else F.lit(None).cast("long")
    return grouped.groupBy("file_date").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        race.alias("race_count")).select("file_date", F.lit(name).alias("table_name"), "row_count",
                                          "distinct_rows", "race_count")


def batch_manifest(data: Racing) -> DataFrame:
    """Rows, distinct rows and races per delivery date and dataset."""
    return reduce(DataFrame.unionByName, [_delivery_profile(data, n) for n in DATASETS])


def duplicate_rows_report(data: Racing) -> DataFrame:
    """Repeated identical rows per dataset and delivery (only deliveries that have some)."""
    manifest = batch_manifest(data)
    return manifest.select("table_name", "file_date", F.col("row_count").alias("rows"),
                           (F.col("row_count") - F.col("distinct_rows")).alias("extra_rows")).where(
        F.col("extra_rows") > 0)


def orphan_results(data: Racing) -> DataFrame:
    """Current results whose race, driver, team or the race's circuit is missing."""
    results = data.current_results().select("resultId", "raceId", "driverId", "constructorId")
    races = data.races().select(F.col("raceId").alias("_race"), F.col("circuitId").alias("_race_circuit"),
                                F.lit(True).alias("_has_race"))
    drivers = data.drivers().select(F.col("driverId").alias("_driver"), F.lit(True).alias("_has_driver"))
    teams = data.constructors().select(F.col("constructorId").alias("_team"), F.lit(True).alias("_has_team"))
    circuits = data.circuits().select(F.col("circuitId").alias("_circuit"), F.lit(True).alias("_has_circuit"))
    joined = (results.join(races, F.col("raceId") == F.col("_race"), "left")
              .join(drivers, F.col("driverId") == F.col("_driver"), "left")
              .join(teams, F.col("constructorId") == F.col("_team"), "left")
              .join(circuits, F.col("_race_circuit") == F.col("_circuit"), "left"))
    parents = F.array(
        F.when(F.col("_has_race").isNull(), F.lit("race")),
        F.when(F.col("_has_driver").isNull(), F.lit("driver")),
        F.when(F.col("_has_team").isNull(), F.lit("constructor")),
        F.when(F.col("_has_race") & F.col("_has_circuit").isNull(), F.lit("circuit")))
    out = joined.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                        F.explode(parents).alias("parent"))
    return out.where(F.col("parent").isNotNull()).distinct()


def late_lap_rows(data: Racing) -> DataFrame:
    """Races whose lap times arrived over several deliveries: one row per later delivery."""
    per = (data.raw("lap_times").where(F.col("raceId").isNotNull())
           .groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("_rows")))
    first = per.groupBy(F.col("raceId").alias("_race")).agg(
        F.min(F.struct("file_date", "_rows")).alias("_first"))
    joined = per.join(first, F.col("raceId") == F.col("_race"), "inner")
    return joined.where(F.col("file_date") > F.col("_first.file_date")).select(
        F.col("raceId").alias("race_id"), F.col("_first.file_date").alias("first_file_date"),
        F.col("file_date").alias("late_file_date"), F.col("_rows").alias("late_rows"),
        F.col("_first._rows").alias("first_rows"))


# A task that tells laps apart holds about so many at once, however many there are in all.
LAPS_PER_TASK = 1_000_000


def _lap_tasks(laps: DataFrame) -> int:
    return max(laps.sparkSession.sparkContext.defaultParallelism, laps.count() // LAPS_PER_TASK + 1)


def race_feed_mismatches(data: Racing) -> DataFrame:
    """Cars on which results, qualifying, lap times and pit stops disagree, one row a problem.

    Each feed is summed up per car first; the sums are then grouped once by car.
    The number of tasks follows that of the laps, so that a task's memory doesn't.
    """
    ids = ["raceId", "driverId"]
    laps = data.raw("lap_times").select(*ids, "lap").where("raceId IS NOT NULL AND driverId IS NOT NULL")
    tasks = _lap_tasks(laps)
    feeds = [
        data.clean_results().groupBy(*ids).agg(F.max("laps").alias("reported_laps"), F.lit(True).alias("finished")),
        data.raw("qualifying").select(*ids, F.lit(True).alias("qualified")).distinct(),
        laps.repartition(tasks, *ids).distinct().groupBy(*ids).agg(F.count("lap").alias("timed_laps"), F.lit(True).alias("timed")),
        data.clean_stops(["lap"]).groupBy(*ids).agg(F.max("lap").alias("last_stop"))]
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds).where("raceId IS NOT NULL AND driverId IS NOT NULL")
    cars = known.repartition(tasks, "raceId").groupBy(*ids).agg(*[F.max(c).alias(c) for c in known.columns if c not in ids])
    in_race = lambda feed: F.max(feed).over(Window.partitionBy("raceId")).isNotNull()
    timed_laps = F.coalesce("timed_laps", F.lit(0).cast("long"))
    problems = {"no result": F.col("finished").isNull() & in_race("finished"),
                "no qualifying": F.col("finished").isNotNull() & F.col("qualified").isNull() & in_race("qualified"),
                "lap count": (F.col("reported_laps") != timed_laps) & in_race("timed"),
                "late stop": F.col("last_stop") > F.col("reported_laps")}
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in problems.items()]))
    listed = cars.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), found.alias("problem"), "reported_laps",
                         timed_laps.alias("timed_laps"))
    return listed.withColumn("problem", F.explode("problem"))


def _snapshot_dates(data: Racing, name: str) -> DataFrame:
    """(date, next date) of each snapshot of a dimension.

    One row per snapshot: a handful of rows, so a single-partition window is fine.
    """
    dates = data.raw(name).select("file_date").distinct()
    return dates.select(F.col("file_date").alias("_d"),
                        F.lead("file_date").over(Window.orderBy("file_date")).alias("_next"))


def _snapshot_changes(data: Racing, name: str) -> DataFrame:
    cur = data.raw(name)
    id_col = cur.columns[0]
    others = [c for c in cur.columns if c not in (id_col, "file_date")]
    earlier = data.raw(name)
    nxt = _snapshot_dates(data, name)
    prev = (earlier.join(nxt, F.col("file_date") == F.col("_d"), "inner").where(F.col("_next").isNotNull())
            .select(F.col("_next").alias("_prev_snap"), F.col(id_col).alias("_p_id"),
                    *[F.col(c).alias(f"_p_{c}") for c in others]))
    later = _snapshot_dates(data, name).select(F.col("_next").alias("_later"))
    cur = cur.join(later, F.col("file_date") == F.col("_later"), "left_semi")
    both = cur.join(prev, (F.col("file_date") == F.col("_prev_snap")) & (F.col(id_col) == F.col("_p_id")), "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in others])
    date = F.coalesce(F.col("file_date"), F.col("_prev_snap"))
    return both.groupBy(date.alias("file_date")).agg(
        F.count_if(F.col("_p_id").isNull()).alias("new_ids"),
        F.count_if(F.col(id_col).isNull()).alias("dropped_ids"),
        F.count_if(F.col(id_col).isNotNull() & F.col("_p_id").isNotNull() & ~same).alias("changed_ids")
    ).select(F.lit(name).alias("table_name"), "file_date", "new_ids", "dropped_ids", "changed_ids")


def dimension_changes(data: Racing) -> DataFrame:
    """Ids added, removed and changed between consecutive snapshots of each dimension."""
    return reduce(DataFrame.unionByName, [_snapshot_changes(data, n) for n in DIMENSIONS])


def merge_results_by_id(results: DataFrame) -> DataFrame:
    """Row-level merge: per result id the row of the greatest delivery date holding it."""
    merged = latest_per_key(results.drop("statusId"), ["resultId"])
    renames = dict(SPECS["results"].renames)
    return merged.withColumnsRenamed(renames).select(*UPSERT_COLUMNS)


def write_keyed_results(df: DataFrame, table: str, buckets: int = 64) -> None:
    """Store the merged results bucketed and sorted by result id, so lookups and joins by id co-locate."""
    (df.write.mode("overwrite").format("parquet").bucketBy(buckets, "result_id").sortBy("result_id")
     .saveAsTable(table))


def upsert_delivery(spark: SparkSession, name: str, delivery: DataFrame, buckets: int = 64) -> str:
    """Apply one results delivery (raw columns plus ``file_date``) to the keyed results, by result id.

    ``name`` is a view over the newest version table ``<name>_v<k>``.  The
    current version and the delivery are merged by the same latest-date-wins
    rule into the next version table, and the view is re-pointed to it, so
    readers switch in one catalog step and applying a delivery twice changes
    nothing.  Earlier versions are kept.  Returns the new version's table name.
    """
    incoming = merge_results_by_id(delivery)
    version = 1
    if spark.catalog.tableExists(name):
        current = spark.table(name).select(*UPSERT_COLUMNS)
        merged = latest_per_key(current.unionByName(incoming), ["result_id"]).select(*UPSERT_COLUMNS)
        while spark.catalog.tableExists(f"{name}_v{version}"):
            version += 1
    else:
        merged = incoming
    table = f"{name}_v{version}"
    write_keyed_results(merged, table, buckets)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return table


VERSIONED = ("driver_ref", "number", "code", "forename", "surname", "dob", "nationality")


def _driver_rows(drivers: DataFrame) -> DataFrame:
    """Raw drivers rows as versions keep them: a name in two parts, so that a change beside a missing part shows."""
    return drivers.select(F.col("driverId").alias("driver_id"), F.col("file_date").alias("valid_from"), F.col("driverRef").alias("driver_ref"),
                          "number", "code", F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"), "dob", "nationality")


def driver_versions(data: Racing) -> DataFrame:
    """Versioned history of each driver across snapshots (a new version whenever a value changes).

    Each driver has one row per snapshot, so the per-driver windows are small.
    """
    by_driver = Window.partitionBy("driver_id").orderBy("valid_from")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(by_driver)) for c in VERSIONED])
    starts = _driver_rows(data.raw("drivers")).withColumns(
        {"_first": F.row_number().over(by_driver) == 1, "_changed": changed}).where("_first OR _changed")
    in_last = latest_snapshot(data.raw("drivers")).select(F.col("driverId").alias("driver_id"), F.lit(True).alias("_in_last")).distinct()
    return starts.withColumn("valid_to", F.lead("valid_from").over(by_driver)).join(in_last, "driver_id", "left").select(
        "driver_id", "valid_from", "valid_to", (F.col("valid_to").isNull() & F.col("_in_last").isNotNull()).alias("is_current"), *VERSIONED)


def extend_driver_versions(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add one later drivers snapshot (raw columns plus ``file_date``) to a driver history.

    Only open versions can change: a driver whose values differ from its open
    version gets that version closed at the snapshot date and a new version
    appended; a new driver gets its first version; a driver missing from the
    snapshot keeps its open version, no longer current.  Closed versions pass
    through untouched.  Values compare NULL-equal.
    """
    snap = _driver_rows(snapshot).withColumnRenamed("valid_from", "_date")
    held = history.where("valid_to IS NULL").select(*[F.col(c).alias(f"_o_{c}") for c in history.columns])
    both = held.join(snap, F.col("_o_driver_id") == F.col("driver_id"), "full")
    same = reduce(lambda a, b: a & b, [F.col(f"_o_{c}").eqNullSafe(F.col(c)) for c in VERSIONED])
    in_snap, had_open = F.col("driver_id").isNotNull(), F.col("_o_driver_id").isNotNull()
    kept = both.where(had_open).select(
        F.col("_o_driver_id").alias("driver_id"), F.col("_o_valid_from").alias("valid_from"), F.when(in_snap & ~same, F.col("_date")).alias("valid_to"),
        (in_snap & same).alias("is_current"), *[F.col(f"_o_{c}").alias(c) for c in VERSIONED])
    appended = both.where(in_snap & (~had_open | ~same)).select(
        "driver_id", F.col("_date").alias("valid_from"), F.lit(None).cast("string").alias("valid_to"), F.lit(True).alias("is_current"), *VERSIONED)
    return history.where("valid_to IS NOT NULL").unionByName(kept).unionByName(appended)


def run_rows_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current result rows per race."""
    return rows_per_race(Racing.landed(spark, tables_dir))


def run_batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and races per delivery and dataset."""
    return batch_manifest(Racing.landed(spark, tables_dir))


def run_duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated identical rows per dataset and delivery."""
    return duplicate_rows_report(Racing.landed(spark, tables_dir))


def run_orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current results with a missing parent."""
    return orphan_results(Racing.landed(spark, tables_dir))


def run_late_lap_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races whose lap times came in more than one delivery."""
    return late_lap_rows(Racing.landed(spark, tables_dir))


def run_race_feed_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars on which the four race feeds disagree."""
    return race_feed_mismatches(Racing.landed(spark, tables_dir))


def run_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-to-snapshot changes of the four dimensions."""
    return dimension_changes(Racing.landed(spark, tables_dir))


def run_upsert_results_by_id(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Merge results deliveries by result id into a store's keyed table.

    Only deliveries later than all that the table has seen are applied.
    """
    store = (store or Store.fresh(spark)).create(spark, ["processed"])
    name, results = store.table("processed", "results_by_id"), Racing.landed(spark, tables_dir).raw("results")
    seen = spark.table(name).agg(F.max("file_date")).first()[0] if spark.catalog.tableExists(name) else None
    later = results.where(F.col("file_date") > seen) if seen else results
    if seen is None or not later.isEmpty():
        upsert_delivery(spark, name, later)
    return spark.table(name)


def run_driver_history(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Versioned driver history across snapshots, kept in a store's table.

    A history that is there already is extended by the later snapshots, one after the other.
    """
    data = Racing.landed(spark, tables_dir)
    store = (store or Store.fresh(spark)).create(spark, ["processed"])
    table, history = store.table("processed", "driver_history"), driver_versions(data)
    if attach_table(spark, table, history.schema):
        ensure_checkpoint_dir(spark)
        history = spark.table(table).checkpoint()
        seen = history.agg(F.max("valid_from")).first()[0]  # a later snapshot that brought nothing new may well be applied again
        for date in [d for d in data.source.delivery_dates(["drivers"]) if d > (seen or "")]:
            history = extend_driver_versions(history, data.raw("drivers").where(F.col("file_date") == date)).checkpoint()
    write_full_refresh(history, table)
    return spark.table(table).select("driver_id", "valid_from", "valid_to", "is_current", "driver_ref", "number", "code",
                                     concat_strings("forename", "surname").alias("name"), "dob", "nationality")


_BASE = with_ctes(LATEST_DIMENSIONS_SQL, CURRENT_RESULTS_SQL)

# Check SQL: current result rows per race.
ROWS_PER_RACE_SQL = _BASE + """
SELECT raceId AS race_id, count(*) AS row_count FROM cur_results GROUP BY raceId
"""


def _manifest_part(name: str) -> str:
    race = "count(DISTINCT raceId)" if "raceId" in SPECS[name].names else "CAST(NULL AS BIGINT)"
    return f"""SELECT file_date, '{name}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} x WHERE x.file_date IS NOT DISTINCT FROM t.file_date))
         AS distinct_rows, {race} AS race_count
FROM {name} t GROUP BY file_date"""


# Check SQL: rows, distinct rows and races per delivery and dataset.
BATCH_MANIFEST_SQL = "\nUNION ALL\n".join(_manifest_part(n) for n in DATASETS)

# Check SQL: deliveries with repeated identical rows.
DUPLICATE_ROWS_REPORT_SQL = f"""
SELECT table_name, file_date, row_count AS rows, row_count - distinct_rows AS extra_rows
FROM ({BATCH_MANIFEST_SQL}) WHERE row_count - distinct_rows > 0
"""

# Check SQL: current results with a missing parent.
ORPHAN_RESULTS_SQL = _BASE + """
, j AS (
  SELECT r.resultId, r.raceId, ra.raceId AS has_race, d.driverId AS has_driver, t.constructorId AS has_team,
         c.circuitId AS has_circuit
  FROM cur_results r
  LEFT JOIN races_cur ra ON r.raceId = ra.raceId
  LEFT JOIN drivers_cur d ON r.driverId = d.driverId
  LEFT JOIN constructors_cur t ON r.constructorId = t.constructorId
  LEFT JOIN circuits_cur c ON ra.circuitId = c.circuitId
)
SELECT DISTINCT resultId AS result_id, raceId AS race_id, parent FROM (
  SELECT resultId, raceId, 'race' AS parent FROM j WHERE has_race IS NULL
  UNION ALL SELECT resultId, raceId, 'driver' FROM j WHERE has_driver IS NULL
  UNION ALL SELECT resultId, raceId, 'constructor' FROM j WHERE has_team IS NULL
  UNION ALL SELECT resultId, raceId, 'circuit' FROM j WHERE has_race IS NOT NULL AND has_circuit IS NULL
)
"""

# Check SQL: each problem looked for by itself.
RACE_FEED_MISMATCHES_SQL = with_ctes(CURRENT_RESULTS_SQL, CLEAN_STOPS_SQL) + """
, r AS (SELECT raceId, driverId, max(laps) AS laps FROM clean_results WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
q AS (SELECT DISTINCT raceId, driverId FROM qualifying WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
l AS (SELECT raceId, driverId, count(DISTINCT lap) AS n FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
s AS (SELECT raceId, driverId, max(lap) AS lap FROM clean_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
found AS (
  SELECT raceId, driverId, 'no result' AS problem FROM (SELECT raceId, driverId FROM q UNION SELECT raceId, driverId FROM l UNION SELECT raceId, driverId FROM s)
  WHERE raceId IN (SELECT raceId FROM r) AND (raceId, driverId) NOT IN (SELECT (raceId, driverId) FROM r)
  UNION ALL SELECT raceId, driverId, 'no qualifying' FROM r WHERE raceId IN (SELECT raceId FROM q) AND (raceId, driverId) NOT IN (SELECT (raceId, driverId) FROM q)
  UNION ALL SELECT r.raceId, r.driverId, 'lap count' FROM r LEFT JOIN l ON r.raceId = l.raceId AND r.driverId = l.driverId
            WHERE r.raceId IN (SELECT raceId FROM l) AND r.laps != coalesce(l.n, 0)
  UNION ALL SELECT r.raceId, r.driverId, 'late stop' FROM r JOIN s ON r.raceId = s.raceId AND r.driverId = s.driverId WHERE s.lap > r.laps)
SELECT f.raceId AS race_id, f.driverId AS driver_id, problem, r.laps AS reported_laps, coalesce(l.n, 0) AS timed_laps
FROM found f LEFT JOIN r ON f.raceId = r.raceId AND f.driverId = r.driverId LEFT JOIN l ON f.raceId = l.raceId AND f.driverId = l.driverId
"""

# Check SQL: lap times delivered over several deliveries.
LATE_LAP_ROWS_SQL = """
WITH per AS (SELECT raceId, file_date, count(*) AS n FROM lap_times WHERE raceId IS NOT NULL GROUP BY ALL),
first AS (SELECT raceId, min(file_date) AS fd FROM per GROUP BY raceId)
SELECT p.raceId AS race_id, f.fd AS first_file_date, p.file_date AS late_file_date, p.n AS late_rows,
       (SELECT n FROM per q WHERE q.raceId = p.raceId AND q.file_date = f.fd) AS first_rows
FROM per p JOIN first f ON p.raceId = f.raceId WHERE p.file_date > f.fd
"""


def _changes_sql(name: str) -> str:
    cols = SPECS[name].names
    id_col, others = cols[0], cols[1:]
    same = " AND ".join(f"c.{c} IS NOT DISTINCT FROM p.{c}" for c in others)
    return f"""SELECT '{name}' AS table_name, d.file_date,
  (SELECT count(*) FROM {name} c WHERE c.file_date = d.file_date AND c.{id_col} NOT IN
     (SELECT p.{id_col} FROM {name} p WHERE p.file_date = d.prev)) AS new_ids,
  (SELECT count(*) FROM {name} p WHERE p.file_date = d.prev AND p.{id_col} NOT IN
     (SELECT c.{id_col} FROM {name} c WHERE c.file_date = d.file_date)) AS dropped_ids,
  (SELECT count(*) FROM {name} c JOIN {name} p ON c.{id_col} = p.{id_col}
     WHERE c.file_date = d.file_date AND p.file_date = d.prev AND NOT ({same})) AS changed_ids
FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev
      FROM (SELECT DISTINCT file_date FROM {name})) d WHERE d.prev IS NOT NULL"""


# Check SQL: snapshot-to-snapshot changes per dimension.
DIMENSION_CHANGES_SQL = "\nUNION ALL\n".join(_changes_sql(n) for n in DIMENSIONS)

# Check SQL: row-level merge of results by id.
UPSERT_RESULTS_BY_ID_SQL = """
WITH m AS (SELECT resultId, max(file_date) AS fd FROM results GROUP BY resultId)
SELECT DISTINCT r.resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
       position, positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date, raceId AS race_id
FROM results r JOIN m ON r.resultId = m.resultId AND r.file_date = m.fd
"""

# Check SQL: versioned driver history.
DRIVER_HISTORY_SQL = """
WITH d AS (
  SELECT driverId, file_date, driverRef, number, code, name.forename AS forename, name.surname AS surname,
         dob, nationality,
         lag(driverRef) OVER w AS p_ref, lag(number) OVER w AS p_number, lag(code) OVER w AS p_code,
         lag(name.forename) OVER w AS p_fore, lag(name.surname) OVER w AS p_sur, lag(dob) OVER w AS p_dob,
         lag(nationality) OVER w AS p_nat, row_number() OVER w AS rn
  FROM drivers WINDOW w AS (PARTITION BY driverId ORDER BY file_date)
), v AS (
  SELECT *, lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) AS valid_to FROM d
  WHERE rn = 1 OR driverRef IS DISTINCT FROM p_ref OR number IS DISTINCT FROM p_number
     OR code IS DISTINCT FROM p_code OR forename IS DISTINCT FROM p_fore OR surname IS DISTINCT FROM p_sur
     OR dob IS DISTINCT FROM p_dob OR nationality IS DISTINCT FROM p_nat
), last_seen AS (SELECT driverId, max(file_date) AS ls FROM drivers GROUP BY driverId)
SELECT v.driverId AS driver_id, v.file_date AS valid_from, v.valid_to,
       (v.valid_to IS NULL AND l.ls = (SELECT max(file_date) FROM drivers)) AS is_current,
       v.driverRef AS driver_ref, v.number, v.code, v.forename || ' ' || v.surname AS name, v.dob, v.nationality
FROM v JOIN last_seen l ON v.driverId = l.driverId
"""
