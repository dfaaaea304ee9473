"""Table writers: whole-table refresh, race-partition replace and their older forms.

``overwrite_partitions`` is the incremental load of the processed facts: on
first load it creates the table partitioned by the given column; afterwards it
replaces exactly the partitions present in the input (dynamic partition
overwrite) and leaves every other partition alone.  Columns are matched by name,
and the session's overwrite mode is restored afterwards.
"""

from __future__ import annotations

from contextlib import ExitStack, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.sinks.first_write import free_place, laid_out_place, write_first, write_folders


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Put ``column`` at the end (where Spark stores partition columns)."""
    if column not in df.columns:
        raise ValueError(f"partition column {column!r} not in {df.columns}")
    return df.select(*[c for c in df.columns if c != column], column)


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (for example the races in a delivery)."""
    return df.select(column).distinct()


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for later SQL in this session."""
    df.createOrReplaceTempView(name)
    return df


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _spread(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Ask adaptive execution for evenly sized write tasks grouped by the partition column.

    ``rebalance`` keeps each partition's rows in few files but splits a
    partition that is too large for one task.
    """
    if partition_col is None:
        return df
    return df.hint("rebalance", partition_col)


# Writes laid out by race create a file for each race, which takes longer than writing its rows.  So small inputs
# are spread over all cores too.  Races are first dealt into many parts: a part that outgrew a write task would be
# cut, and each of its races would get several files.
WRITE_PARTS = 1000
WRITE_MIN_PARTITION_SIZE = "16k"

PARTITIONS_AT_ONCE = 500  # in one statement

# Files on local or mounted disks are written without checksum files beside them.  Each file and folder costs
# Hadoop a process of its own there, so a race takes two in place of three.  Other stores keep their own writers.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@contextmanager
def partitioned_write(spark: SparkSession):
    """Settings for a write laid out in many partition folders."""
    coalesce = "spark.sql.adaptive.coalescePartitions"
    settings = {f"{coalesce}.initialPartitionNum": str(WRITE_PARTS), f"{coalesce}.minPartitionSize": WRITE_MIN_PARTITION_SIZE,
                f"{coalesce}.minPartitionNum": str(4 * spark.sparkContext.defaultParallelism), **PLAIN_LOCAL_FILES}
    with ExitStack() as held:
        for key, value in settings.items():
            held.enter_context(session_conf(spark, key, value))
        held.enter_context(listing_in_few_tasks(spark))
        yield


@contextmanager
def listing_in_few_tasks(spark: SparkSession):
    """List a table's folders in a few tasks for each core.

    Spark starts a task for each folder otherwise, up to 10,000, which takes far longer than the listing itself.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    with session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
        yield


def loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """A table laid out in many folders, which are listed here and kept for the reads to come."""
    df = spark.table(table)
    with listing_in_few_tasks(spark):
        df.isEmpty()
    return df


def _has_files(spark: SparkSession, path: str) -> bool:
    """True when a folder exists and holds at least one file."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return listing.select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def default_location(spark: SparkSession, table: str) -> str:
    """The folder that a table of this name has in its database."""
    database, _, name = table.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"


def _writer(df: DataFrame, table: str):
    """A writer that replaces the table, also where only its folder is left.

    The session catalog forgets its tables when the session ends, and Spark
    refuses to create a table over files that it does not know.  Such a folder
    is named as the table's own, which it stays from then on.
    """
    spark, writer = df.sparkSession, df.write.mode("overwrite").format("parquet")
    path = default_location(spark, table)
    known = spark.catalog.tableExists(table)
    if spark.catalog.getTable(table).tableType != "MANAGED" if known else _has_files(spark, path):
        writer = writer.option("path", path)
    return writer


def write_full_refresh(df: DataFrame, table: str) -> None:
    """Replace a Parquet table whole."""
    _writer(df, table).saveAsTable(table)


def _created(df: DataFrame, table: str, partition_col: str) -> bool:
    """Create a table laid out by its last column, if it is new and its place in the database can be written at once."""
    spark = df.sparkSession
    path = None if spark.catalog.tableExists(table) else free_place(df, default_location(spark, table), partition_col)
    if path is None:
        return False
    with partitioned_write(spark):
        write_first(_spread(df, partition_col), path, partition_col, lambda: _declare(spark, table, df.schema, partition_col))
        spark.catalog.recoverPartitions(table)
    return True


def write_partitioned_refresh(df: DataFrame, table: str, partition_col: str) -> None:
    """Replace a Parquet table whole, laid out in folders by one column."""
    spark = df.sparkSession
    if _created(move_column_last(df, partition_col), table, partition_col):
        return
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"), partitioned_write(spark):
        (_writer(_spread(move_column_last(df, partition_col), partition_col), table)
         .partitionBy(partition_col).saveAsTable(table))


def _declare(spark: SparkSession, table: str, schema: StructType, partition_col: str | None, path: str | None = None) -> None:
    """Create a table of these columns, over the files at ``path`` if one is given."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    layout = f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} " + (f"LOCATION '{path}'" if path else ""))


def attach_table(spark: SparkSession, table: str, schema: StructType, partition_col: str | None = None,
                 path: str | None = None) -> bool:
    """Whether the table exists, after registering a folder that an earlier session left for it.

    The columns are declared rather than inferred, so a partition column
    keeps its type.
    """
    if spark.catalog.tableExists(table):
        return True
    path = path or default_location(spark, table)
    if not _has_files(spark, path):
        return False
    _declare(spark, table, schema, partition_col, path)
    if partition_col:
        spark.catalog.recoverPartitions(table)
    return True


def _insert(df: DataFrame, table: str, partition_col: str, overwrite: bool) -> None:
    """Insert rows into a laid-out table, with ``overwrite`` in place of the partitions that they belong to.

    On mounted disks most partitions are written at once, and only the others are left to Spark's writer.
    """
    spark = df.sparkSession
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    same_types = [f.dataType for f in df.schema] == [f.dataType for f in spark.table(table).schema]
    path = laid_out_place(df, location, partition_col) if same_types else None
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), partitioned_write(spark), ExitStack() as held:
        if path:
            added, df = held.enter_context(write_folders(_spread(df, partition_col), path, partition_col))
            for k in range(0, len(added), PARTITIONS_AT_ONCE):
                parts = [_partition(partition_col, value) for value in added[k:k + PARTITIONS_AT_ONCE]]
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(parts)}")
            spark.catalog.refreshTable(table)
        if df is not None:
            _spread(df, partition_col).write.insertInto(table, overwrite=overwrite)


def overwrite_partitions(df: DataFrame, table: str, partition_col: str,
                         table_path: str | None = None) -> None:
    """Create the table on first load; afterwards replace only the partitions in ``df``.

    * whole partitions are replaced, not rows; partitions missing from the
      input survive and an empty input changes nothing;
    * columns are matched by name, never by position;
    * a folder left by an earlier session (at ``table_path``, or the table's
      own place in its database) is registered again, never deleted.
    """
    spark = df.sparkSession
    df = move_column_last(df, partition_col)
    if not attach_table(spark, table, df.schema, partition_col, table_path):
        if _created(df, table, partition_col):
            return
        with partitioned_write(spark):
            (_spread(df, partition_col).write.mode("overwrite").partitionBy(partition_col)
             .format("parquet").saveAsTable(table))
        return
    target_cols = spark.table(table).columns
    missing = set(target_cols) ^ set(df.columns)
    if missing:
        raise ValueError(f"columns differ from {table}: {sorted(missing)}")
    _insert(df.select(*target_cols), table, partition_col, overwrite=True)


def create_table_as_select(spark: SparkSession, table: str, query: str | DataFrame) -> None:
    """Store a query result (SQL text or DataFrame) as a Parquet table, replacing it on rerun."""
    df = spark.sql(query) if isinstance(query, str) else query
    write_full_refresh(df, table)


def write_parquet_path(df: DataFrame, path: str, partition_col: str | None = None,
                       dynamic: bool = False) -> None:
    """Write a Parquet folder with no catalog entry.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = df
    if partition_col is not None:
        writer = _spread(move_column_last(df, partition_col), partition_col)
        if free := free_place(df, path, partition_col):
            with partitioned_write(df.sparkSession):
                write_first(writer, free, partition_col)
            return
    with partitioned_write(df.sparkSession), ExitStack() as held:
        if dynamic and partition_col is not None and (place := laid_out_place(df, path, partition_col)):
            _, writer = held.enter_context(write_folders(writer, place, partition_col))
            if writer is None:
                return
        w = writer.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        if partition_col is not None:
            w = w.partitionBy(partition_col)
        w.save(path)


def _partition(column: str, value) -> str:
    """A partition's name in SQL."""
    return f"PARTITION ({column} = {_partition_literal(value)})"


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "\\'") + "'"
    return str(value)


def drop_partitions_append(df: DataFrame, table: str, partition_col: str,
                           batch_size: int = PARTITIONS_AT_ONCE) -> None:
    """Older form of the race-level replace: drop each delivered partition, then append.

    Only managed tables are accepted: dropping a partition of an external
    table leaves its files, and a later append would bring the old rows back.
    The delivered values stream to the driver in batches, never as one list,
    and nothing of the table is read.
    """
    spark = df.sparkSession
    df = move_column_last(df, partition_col)
    if not spark.catalog.tableExists(table):
        if _has_files(spark, default_location(spark, table)):
            raise ValueError(f"{table} has files of an earlier session; its partitions can't be dropped, only overwritten")
        if _created(df, table, partition_col):
            return
        with partitioned_write(spark):
            (_spread(df, partition_col).write.mode("append").partitionBy(partition_col)
             .format("parquet").saveAsTable(table))
        return
    info = spark.catalog.getTable(table)
    if info.tableType != "MANAGED":
        raise ValueError(f"{table} is {info.tableType}; dropped partitions would keep their files")
    batch: list[str] = []
    for row in distinct_keys(df, partition_col).toLocalIterator():
        batch.append(_partition(partition_col, row[0]))
        if len(batch) >= batch_size:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(batch)}")
            batch = []
    if batch:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(batch)}")
    target_cols = spark.table(table).columns
    _insert(df.select(*target_cols), table, partition_col, overwrite=False)


__all__ = [
    "attach_table", "create_table_as_select", "distinct_keys", "drop_partitions_append", "listing_in_few_tasks",
    "loaded_table", "move_column_last", "overwrite_partitions", "session_conf", "temp_view", "write_full_refresh",
    "write_parquet_path", "write_partitioned_refresh",
]
