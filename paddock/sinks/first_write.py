"""Writes of the folders of a Parquet table laid out by one column.

On mounted disks Hadoop may start a process for each folder and each file that
it makes, which takes far longer than writing a race's few rows.  So the tasks
write these files through Arrow.  They are complete before a folder takes
its place.  A folder that the same Spark application wrote here earlier is replaced in the
same way.  Writes that replace other folders are Spark's own, and so are all
writes to other stores.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from paddock.session import run_id

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """The path of a location on a mounted disk, None for one in another store."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    found = re.fullmatch(r"(file:(?://(?=/))?)?(/.*)", location)
    return found[2] if found and (found[1] or default.startswith("file:")) else None


def laid_out_place(df: DataFrame, location: str, column: str) -> str | None:
    """The path of a location if this module can write there, laid out by ``column``."""
    return mounted_path(df.sparkSession, location) if isinstance(df.schema[column].dataType, IntegralType) else None


def free_place(df: DataFrame, location: str, column: str) -> str | None:
    """The path to write to if nothing is there yet and this module can write it."""
    path = laid_out_place(df, location, column)
    return None if path is None or os.path.exists(path) and any(os.scandir(path)) else path


def own_ending(spark: SparkSession) -> str:
    """The end of the names of all files that this Spark application writes here."""
    return f"-{spark.sparkContext.applicationId}.parquet"


def file_writer(root: str, column: str, ending: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does: it writes one file for each value of ``column``, by which its rows are sorted, and returns no rows.

    A file gets its name when it is complete, and a repeated attempt of the task gives it the same one.
    The function needs nothing else of this library, so executors can do without it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, value, folder, own, writer = f"part-{TaskContext.get().partitionId():05d}{ending}", None, None, None, None
        for batch in batches:
            rows, runs = batch.drop_columns([column]), pc.run_end_encode(batch[column])
            start = 0
            for end, key in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if writer is None or key != value:
                    if writer:
                        writer.close()
                        os.replace(own, f"{folder}/{name}")
                    value, folder = key, f"{root}/{column}={NULL_FOLDER if key is None else key}"
                    os.makedirs(folder, exist_ok=True)
                    own = f"{folder}/.{uuid.uuid4().hex}"
                    writer = pq.ParquetWriter(own, rows.schema, store_schema=False)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        if writer:
            writer.close()
            os.replace(own, f"{folder}/{name}")
        yield from ()

    return write


def write_beside(df: DataFrame, path: str, column: str) -> str:
    """Write ``df`` to a new folder next to ``path``, laid out by ``column``; tasks may share a value, each with a file of its own."""
    parent, name = os.path.split(path.rstrip("/"))
    staged = f"{parent}/.{name}-{run_id()}"
    os.makedirs(staged)
    written = df.sortWithinPartitions(column).mapInArrow(file_writer(staged, column, own_ending(df.sparkSession)), "nothing int")
    written.write.format("noop").mode("overwrite").save()
    return staged


def write_first(df: DataFrame, path: str, column: str, before_move: Callable[[], None] = lambda: None) -> None:
    """Write ``df`` to a free place, laid out by ``column``.

    ``before_move`` runs when all files are complete; it may make an empty folder at the place.
    """
    staged = write_beside(df, path, column)
    before_move()
    os.rename(staged, path)


def put(new: str, place: str, aside: str) -> None:
    """Move a folder to its place, and one that is there aside."""
    if not os.path.exists(place):
        return os.rename(new, place)
    os.rename(place, aside)
    try:
        os.rename(new, place)
    except OSError:
        os.rename(aside, place)
        raise


@contextmanager
def write_folders(df: DataFrame, path: str, column: str):
    """Write ``df`` into a laid-out folder; gives the values that are new to it, and the rows that are left (None if there are none).

    Left are the rows of folders that hold files of others, which only Spark may replace.  They can be read until the block ends.
    """
    staged, ending = write_beside(df, path, column), own_ending(df.sparkSession)
    added, left = [], False
    try:
        for folder in os.listdir(staged):
            place = f"{path}/{folder}"
            new = not os.path.exists(place)
            if not new and not all(name.endswith(ending) for name in os.listdir(place)):
                left = True
                continue
            put(f"{staged}/{folder}", place, f"{staged}/.{folder}")
            if new:
                value = folder.partition("=")[2]
                added.append(None if value == NULL_FOLDER else int(value))
        yield added, df.sparkSession.read.schema(df.schema).parquet(staged) if left else None
    finally:
        shutil.rmtree(staged)
