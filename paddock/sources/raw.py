"""Readers for raw deliveries.

Two layouts are supported:

* ``LandedSource``: one Parquet dataset per raw dataset (``<root>/<name>.parquet``)
  holding every delivery, each row tagged with its ``file_date``.  A delivery is
  the rows of one ``file_date``; the filter reaches the Parquet scan.
* ``FolderSource``: the original delivery layout, one folder per date
  (``<root>/<file_date>/circuits.csv`` ...), with CSV, JSON-lines and multi-line
  JSON files.  The date comes from the folder name.

Both readers always pass the declared schema, so nothing is inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.sources.schemas import SPECS, DatasetSpec


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read Parquet by path; partition columns are recovered from folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv_header(spark: SparkSession, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read one typed CSV file whose first line is a header (fields bind by position)."""
    return spark.read.schema(schema).option("header", "true").option("mode", mode).csv(path)


def scan_csv_folder(spark: SparkSession, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a folder of headerless CSV files as one table."""
    return spark.read.schema(schema).option("header", "false").option("mode", mode).csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read one JSON object per line; fields bind by name.  Nested objects need a nested schema."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def scan_json_nested(spark: SparkSession, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON lines holding a nested object (for example a driver's name)."""
    return scan_json_lines(spark, path, schema, mode)


def scan_json_multiline(spark: SparkSession, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read one JSON document (or a folder of them) spanning several lines each.

    A multi-line document is read whole by one task, so large deliveries should
    arrive as a folder of many files.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", mode).json(path)


def scan_json_folder(spark: SparkSession, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a folder of multi-line JSON documents as one table."""
    return scan_json_multiline(spark, path, schema, mode)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.table(name)


def read_spec_file(spark: SparkSession, spec: DatasetSpec, path, mode: str = "PERMISSIVE") -> DataFrame:
    """Read delivered files or folders (one path or a list) of a dataset with its declared schema."""
    if spec.file_format == "csv":
        if spec.options.get("header") == "true":
            return scan_csv_header(spark, path, spec.schema, mode)
        return scan_csv_folder(spark, path, spec.schema, mode)
    if spec.options.get("multiLine") == "true":
        return scan_json_multiline(spark, path, spec.schema, mode)
    return scan_json_lines(spark, path, spec.schema, mode)


class LandedSource:
    """All deliveries of each dataset in one Parquet dataset, tagged with ``file_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Path of a dataset's Parquet files."""
        return f"{self.root}/{name}.parquet"

    def dataset(self, name: str) -> DataFrame:
        """Every delivered row of a dataset, with its ``file_date``."""
        return scan_parquet(self.spark, self.path(name), SPECS[name].landed_schema)

    def delivery(self, name: str, file_date: str, mode: str = "PERMISSIVE") -> DataFrame:
        """The rows of one delivery, without the ``file_date`` tag.

        The date filter is a plain column predicate, so it is pushed into the
        Parquet scan and row groups of other deliveries are skipped.
        """
        spec = SPECS[name]
        return self.dataset(name).where(F.col("file_date") == F.lit(file_date)).select(*spec.schema.names)

    def delivery_dates(self, names) -> list[str]:
        """Every date on which any of the datasets was delivered, ascending (one value per delivery)."""
        dates = reduce(DataFrame.union, [self.dataset(n).select("file_date") for n in names]).distinct()
        return sorted(r.file_date for r in dates.collect() if r.file_date is not None)


class FolderSource:
    """Dated delivery folders: ``<root>/<file_date>/<file or folder>`` per dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, file_date: str) -> str:
        """Path of a dataset's file or folder in one delivery folder."""
        return f"{self.root}/{file_date}/{SPECS[name].file_name}"

    def delivery(self, name: str, file_date: str, mode: str = "PERMISSIVE") -> DataFrame:
        """The rows of one delivery, read from its dated folder with the declared schema; none if it lacks the dataset."""
        try:
            return read_spec_file(self.spark, SPECS[name], self.path(name, file_date), mode)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SPECS[name].schema)

    def dataset(self, name: str) -> DataFrame:
        """Every dated folder that delivered a dataset, each row tagged with its folder's date."""
        spec = SPECS[name]
        paths = [self.path(name, d) for d in self.delivery_dates([name])]
        if not paths:
            return self.spark.createDataFrame([], spec.landed_schema)
        df = read_spec_file(self.spark, spec, paths)
        date = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
        return df.withColumn("file_date", date)

    def delivery_dates(self, names) -> list[str]:
        """Dates of the delivery folders holding any of the datasets (a file listing, not a data scan), ascending."""
        files = "|".join(SPECS[n].file_name.replace(".", r"\.") for n in names)
        pattern = rf"/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/({files})(/|$)"
        listing = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.root)
                   .select(F.regexp_extract("path", pattern, 1).alias("d")).distinct())
        return sorted(r.d for r in listing.collect() if r.d)
