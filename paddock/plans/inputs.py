"""Current views of the raw deliveries, shared by the report jobs.

``Racing`` wraps a raw source (any object with ``dataset(name)``) and hands
out the merged views the reports are defined on:

* dimensions: the latest snapshot of each table;
* ``current_results``: per race, the rows of the latest delivery carrying it;
* ``clean_results``: the same with identical repeated rows once;
* ``clean_laps`` / ``clean_stops``: row-level merge, per (race, driver, lap or
  stop) the row of the latest delivery holding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.current import clean_by_race, current_by_race, latest_per_key, latest_snapshot
from paddock.sources.raw import LandedSource


class Racing:
    """Current views of one raw source (landed tables, delivery folders or the processed layer)."""
    def __init__(self, source):
        self.source = source

    @classmethod
    def landed(cls, spark: SparkSession, tables_dir: str) -> Racing:
        """Views over a folder of landed raw tables."""
        return cls(LandedSource(spark, tables_dir))

    def raw(self, name: str) -> DataFrame:
        """Every delivered row of a dataset, with its ``file_date``."""
        return self.source.dataset(name)

    def dim(self, name: str) -> DataFrame:
        """A dimension's latest snapshot."""
        return latest_snapshot(self.raw(name))

    def circuits(self) -> DataFrame:
        """Latest circuits snapshot."""
        return self.dim("circuits")

    def races(self) -> DataFrame:
        """Latest races snapshot."""
        return self.dim("races")

    def drivers(self) -> DataFrame:
        """Latest drivers snapshot."""
        return self.dim("drivers")

    def constructors(self) -> DataFrame:
        """Latest constructors snapshot."""
        return self.dim("constructors")

    def current_results(self) -> DataFrame:
        """Per race, the results of the latest delivery carrying it (repeats kept)."""
        return current_by_race(self.raw("results"))

    def clean_results(self) -> DataFrame:
        """Current results with identical repeated rows once."""
        return clean_by_race(self.raw("results"), id_col="resultId")

    def clean_laps(self, columns=None, by_race: bool = False) -> DataFrame:
        """Merged lap rows; ``columns`` limits the merged values to those a report reads.

        Rows sharing a key and a delivery are copies, so merging fewer columns
        picks the same values while the scan reads only those columns.  With
        ``by_race`` a race's rows are brought together first, so that nothing
        worked out per race, car or lap afterwards shuffles them again.
        """
        return self._merged("lap_times", ["raceId", "driverId", "lap"], columns, by_race)

    def clean_stops(self, columns=None) -> DataFrame:
        """Merged pit-stop rows; ``columns`` as for ``clean_laps``."""
        return self._merged("pit_stops", ["raceId", "driverId", "stop"], columns)

    def _merged(self, name: str, keys: list[str], columns, by_race: bool = False) -> DataFrame:
        df = self.raw(name)
        if columns is not None:
            df = df.select(*keys, *[c for c in columns if c not in keys], "file_date")
        return latest_per_key(df.repartition("raceId") if by_race else df, keys)
