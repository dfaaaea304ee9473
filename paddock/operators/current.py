"""Resolve the current state of the raw deliveries.

Raw datasets keep every delivery.  Three merge rules turn them into current
tables, each as one distributed aggregation or semi-join:

* ``latest_snapshot``: a dimension is the rows of its greatest ``file_date``.
* ``current_by_race``: a fact's race is the rows of the latest delivery that
  carried that race (race-level replace, as the partition overwrite of the
  processed layer does).  Repeated rows are kept; ``clean_by_race`` drops them.
* ``latest_per_key``: row-level merge, one row per key from the greatest
  ``file_date`` holding that key (later deliveries win, missing keys survive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Rows of the greatest delivery date.

    The greatest date is a global aggregate, exactly one row, so broadcasting
    it is always safe and the dimension is filtered without a shuffle.  (A
    scalar subquery would do the same, but its per-use identity keeps
    adaptive execution from reusing stages shared by several uses of the view.)
    """
    latest = df.agg(F.max(date_col).alias("_latest_date"))
    return df.join(F.broadcast(latest), F.col(date_col) == F.col("_latest_date"), "left_semi")


def current_by_race(df: DataFrame, race_col: str = "raceId", date_col: str = "file_date") -> DataFrame:
    """For each race, the rows of the latest delivery carrying it; repeats kept.

    NULL race ids behave as one race.  The per-race latest date is a partial
    and final aggregate (combined map-side), and the rows are kept by a left semi-join
    on (race, date).  A race that holds a large share of rows is split by
    adaptive execution's skew-join handling, and a small per-race table is
    turned into a broadcast at run time.
    """
    latest = df.groupBy(F.col(race_col).alias("_cur_race")).agg(F.max(date_col).alias("_cur_date"))
    cond = F.col(race_col).eqNullSafe(F.col("_cur_race")) & (F.col(date_col) == F.col("_cur_date"))
    return df.join(latest, cond, "left_semi")


def clean_by_race(df: DataFrame, race_col: str = "raceId", date_col: str = "file_date",
                  id_col: str | None = None) -> DataFrame:
    """``current_by_race`` with identical repeated rows kept once.

    Where a column identifies the rows within a delivery, naming it as
    ``id_col`` lets the scan and the shuffle carry only the columns that the
    report reads.  An id that moved to another race in a later delivery is
    current in both races and stays in both.
    """
    current = current_by_race(df, race_col, date_col)
    return current.dropDuplicates([id_col, date_col]) if id_col else current.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str = "file_date") -> DataFrame:
    """One row per key: the row of the greatest delivery date holding that key.

    Rows sharing a key and a date are copies, so the winner is the greatest
    (date, values...) struct; ties resolve deterministically.  One aggregation
    with map-side combining, grouped by the full key, so no key group is large.
    """
    others = [c for c in df.columns if c not in keys and c != date_col]
    best = F.max(F.struct(F.col(date_col), *[F.col(c) for c in others])).alias("_best")
    merged = df.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others],
                         F.col(f"_best.{date_col}").alias(date_col))
