"""Ranking with ties, computed without sending a whole group to one task.

``rank_within`` gives the same numbers as ``rank() OVER (PARTITION BY g ORDER
BY o ...)``: equal order values share a rank and the next rank skips.  A plain
window would sort each whole group (a whole season) in one task.  Instead:

1. count rows per distinct (group, order values) tuple — an aggregation with
   map-side combining, whose output is bounded by the distinct score values,
   not by the number of rows;
2. rank the tuples: 1 + the rows of all strictly better tuples in the group,
   a running sum over the small tuple table;
3. join each row to its tuple's rank (broadcast at run time when small).

Without grouping (one ranking over everything) step 2 would be a window over
one partition.  Instead the tuples are range-partitioned, checkpointed so the
slice boundaries stay fixed, one row count per slice is collected (as many
values as partitions), and each slice adds the rows of the slices before it
to its own running count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def _order_expr(name: str, direction: str) -> Column:
    c = F.col(name)
    if direction == "desc":
        return c.desc_nulls_last()
    if direction == "asc":
        return c.asc_nulls_last()
    raise ValueError(f"direction must be asc or desc, got {direction!r}")


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str, str]],
                rank_col: str = "rank", spread_groups: bool = False, few_values: bool = False) -> DataFrame:
    """Add ``rank_col`` (INT): rank within ``group_cols`` by ``order`` [(column, "asc"|"desc")].

    NULL order values sort last in either direction.  NULL group values form
    their own group.  With ``spread_groups`` a group's distinct order values
    are not held by one task either: the running count runs over one global
    (group, order) sequence and each group subtracts the count at its start.
    Use it where the distinct values of a group grow with the data.  With
    ``few_values`` a ranking of the whole table lets one task hold its
    distinct order values (never its rows), which saves several passes.
    """
    order_cols = [c for c, _ in order]
    keys = list(group_cols) + order_cols
    if not group_cols and not few_values:
        # A whole-table rank reads its input twice (tuple counts, then the join back): compute it once.
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rank_rows"))
    if group_cols and spread_groups:
        ranked = _rank_spread(counts, list(group_cols), order, rank_col)
    elif group_cols or few_values:
        window = Window.partitionBy(*group_cols).orderBy(*[_order_expr(c, d) for c, d in order]).rowsBetween(
            Window.unboundedPreceding, -1)
        better = F.coalesce(F.sum("_rank_rows").over(window), F.lit(0))
        ranked = counts.withColumn(rank_col, (better + 1).cast("int"))
    else:
        ranked = _rank_sorted(counts, order, rank_col)
    ranks = ranked.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)], rank_col)
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_rk_{i}")) for i, k in enumerate(keys)])
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"_rk_{i}" for i in range(len(keys))])


def rows_before(df: DataFrame, order: Sequence[Column], weight: str | None = None,
                out_col: str = "rows_before") -> DataFrame:
    """Add ``out_col``: the rows (or summed ``weight``) before each row in one global order.

    A distributed running count: the rows are range-partitioned into slices
    that each hold a contiguous part of the order and checkpointed, so the
    slices stay fixed; one total per slice is collected (as many values as
    partitions); a window inside each slice gives the local running count and
    a join with the slices' offsets (one row per slice, so its broadcast is
    bounded by the partition count) makes it global.  Rows that tie in the
    order get consecutive counts in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    w = F.col(weight) if weight else F.lit(1)
    # No fixed slice count: adaptive execution merges small neighbouring slices, which keeps each slice a
    # contiguous part of the order, so small inputs do not spread over thousands of empty tasks.
    sliced = (df.withColumn("_w", w).repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = sorted((r["_slice"], r["rows"]) for r in sliced.groupBy("_slice").agg(F.sum("_w").alias("rows"))
                    .collect())
    offsets, before = [], 0
    for part, rows in totals:
        offsets.append((part, before))
        before += rows
    offset_df = spark.createDataFrame(offsets, "_slice INT, _offset BIGINT")
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    ranked = local.join(F.broadcast(offset_df), "_slice", "inner")
    return ranked.withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset", "_w")


def _rank_sorted(counts: DataFrame, order: Sequence[tuple[str, str]], rank_col: str) -> DataFrame:
    """Rank distinct tuples (with their row counts) over the whole table: 1 + rows of better tuples."""
    before = rows_before(counts, [_order_expr(c, d) for c, d in order], "_rank_rows", "_better")
    return before.withColumn(rank_col, (F.col("_better") + 1).cast("int")).drop("_better")


def _rank_spread(counts: DataFrame, group_cols: list[str], order: Sequence[tuple[str, str]],
                 rank_col: str) -> DataFrame:
    """Grouped rank from one global running count: rows before in (group, order) minus the group's start."""
    sequence = [F.col(g).asc_nulls_first() for g in group_cols] + [_order_expr(c, d) for c, d in order]
    before = rows_before(counts, sequence, "_rank_rows", "_before")
    starts = before.groupBy(*[F.col(g).alias(f"_gs_{i}") for i, g in enumerate(group_cols)]).agg(
        F.min("_before").alias("_start"))
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_gs_{i}")) for i, g in enumerate(group_cols)])
    joined = before.join(starts, cond, "inner")
    return joined.withColumn(rank_col, (F.col("_before") - F.col("_start") + 1).cast("int")).drop(
        "_before", "_start", *[f"_gs_{i}" for i in range(len(group_cols))])


def top_k_with_ties(ranked: DataFrame, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``k`` or better; ties can give more than ``k`` rows."""
    return ranked.where(F.col(rank_col) <= k)


def having_min_count(grouped: DataFrame, count_col: str, min_count: int) -> DataFrame:
    """Groups with at least ``min_count`` rows."""
    return grouped.where(F.col(count_col) >= min_count)


def sort_report(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort a (small, aggregated) report by one or more keys."""
    return df.orderBy(*[_order_expr(c, d) for c, d in order])
