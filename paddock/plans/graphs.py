"""Driver graphs: team-mate communities and a finishing-order PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import bipartite_components, weighted_pagerank
from paddock.plans.careers import with_race_year
from paddock.plans.inputs import Racing


def teammate_components(data: Racing) -> DataFrame:
    """Communities of drivers linked by having driven for the same team in the same season.

    Nodes are the drivers with a clean result of an existing race.  A
    (season, team) pair links all its drivers; components are found on the
    driver-to-(season, team) membership, never on driver pairs.
    """
    rows = with_race_year(data.clean_results(), data.races()).where(F.col("driverId").isNotNull())
    nodes = rows.select(F.col("driverId").alias("driver_id")).distinct()
    membership = rows.where(F.col("race_year").isNotNull() & F.col("constructorId").isNotNull()).select(
        F.col("driverId").alias("driver_id"), F.struct("race_year", "constructorId").alias("team_season"))
    labelled = bipartite_components(membership, "driver_id", "team_season")
    comp = nodes.join(labelled, "driver_id", "left").select(
        "driver_id", F.coalesce(F.col("component"), F.col("driver_id")).alias("component_id"))
    sizes = comp.groupBy(F.col("component_id").alias("_c")).agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, F.col("component_id") == F.col("_c"), "inner").select(
        "driver_id", "component_id", "size")


def finishing_order_edges(data: Racing) -> tuple[DataFrame, DataFrame]:
    """Weighted edges a -> b (b finished directly ahead of a in a race) and the node list.

    Rows pair up by an equi-join on (race, order - 1), so each row meets only
    the rows one place ahead of it in its own race.
    """
    rows = data.clean_results().where(F.col("positionOrder").isNotNull() & F.col("driverId").isNotNull())
    behind = rows.select(F.col("raceId").alias("race"), F.col("driverId").alias("src"),
                         (F.col("positionOrder") - 1).alias("ahead_order"))
    ahead = rows.select(F.col("raceId").alias("race_b"), F.col("driverId").alias("dst"),
                        F.col("positionOrder").alias("order_b"))
    pairs = behind.join(ahead, (F.col("race") == F.col("race_b")) & (F.col("ahead_order") == F.col("order_b")),
                        "inner")
    edges = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    nodes = rows.select(F.col("driverId").alias("node")).distinct()
    return edges, nodes


def driver_pagerank(data: Racing) -> DataFrame:
    """PageRank of drivers over who finished directly ahead of whom (damping 0.85)."""
    edges, nodes = finishing_order_edges(data)
    return weighted_pagerank(edges, nodes).select(F.col("node").alias("driver_id"), "score")


def run_teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-mate communities of drivers."""
    return teammate_components(Racing.landed(spark, tables_dir))


def run_driver_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing-order PageRank of drivers."""
    return driver_pagerank(Racing.landed(spark, tables_dir))


# Check SQL: weighted finishing-order edges, for checking the PageRank input.
FINISHING_ORDER_EDGES_SQL = """
WITH m AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId),
r AS (SELECT DISTINCT x.* FROM results x JOIN m ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.fd
      WHERE x.positionOrder IS NOT NULL AND x.driverId IS NOT NULL)
SELECT a.driverId AS src, b.driverId AS dst, CAST(count(*) AS DOUBLE) AS w
FROM r a JOIN r b ON a.raceId = b.raceId AND b.positionOrder = a.positionOrder - 1
GROUP BY a.driverId, b.driverId
"""

# Check SQL: components as the transitive closure of "shared a team in a season" (fine at check scale).
TEAMMATE_COMPONENTS_SQL = """
WITH RECURSIVE m AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId),
r AS (SELECT DISTINCT x.* FROM results x JOIN m ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.fd),
ra AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
kept AS (SELECT r.driverId, ra.year, r.constructorId FROM r JOIN ra ON r.raceId = ra.raceId
         WHERE r.driverId IS NOT NULL),
nodes AS (SELECT DISTINCT driverId FROM kept),
edges AS (SELECT DISTINCT a.driverId AS a, b.driverId AS b FROM kept a JOIN kept b
          ON a.year = b.year AND a.constructorId = b.constructorId),
reach(a, b) AS (
  SELECT driverId, driverId FROM nodes
  UNION
  SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a
),
comp AS (SELECT a AS driver_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp
"""
