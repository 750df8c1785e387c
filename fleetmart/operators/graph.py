"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to the shared directory, which keeps query plans small and allows
recovery from executor loss. Both algorithms run until convergence, with no iteration limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from fleetmart.operators.joins import lookup_join
from fleetmart.session import cut_lineage


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, ``hops`` and ``target`` for each ``node`` that reaches a target.

    ``edges`` has the columns ``source``, ``destination`` and a positive ``weight``; ``targets``
    has distinct values of ``node``. Ties are broken by fewest hops, then by lowest target. This is
    multi-source Bellman-Ford, extending only the paths that improved in the previous iteration.
    Every iteration reads ``edges``, so it should be materialized or checkpointed.
    """
    initial_path = _path(lit(0).cast("long"), lit(0), col("node"))
    best_paths = targets.select(
        "node", initial_path.alias("path"), lit(True).alias("is_new")
    )
    extended_path = _path(
        col("path.cost") + col("weight"), col("path.hops") + 1, col("path.target")
    )
    while not (frontier := best_paths.filter("is_new")).isEmpty():
        new_paths = edges.join(frontier, col("destination") == col("node")).select(
            col("source").alias("node"), extended_path.alias("path"), "is_new"
        )
        # On a tie the existing path is kept, because false sorts before true.
        candidates = best_paths.withColumn("is_new", lit(False)).unionByName(new_paths)
        min_paths = candidates.groupBy("node").agg(
            F.min(struct("path", "is_new")).alias("winner")
        )
        best_paths = cut_lineage(min_paths.select("node", "winner.*"))
    return best_paths.select("node", "path.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node it is connected to.

    The lowest node of each component is omitted from the result. ``edges`` has the columns
    ``source`` and ``destination`` and is treated as undirected. This is the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (SoCC 2014), whose iteration count grows logarithmically with chain length.
    """
    endpoints = ("source", "destination")
    canonical_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    canonical_edges = cut_lineage(
        canonical_edges.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = cut_lineage(
            _small_star_step(_large_star_step(canonical_edges))
        )
    return canonical_edges.toDF("node", "component")


def _path(cost: Column, hops: Column, target: Column) -> Column:
    """Build a path struct with its fields ordered so that the better path sorts first."""
    return struct(cost.alias("cost"), hops.alias("hops"), target.alias("target"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("down", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("down").alias("down")
    )
    return node_degrees.filter((col("down") == 1) & (col("links") > 1)).isEmpty()
