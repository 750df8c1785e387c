"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from fleetmart.llm.batches import Batches, coalesce_batches
from fleetmart.llm.skew import salted_join
from fleetmart.llm.staging import Stage

EDGES_PER_BATCH = 1 << 20
FOREST_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, ``root``, omitting the roots.

    ``edges`` is an undirected edge list with two integer columns. Each task contracts its edges
    into stars with union-find. Each iteration then repoints every edge to its root's root and
    repartitions by node for the next union-find. The number of iterations is logarithmic in the
    length of the longest chain. A task emits one edge per node and edges are never grouped by
    root, so a very large component does not cause partition skew.
    """
    forest = stage(
        edges.toDF("node", "root").mapInArrow(_contract_to_stars, FOREST_SCHEMA)
    )
    while True:
        node_stats = stage(_summarize_adjacency(forest))
        if node_stats.filter("parents > 1 OR (parents = 1 AND count > 0)").isEmpty():
            return forest
        roots = node_stats.filter("count > 0").select(
            col("node").alias("root"), "lowest", "count"
        )
        repointed = salted_join(forest, roots, ["root"], "node").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        forest = stage(
            repointed.repartition("node").mapInArrow(_contract_to_stars, FOREST_SCHEMA)
        )


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union all ``(left, right)`` pairs and return the minimum member of each node's set."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent


def _contract_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, EDGES_PER_BATCH):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[union_find(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _summarize_adjacency(forest: DataFrame) -> DataFrame:
    """Return each node's number of ``parents``, its ``lowest`` parent and its child ``count``."""
    endpoints = forest.union(forest.select("root", lit(None)))
    return endpoints.groupBy("node").agg(
        count("root").alias("parents"),
        F.min("root").alias("lowest"),
        count_if(col("root").isNull()).alias("count"),
    )
