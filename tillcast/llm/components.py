"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import broadcast_if_small
from tillcast.sources.scratch import stored

EDGES_SCHEMA = "node long, other long"
EDGES_PER_SHARD = 250_000


def connected_components(
    edges: DataFrame, links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Label each `node` of the (`node`, `other`) edges with the smallest node in its component, as `component_id`.

    The smallest node of each component is omitted from the result.

    Two steps alternate until the graph consists only of stars. First, each shard of edges is contracted to stars
    centred on its local minimum nodes. Then every edge to a node with a smaller neighbour is redirected to that
    neighbour, which halves path lengths. To avoid skew, edges are contracted within each batch and then sharded by
    their larger endpoint, so neither the centre nor a leaf of a giant component has all its edges sent to one task.
    """

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _contract_to_stars(batch).to_batches()

    edges = edges.select("node", "other").filter(F.col("node") != F.col("other"))
    n_shards = 1 + edges.count() // links_per_shard
    while True:
        star_edges = stored(
            edges.mapInArrow(contract_batches, EDGES_SCHEMA)
            .withColumn("shard", F.pmod(F.xxhash64("node"), n_shards))
            .groupBy("shard")
            .applyInArrow(lambda shard: _contract_to_stars(shard), EDGES_SCHEMA),
            "stars",
        )
        leaves = star_edges.withColumn("is_centre", F.lit(False))
        centres = star_edges.select(
            F.col("other").alias("node"), F.lit(None), F.lit(True)
        )
        unconverged = stored(
            leaves.union(centres)
            .groupBy("node")
            .agg(
                F.min("other").alias("lowest"),
                F.max("other").alias("highest"),
                F.max("is_centre").alias("is_centre"),
            )
            .filter(
                F.col("lowest").isNotNull()
                & (F.col("is_centre") | (F.col("lowest") < F.col("highest")))
            )
            .select(F.col("node").alias("other"), "lowest"),
            "unsettled-nodes",
        )
        if unconverged.isEmpty():
            return star_edges.select(
                "node", F.col("other").alias("component_id")
            ).distinct()
        edges = star_edges.join(
            broadcast_if_small(unconverged), "other", "left"
        ).select("node", F.coalesce("lowest", "other").alias("other"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the smallest node in their component, given edges `left[i]`-`right[i]`."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    centres = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.table(
        {"node": nodes[nodes != centres], "other": centres[nodes != centres]}
    )
