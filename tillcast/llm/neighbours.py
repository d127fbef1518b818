"""Approximate nearest neighbour search by Euclidean distance, merging results from one small-world graph per shard.

The index is persisted as a table with one row per node, so it can be built once and reused by later jobs.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    Ragged,
    ragged_from_lists,
    sizes_to_offsets,
    concat_ranges,
)
from tillcast.llm.small_world import SEARCH_BATCH_SIZE, Graph
from tillcast.llm.vectors import (
    VALUES_PER_SHARD,
    as_matrix,
    query_all_shards,
    top_k_per_group,
    get_max_dimension,
    choose_shard_count,
    with_shard,
    iter_batch_slices,
)
from tillcast.sources import files
from tillcast.sources.scratch import releases_scratch, stored, new_temp_folder
from tillcast.sources.tables import write_table


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings. Each new node links to `degree` of the `beam` nearest candidates found by a search.

    `shard_values` is the number of vector components per shard. Every query searches every shard, so make shards as
    large as task memory allows, at about 30 bytes per component.
    """

    degree: int = 16
    beam: int = 48
    shard_values: int = VALUES_PER_SHARD
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.degree <= self.beam:
            raise ValueError("the degree must be between 2 and the beam")


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index.

    `nodes` has one row per distinct vector in each `shard`: `node`, `vec_ids`, `embedding` and flattened `neighbours`.
    """

    nodes: DataFrame
    n_shards: int
    settings: GraphSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, settings: GraphSettings = GraphSettings()
    ) -> "GraphIndex":
        """Index all valid `vec_id` and `embedding` rows in a new folder. Duplicate vectors in a shard share a node."""

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            rng = np.random.default_rng([settings.seed, shard["shard"][0].as_py()])
            matrix = as_matrix(shard["embedding"], get_max_dimension(shard))
            unique_idx, ids_by_node = _deduplicate_vectors(
                matrix, shard["vec_id"].to_numpy()
            )
            order = rng.permutation(len(unique_idx))
            graph = Graph.build(
                *_downcast_if_safe(matrix[unique_idx[order]]),
                settings.degree,
                settings.beam,
                rng,
            )
            graph_columns = [
                np.arange(len(order), dtype=np.int32),
                ids_by_node.take(order).to_arrow(),
                graph.slots().to_arrow(),
            ]
            unique_rows = shard.select(["shard", "embedding"]).take(unique_idx[order])
            return pa.table(
                [*unique_rows.columns, *graph_columns],
                [*unique_rows.column_names, "node", "vec_ids", "neighbours"],
            )

        spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        n_rows, dimension = valid_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        n_shards = choose_shard_count(spark, n_rows, dimension, settings.shard_values)
        vector_type = valid_df.schema["embedding"].dataType.simpleString()
        schema = f"shard int, embedding {vector_type}, node int, vec_ids array<long>, neighbours array<int>"
        shards = (
            with_shard(valid_df, n_shards)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        write_table(shards.applyInArrow(build_shard_graph, schema), f"{path}/nodes")
        files.write_json(
            spark,
            f"{path}/index.json",
            {"n_shards": n_shards, "settings": asdict(settings)},
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        metadata = files.read_json(spark, f"{path}/index.json")
        return cls(
            spark.read.parquet(f"{path}/nodes"),
            metadata["n_shards"],
            GraphSettings(**metadata["settings"]),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        target_recall: float = 0.97,
        n_probes: int = 64,
    ) -> DataFrame:
        """Return `rank`, `vec_id` and exact distance `score` for each query's top `k` matches, excluding its own id.

        The beam width is tuned on measured recall. In each shard, `n_probes` queries per block are also searched by
        brute force, and the beam is widened until the graph search reaches `target_recall` on them.
        """
        degree = self.settings.degree

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            nodes, query_block, dimension = (
                nodes.sort_by("node"),
                query_block.sort_by("vec_id"),
                get_max_dimension(nodes, query_block),
            )
            vectors, query_vectors = (
                as_matrix(table["embedding"], dimension)
                for table in (nodes, query_block)
            )
            points, query_points = _downcast_if_safe(vectors, query_vectors)
            graph = Graph.from_slots(
                points, ragged_from_lists(nodes["neighbours"]), degree
            )
            probe_idx = np.unique(
                np.linspace(0, len(query_points) - 1, n_probes).astype(int)
            )
            beam = _tune_beam_width(
                graph, query_points[probe_idx], k + 1, target_recall
            )
            ids_by_node = ragged_from_lists(nodes["vec_ids"])
            query_ids = query_block["vec_id"].to_numpy()
            results = []
            for batch in iter_batch_slices(len(query_block), 1, SEARCH_BATCH_SIZE):
                candidates = graph.search(query_points[batch], beam)
                results.append(
                    _expand_to_top_k_ids(
                        query_ids[batch],
                        candidates,
                        _squared_distances(vectors, query_vectors[batch], candidates),
                        ids_by_node,
                        k,
                    )
                )
            return pa.concat_tables(results)

        queries = stored(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding")),
            "queries",
        )
        schema = "query_id long, vec_id long, score double"
        shard_results = query_all_shards(
            self.nodes,
            self.n_shards,
            queries,
            search_shard,
            schema,
            self.settings.shard_values,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


@releases_scratch
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build and search a temporary index. Returns `query_id`, 1-based `rank`, `vec_id` and the distance as `score`.

    Both inputs need `vec_id` and `embedding`. Scores are exact in double precision, ties are broken by the smaller id,
    and a query never matches its own id. A row is dropped if its id or vector is null, the vector is empty or zero, or
    a component is null or not finite. Shorter vectors are zero-padded. Duplicate rows count once, and if queries
    share an id, the lexicographically smallest vector is used. Other columns are ignored. The result is empty if
    either input is empty.
    """
    index = GraphIndex.build(
        vectors, new_temp_folder(vectors.sparkSession, "graph-index"), settings
    )
    return stored(index.search(queries, k), "neighbours")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(
    matrix: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Return one row index and the sorted ids for each distinct vector, ordered independently of the input order."""
    row_bytes = (matrix + 0.0).view(f"V{matrix[0].nbytes}").ravel()
    _, unique_idx, groups = np.unique(row_bytes, return_index=True, return_inverse=True)
    groups, ids = np.unique(np.column_stack([groups, ids]), axis=0).T
    return unique_idx, Ragged(ids, sizes_to_offsets(np.bincount(groups)))


def _downcast_if_safe(*matrices: np.ndarray) -> list[np.ndarray]:
    """Downcast to float32 for graph traversal, unless precision would be lost or squares could over- or underflow."""
    matrices = [matrix.clip(-1e150, 1e150) for matrix in matrices]
    magnitudes = np.concatenate([np.abs(matrix).max(axis=1) for matrix in matrices])
    if 1e-9 < magnitudes.min() and magnitudes.max() < 1e9:
        downcast = [matrix.astype(np.float32) for matrix in matrices]
        return downcast if all(map(np.array_equal, downcast, matrices)) else matrices
    return matrices


def _tune_beam_width(
    graph: Graph, probes: np.ndarray, k: int, target_recall: float
) -> int:
    k = min(k, len(graph.points))
    distances = np.stack(
        [np.square(graph.points - probe).sum(axis=1) for probe in probes]
    )
    is_neighbour = distances <= np.partition(distances, k - 1, axis=1)[:, k - 1, None]
    beam = 2 * k
    while beam < len(graph.points):
        if (
            np.take_along_axis(
                is_neighbour, graph.search(probes, beam)[:, :k], axis=1
            ).mean()
            >= target_recall
        ):
            break
        beam += beam // 2
    return beam


def _squared_distances(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the Euclidean (not squared) distance from each query to its candidate nodes.

    Squared differences are summed sequentially so that a pair's distance does not depend on batching or padding.
    """
    slices = iter_batch_slices(len(queries), nodes.shape[1] * vectors.shape[1])
    sums = [
        np.square(vectors[nodes[batch]] - queries[batch, None])
        .cumsum(axis=2)[..., -1]
        .copy()
        for batch in slices
    ]
    return np.sqrt(np.concatenate(sums))


def _expand_to_top_k_ids(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    ids_by_node: Ragged,
    k: int,
) -> pa.Table:
    """Expand candidate nodes to the top `k` vector ids per query, excluding the query's own id.

    Only the first `k + 1` ids of each of the top `k + 1` nodes need to be considered.
    """
    query_idx = np.arange(len(nodes)).repeat(nodes.shape[1])
    nodes = nodes.ravel()
    scores = scores.ravel()
    best = top_k_per_group(
        query_idx, k + 1, scores, ids_by_node.values[ids_by_node.offsets[nodes]]
    )
    sizes = np.minimum(ids_by_node.sizes[nodes[best]], k + 1)
    ids = ids_by_node.values[concat_ranges(ids_by_node.offsets[nodes[best]], sizes)]
    best = best.repeat(sizes)
    is_not_self = ids != query_ids[query_idx[best]]
    ids, best = ids[is_not_self], best[is_not_self]
    top_k = top_k_per_group(query_idx[best], k, scores[best], ids)
    return pa.table(
        {
            "query_id": query_ids[query_idx[best[top_k]]],
            "vec_id": ids[top_k],
            "score": scores[best[top_k]],
        }
    )
